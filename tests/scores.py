"""Scored slot test data and brute-force reference implementations of the ranking metrics."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tests.support import day, frame

_SCHEMA = """patient_id string, slot_ts timestamp_ntz, appointment_id bigint, slot_date date, clinic string, label int,
    score double"""


def make_scored_slots(spark: SparkSession) -> DataFrame:
    """Build slots with many tied scores, skew on one date and one patient, and a date with a single slot."""
    rng, slots = random.Random(11), {}
    for i in range(3_000):
        slot_date = day("2022-01-03") + timedelta(
            rng.choice([0] * 20 + list(range(1, 40))) if i else 99
        )
        key = (
            f"{rng.randrange(700) if i % 20 else 0:04}",
            datetime.combine(slot_date, time(rng.randrange(24))),
        )
        score = rng.choice([0.0, 0.0, 0.5, 0.5, rng.random()])
        slots[key] = (
            *key,
            i // 2,
            slot_date,
            rng.choice("AAABBC"),
            rng.choice([0, 0, 1, None]),
            score,
        )
    return frame(spark, slots.values(), _SCHEMA)


def brute_force_selection_probability(
    score: float, group_scores: Sequence[float], top_fraction: float = 0.2
) -> float:
    """Return the probability that a score ranks in the top fraction of its group, with ties broken at random."""
    remaining_capacity = len(group_scores) * top_fraction - sum(
        other_score > score for other_score in group_scores
    )
    return min(1.0, max(0.0, remaining_capacity / group_scores.count(score)))


def brute_force_auc(rows: Sequence[Mapping], score_col: str = "score") -> float:
    """Compute ROC AUC by comparing every positive (no-show) with every negative (attended) slot."""
    positive_scores, negative_scores = (
        [row[score_col] for row in rows if row["label"] == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)
