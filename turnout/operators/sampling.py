"""Seeded sampling and shuffling of training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from turnout.functions.draws import lot
from turnout.functions.expressions import with_columns
from turnout.operators.groups import WindowGroups, count_of, cumulative
from turnout.operators.skew import profile_keys, estimate_sort_partitions
from turnout.operators.slots import SLOT_KEY

_ROWS_PER_RING = 50_000


def cap_rows_per_patient(df: DataFrame, num_draws: int, seed: int) -> DataFrame:
    """Sample rows per patient with replacement, keep each sampled row once, and add ``patient_rows``.

    This stops frequent visitors from dominating a model. Patients with few rows may also lose some.
    """
    sampled_indexes = ", ".join(
        f"pmod({lot(seed, f'draw {draw}', 'patient_id')}, patient_rows)"
        for draw in range(num_draws)
    )

    def filter_sampled_rows(slots: DataFrame, patients: WindowGroups) -> DataFrame:
        numbered = patients.fold(
            slots, ["slot_ts"], _place=cumulative(count_of()), patient_rows=count_of()
        )
        return numbered.filter(f"_place - 1 IN ({sampled_indexes})").drop("_place")

    [profile] = profile_keys(df, ["patient_id"])
    return replace(profile, tasks=estimate_sort_partitions(df)).apply(
        df, filter_sampled_rows
    )


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], row_count: int, seed: int
) -> DataFrame:
    """Add ``donor``, a struct with the given columns from another random row. Each row is a donor exactly once.

    Rows are randomly assigned to buckets of bounded size, and values are cyclically shifted by one row
    within each bucket. This permutes the table in one shuffle, without a global row number.
    """
    value_struct = f"struct({', '.join(columns)})"
    bucketed = with_columns(
        df,
        _ring=f"pmod({lot(seed, 'ring', *SLOT_KEY)}, {row_count // _ROWS_PER_RING + 1})",
        _seat=lot(seed, "seat", *SLOT_KEY),
    )
    window_spec = f"PARTITION BY _ring ORDER BY _seat, {', '.join(SLOT_KEY)}"
    donor_expr = f"coalesce(lead({value_struct}) OVER ({window_spec}), first({value_struct}) OVER ({window_spec}))"
    return with_columns(bucketed, donor=donor_expr).drop("_ring", "_seat")
