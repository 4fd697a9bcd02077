"""Build the call list from scored slots: rank patients per day, break ties randomly and assign trial arms.

A daily run has only a few dates, so a date can easily be a heavy key. Rows for heavy dates are never sorted
by score. Instead, each group's cutoff is derived from row counts per score, and rows are compared against
that cutoff. For all other dates, every decision is computed in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from turnout.functions.draws import lot, uniform
from turnout.functions.expressions import aggregate, flag, literal, with_columns
from turnout.operators.groups import (
    WindowGroups,
    SplitWindowGroups,
    count_of,
    cumulative,
    sum_of,
)
from turnout.operators.skew import apply_per_key
from turnout.runtime import broadcast_if_small, materialize
from turnout.settings import CallListSettings

PATIENT_DAY_KEY = ("patient_id", "slot_date")
DECISION_COLUMNS = ("per_clinic_arm", "chance", "listed", "called", "by_call_centre")


def patient_day_risk(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each patient's highest-risk slot per day, since calls are made per patient, not per appointment.

    Also adds the counts ``slots``, ``labelled`` and ``absences`` for each patient-day.
    """
    slot_columns = [
        name
        for name in ("clinic", "score", "appointment_id", "slot_ts")
        if name not in by
    ]
    patient_days = aggregate(
        scored_df.groupBy(*by, *PATIENT_DAY_KEY),
        riskiest=f"min_by(struct({', '.join(slot_columns)}), struct(score IS NULL, -score, appointment_id, slot_ts))",
        slots="count(*)",
        labelled="count(label)",
        absences="count_if(label = 1)",
    )
    return patient_days.selectExpr(
        *by, *PATIENT_DAY_KEY, "riskiest.*", "slots", "labelled", "absences"
    )


def _rank_score_counts(score_counts: DataFrame, groups: WindowGroups) -> DataFrame:
    tied_sum = sum_of("tied")
    return with_columns(
        groups.fold(
            score_counts, ["-score"], above=cumulative(tied_sum), group_size=tied_sum
        ),
        above="above - tied",
    )


def count_by_score(
    rows: DataFrame, by: Sequence[str], **aggregations: str
) -> DataFrame:
    """Return one row per group and score, counting rows ``tied`` at it, rows ``above`` it and the ``group_size``."""
    score_counts = aggregate(
        rows.groupBy(*by, "score"), tied="count(*)", **aggregations
    )
    return apply_per_key(
        score_counts,
        by[0],
        lambda df, groups: _rank_score_counts(df, groups.within(*by[1:])),
    )


def selection_probability_expr(share: float) -> str:
    """Build a SQL expression for the selection probability at each score, so the expected fraction equals ``share``.

    The quota remaining after higher scores is split evenly among tied rows. Integer arithmetic avoids
    rounding errors for probabilities of exactly 0 or 1.
    """
    numerator, denominator = (
        Fraction(share).limit_denominator(1_000_000).as_integer_ratio()
    )
    return f"least(greatest((group_size * {numerator} - above * {denominator}) / (tied * {denominator}), 0), 1)"


def _probabilities_by_rank(
    rows: DataFrame, by: Sequence[str], share: float
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(by)} ORDER BY score DESC"
    ranked_df = with_columns(
        rows,
        above=f"rank() OVER ({window_spec}) - 1L",
        tied=f"count(*) OVER ({window_spec} RANGE CURRENT ROW)",
        group_size=f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    )
    return with_columns(ranked_df, chance=selection_probability_expr(share)).drop(
        "above", "tied"
    )


def _probabilities_by_cutoff(
    rows: DataFrame, by: Sequence[str], share: float
) -> DataFrame:
    rows = materialize(with_columns(rows, _group=f"struct({', '.join(by)})"))
    score_counts = _rank_score_counts(
        aggregate(rows.groupBy("_group", "score"), tied="count(*)"),
        SplitWindowGroups(("_group",)),
    )
    cutoffs = aggregate(
        with_columns(score_counts, chance=selection_probability_expr(share)).groupBy(
            "_group"
        ),
        group_size="max(group_size)",
        _cutoff="min(IF(chance > 0, score, NULL))",
        _cutoff_chance="min(IF(chance > 0, chance, NULL))",
    )
    probability_expr = "CASE WHEN score > _cutoff THEN 1 WHEN score = _cutoff THEN _cutoff_chance ELSE 0 END"
    joined_df = with_columns(
        rows.join(broadcast_if_small(cutoffs), "_group"), chance=probability_expr
    )
    return joined_df.drop("_group", "_cutoff", "_cutoff_chance")


def _sample_call_list(
    rows: DataFrame,
    days: WindowGroups,
    within: Sequence[str],
    listing: CallListSettings,
) -> DataFrame:
    add_probabilities = (
        _probabilities_by_cutoff
        if isinstance(days, SplitWindowGroups)
        else _probabilities_by_rank
    )
    listed_expr = flag(f"{uniform(listing.seed, 'listed', *PATIENT_DAY_KEY)} < chance")
    return with_columns(
        add_probabilities(rows, days.within(*within).keys, listing.list_share),
        listed=listed_expr,
    )


def select_top_fraction(
    patient_days: DataFrame, by: Sequence[str], listing: CallListSettings
) -> DataFrame:
    """Flag each group's top fraction by risk, breaking ties randomly; adds ``group_size``, ``chance`` and ``listed``."""
    return apply_per_key(
        patient_days, by[0], partial(_sample_call_list, within=by[1:], listing=listing)
    )


def approx_cutoffs(patient_days: DataFrame, share: float) -> DataFrame:
    """Estimate each date's cutoff score with a quantile sketch, with exact counts of the rows above and at it."""
    scores = materialize(patient_days.selectExpr("slot_date", "score"))
    cutoffs = aggregate(
        scores.groupBy("slot_date"),
        cutoff=f"percentile_approx(score, {literal(1.0 - share)})",
    )
    return aggregate(
        scores.join(broadcast_if_small(cutoffs), "slot_date").groupBy("slot_date"),
        patient_days="count(*)",
        cutoff="first(cutoff)",
        above_cutoff="count_if(score > cutoff)",
        at_cutoff="count_if(score = cutoff)",
    )


def assign_strategy_arms(
    patient_days: DataFrame, listing: CallListSettings
) -> DataFrame:
    """Split patients between two selection strategies for comparison, and select the call list under each.

    An exact fraction of each clinic's patients per day is randomly assigned to ``per_clinic_arm`` 1 and ranked
    within that clinic. All other patients are ranked hospital-wide.
    """

    def assign_arm(rows: DataFrame, days: WindowGroups) -> DataFrame:
        random_order = [lot(listing.seed, "arm", *PATIENT_DAY_KEY), "patient_id"]
        numbered_df = days.within("clinic").fold(
            rows, random_order, _place=cumulative(count_of()), _patients=count_of()
        )
        in_clinic_arm = (
            f"_place <= rint(_patients * {literal(listing.per_clinic_share)})"
        )
        return with_columns(numbered_df, per_clinic_arm=flag(in_clinic_arm)).drop(
            "_place", "_patients"
        )

    ranking_keys = ["per_clinic_arm", "IF(per_clinic_arm = 1, clinic, NULL)"]
    return apply_per_key(
        patient_days,
        "slot_date",
        assign_arm,
        partial(_sample_call_list, within=ranking_keys, listing=listing),
    )


def assign_trial_arms(df: DataFrame, listing: CallListSettings) -> DataFrame:
    """Randomise listed patients into ``called`` and controls, and calls into ``by_call_centre`` and students.

    If no patients are listed there is no trial, and ``per_clinic_arm`` is set to 0.
    """
    is_called = f"listed = 1 AND {uniform(listing.seed, 'called', *PATIENT_DAY_KEY)} < {literal(listing.called_share)}"
    is_call_centre = f"{uniform(listing.seed, 'caller', *PATIENT_DAY_KEY)} < {literal(listing.call_centre_share)}"
    assigned_df = with_columns(
        df,
        called=flag(is_called),
        by_call_centre=flag(f"{is_called} AND {is_call_centre}"),
    )
    return (
        with_columns(assigned_df, per_clinic_arm="0")
        if df.filter("listed = 1").isEmpty()
        else assigned_df
    )


def make_call_decisions(
    patient_days: DataFrame, listing: CallListSettings
) -> DataFrame:
    """Assign the selection strategy, call list membership and trial arm for each patient-day."""
    return assign_trial_arms(assign_strategy_arms(patient_days, listing), listing)


def join_decisions_to_slots(
    scored_df: DataFrame,
    patient_days: DataFrame,
    decision_columns: Sequence[str] = DECISION_COLUMNS,
) -> DataFrame:
    """Join each patient-day's decisions and ``day_score`` to its slots; decisions default to 0 for unranked days."""
    # A struct join key is null-safe, so rows with a null patient_id still match.
    join_key = f"struct({', '.join(PATIENT_DAY_KEY)}) AS _patient_day"
    decisions_df = patient_days.selectExpr(
        join_key, "score AS day_score", *decision_columns
    )
    joined_df = (
        scored_df.drop("day_score", *decision_columns)
        .selectExpr("*", join_key)
        .join(decisions_df, "_patient_day", "left")
    )
    return joined_df.drop("_patient_day").fillna(0, subset=list(decision_columns))


def call_list(scored_df: DataFrame, listing: CallListSettings) -> DataFrame:
    """Decide for every scored slot whether its patient is listed and called that day, and by whom."""
    slots = materialize(scored_df)
    patient_days = patient_day_risk(slots.filter("score IS NOT NULL"))
    return join_decisions_to_slots(slots, make_call_decisions(patient_days, listing))


def backtest_selection(scored_df: DataFrame, listing: CallListSettings) -> DataFrame:
    """Select each past day's highest-risk patients and add ``day_recall``, the fraction of its no-shows listed."""
    slots = materialize(scored_df)
    patient_days = select_top_fraction(patient_day_risk(slots), ["slot_date"], listing)
    daily_recall = aggregate(
        patient_days.groupBy("slot_date"),
        day_recall="try_divide(sum(absences * listed), sum(absences))",
    )
    return join_decisions_to_slots(slots, patient_days, ["chance", "listed"]).join(
        broadcast_if_small(daily_recall), "slot_date"
    )
