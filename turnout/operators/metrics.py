"""Evaluation metrics for no-show risk scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate, create_literal_df, with_columns
from turnout.operators.groups import WindowGroups, count_of, cumulative, sum_of
from turnout.operators.selection import (
    patient_day_risk,
    count_by_score,
    selection_probability_expr,
)
from turnout.operators.skew import apply_per_key
from turnout.operators.slots import SLOT_KEY

SHARE_PERCENTS = (5, 10, 20, 35, 50)
CALIBRATION_BANDS = 10

# The (date, clinic) partition expressions for each ranking scope.
_RANKINGS = {
    "per_day": ("slot_date", "string(NULL)"),
    "per_day_clinic": ("slot_date", "clinic"),
    "overall": ("date(NULL)", "string(NULL)"),
}


def roc_area(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, counting ties as half; null unless both labels occur."""

    def add_cumulative_shows(
        score_counts: DataFrame, groups: WindowGroups
    ) -> DataFrame:
        return groups.within(*group_cols[1:]).fold(
            score_counts, ["score"], shows_through=cumulative(sum_of("shows"))
        )

    score_counts = aggregate(
        scored.filter("score IS NOT NULL").groupBy(*group_cols, "score"),
        shows="count_if(label = 0)",
        absences="double(count_if(label = 1))",
    )
    return aggregate(
        apply_per_key(score_counts, group_cols[0], add_cumulative_shows).groupBy(
            *group_cols
        ),
        auc="try_divide(sum(absences * (shows_through - shows / 2)), sum(absences) * sum(shows))",
    )


def _expected_true_positives(
    patient_days: DataFrame, group_cols: Sequence[str], share: float
) -> DataFrame:
    score_counts = count_by_score(
        patient_days, ["slot_date", *group_cols], absences="sum(absences)"
    )
    return with_columns(
        score_counts, caught=f"absences * {selection_probability_expr(share)}"
    )


def daily_recall(patient_days: DataFrame, share: float) -> DataFrame:
    """Compute the expected recall of the daily call list, per date and pooled as period 'all'.

    No random sampling is involved: each no-show is weighted by the patient's selection probability.
    """
    periods = aggregate(
        _expected_true_positives(patient_days, [], share).rollup("slot_date"),
        patient_days="sum(tied)",
        absences="sum(absences)",
        expected_caught="sum(caught)",
        recall="try_divide(sum(caught), sum(absences))",
    )
    return periods.selectExpr(
        "coalesce(string(slot_date), 'all') AS period", "* EXCEPT (slot_date)"
    )


def pooled_recall(
    scored: DataFrame, group_cols: Sequence[str], share: float
) -> DataFrame:
    """Compute each group's ``recall`` over all dates, selecting its highest-risk patients each day."""
    true_positives = _expected_true_positives(
        patient_day_risk(scored.filter("score IS NOT NULL"), group_cols),
        group_cols,
        share,
    )
    # Floating-point sums are order-dependent; round so that equal recalls compare as equal.
    return aggregate(
        true_positives.groupBy(*group_cols),
        recall="round(try_divide(sum(caught), sum(absences)), 12)",
    )


def recall_by_list_share(
    patient_days: DataFrame, percents: Sequence[int] = SHARE_PERCENTS
) -> DataFrame:
    """Compute recall at each call list size, ranking patients per day, per day and clinic, and overall."""
    scope_structs = ", ".join(
        f"struct('{name}' AS ranking, {day} AS day, {clinic} AS clinic)"
        for name, (day, clinic) in _RANKINGS.items()
    )
    candidates = patient_days.selectExpr(
        "score", "absences", f"explode(array({scope_structs})) AS scope"
    )
    probability_structs = ", ".join(
        f"struct({p} AS share_percent, {selection_probability_expr(p / 100)} AS chance)"
        for p in percents
    )
    score_counts = count_by_score(
        candidates, ["scope"], absences="sum(absences)"
    ).selectExpr(
        "scope.ranking", "tied", "absences", f"inline(array({probability_structs}))"
    )
    zero_counts = create_literal_df(
        patient_days.sparkSession,
        [
            (ranking, 0, 0, percent, 0.0)
            for ranking in _RANKINGS
            for percent in percents
        ],
        "ranking string, tied bigint, absences bigint, share_percent int, chance double",
    )
    totals = aggregate(
        score_counts.union(zero_counts).groupBy("ranking", "share_percent"),
        expected_listed="sum(tied * chance)",
        absences="sum(absences)",
        expected_caught="sum(absences * chance)",
    )
    return with_columns(
        totals,
        recall="try_divide(expected_caught, absences)",
        caught_per_call="try_divide(expected_caught, expected_listed)",
    )


def calibration(scored: DataFrame, num_bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Compare predicted and observed no-show rates per clinic and score quantile band, numbered by increasing risk."""

    def assign_band(df: DataFrame, clinics: WindowGroups) -> DataFrame:
        ranked = clinics.fold(
            df,
            ["score", *SLOT_KEY],
            place=cumulative(count_of()),
            clinic_rows=count_of(),
        )
        return with_columns(
            ranked, band=f"int(1 + {num_bands} * (place - 1) DIV clinic_rows)"
        )

    labelled = scored.filter("label IS NOT NULL").selectExpr(
        "clinic", "score", "label", *SLOT_KEY
    )
    return aggregate(
        apply_per_key(labelled, "clinic", assign_band).groupBy("clinic", "band"),
        slots="count(*)",
        absences="count_if(label = 1)",
        # Clamp the mean so that floating-point error cannot push a band of equal scores above the next band.
        mean_score="least(greatest(avg(score), min(score)), max(score))",
        observed_share="avg(label)",
        brier="avg(pow(score - label, 2))",
    )
