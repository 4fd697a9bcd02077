"""Reports on attendance and on the change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnout.functions.codes import NO_SHOW, BY_PROVIDER, IN_PERSON, IS_NO_SHOW, LABEL
from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.operators.clinics import CLINIC_OR_NONE
from turnout.operators.groups import WindowGroups, max_of, lag_of, cumulative

REBOOKING_DAYS = 90

# 2^14 registers give distinct counts with a standard error of 0.8%.
_HLL_PRECISION = 14
# A frequent-items sketch of this size has an error below 0.2% of the row count.
_TRACKED_VALUES = 2_000
_FREQUENT_SHARE = 0.0075
_SKETCH_MERGERS = 64


def eligibility_funnel(slots_with_verdict: DataFrame) -> DataFrame:
    """Count the slots and patients per clinic and eligibility verdict."""
    counts = aggregate(
        with_columns(slots_with_verdict, clinic=CLINIC_OR_NONE).groupBy(
            "clinic", "verdict"
        ),
        slots="count(*)",
        patients="count(DISTINCT patient_id)",
    )
    return with_columns(
        counts, clinic_share="slots / sum(slots) OVER (PARTITION BY clinic)"
    )


def absence_rates(slots: DataFrame) -> DataFrame:
    """Count no-shows and lost minutes per clinic and month, with rollup totals under '(all)'."""
    with_month = with_columns(
        slots, clinic=CLINIC_OR_NONE, slot_month="date_format(slot_date, 'yyyy-MM')"
    )
    rates = aggregate(
        with_month.rollup("clinic", "slot_month"),
        slots="count(*)",
        labelled=f"count({LABEL})",
        absences=f"count_if({IS_NO_SHOW})",
        late_changes=f"count_if({IS_NO_SHOW} AND kind IN ('rescheduled', 'cancelled'))",
        provider_caused=f"count_if(outcome = '{BY_PROVIDER}')",
        lost_minutes=f"coalesce(sum(IF({IS_NO_SHOW}, duration, 0)), 0)",
        absence_patients=f"count(DISTINCT IF({IS_NO_SHOW}, patient_id, NULL))",
        absence_share=f"avg({LABEL})",
    )
    return rates.fillna("(all)", subset=["clinic", "slot_month"])


def rebooking_chains(slots: DataFrame, patients: WindowGroups) -> DataFrame:
    """Chain each no-show to the patient's subsequent slots at that clinic, up to the first that is not missed.

    Slots are sessionized in time order, so one scan finds chains of any length.
    """
    patient_clinics = patients.within("clinic")
    final_slots = slots.filter("moved = 0 AND clinic IS NOT NULL")
    with_missed_date = patient_clinics.fold(
        final_slots,
        ["slot_ts"],
        missed_date=lag_of(f"IF({IS_NO_SHOW}, slot_date, NULL)"),
    )
    is_rebooking = (
        f"coalesce(datediff(slot_date, missed_date) <= {REBOOKING_DAYS}, false)"
    )
    chain_start = cumulative(max_of("slot_ts", f"NOT {is_rebooking}"))
    chain_slots = patient_clinics.fold(
        with_missed_date.filter(f"{is_rebooking} OR {IS_NO_SHOW}"),
        ["slot_ts"],
        start_ts=chain_start,
    )
    chains = aggregate(
        chain_slots.groupBy("patient_id", "start_ts", "clinic"),
        missed_slots=f"count_if(outcome = '{NO_SHOW}')",
        end_slot_ts="max(slot_ts)",
        end_outcome="max_by(outcome, slot_ts)",
        delay_days="datediff(max(slot_date), min(slot_date))",
    )
    return chains.withColumnRenamed("start_ts", "slot_ts")


def distinct_patients(mutations: DataFrame) -> DataFrame:
    """Estimate distinct patients with in-person bookings per clinic (or '(all)') and period (month, year or 'all').

    HyperLogLog sketches are built once per clinic and month, then merged for the coarser totals.
    """
    plans = mutations.filter(f"{IN_PERSON} AND planned_date IS NOT NULL").selectExpr(
        "patient_id",
        f"{CLINIC_OR_NONE} AS clinic",
        "trunc(planned_date, 'month') AS month",
    )
    monthly_sketches = aggregate(
        plans.groupBy("clinic", "month"),
        mutations="count(*)",
        sketch=f"hll_sketch_agg(patient_id, {_HLL_PRECISION})",
    )
    clinic_sketches = with_columns(
        monthly_sketches, clinic="explode(array_distinct(array(clinic, '(all)')))"
    )
    period_sketches = with_columns(
        clinic_sketches,
        period="explode(array(left(string(month), 7), left(string(month), 4), 'all'))",
    )
    return aggregate(
        period_sketches.groupBy("clinic", "period"),
        mutations="sum(mutations)",
        patients="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def frequent_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the string values that occur in at least 1% of rows, and none under 0.5%, in one pass with bounded memory."""
    value_structs = ", ".join(
        f"struct({literal(name)} AS column_name, coalesce({name}, '') AS value)"
        for name in columns
    )
    unpivoted = df.selectExpr(
        f"spark_partition_id() % {_SKETCH_MERGERS} AS merger",
        f"inline(array({value_structs}))",
    )
    partial_sketches = aggregate(
        unpivoted.groupBy("column_name", "merger"),
        total_rows="count(*)",
        sketch=f"approx_top_k_accumulate(value, {_TRACKED_VALUES})",
    )
    merged_sketches = aggregate(
        partial_sketches.groupBy("column_name"),
        total_rows="sum(total_rows)",
        sketch=f"approx_top_k_combine(sketch, {_TRACKED_VALUES})",
    )
    top_values = merged_sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {int(2 / _FREQUENT_SHARE)})) AS (key_value, estimated_rows)",
        "total_rows",
    )
    return top_values.filter(
        f"key_value <> '' AND estimated_rows >= total_rows * {_FREQUENT_SHARE}"
    )
