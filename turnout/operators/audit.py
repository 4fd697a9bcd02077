"""Audit past calls for violations of the call service's rules.

Calls and hospital stays are first aggregated to patient-day grain, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.codes import IS_REACHED
from turnout.functions.expressions import aggregate, with_columns
from turnout.operators.skew import profile_keys
from turnout.operators.suppression import COOLDOWN_DAYS

_MAX_DAY = 2**31 - 1
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _last_midnight_before(timestamp_expr: str) -> str:
    return f"bigint(unix_date(date({timestamp_expr} - INTERVAL 1 MICROSECOND)))"


def _disjoint_stays(admissions: DataFrame) -> DataFrame:
    """Trim each patient's stays to disjoint ranges of midnights, ``day`` to ``last_day``; earlier stays take precedence."""
    intervals_df = admissions.filter(
        "patient_id <> '' AND admitted_ts IS NOT NULL"
    ).selectExpr(
        "patient_id",
        "date(admitted_ts) AS admitted_on",
        f"{_last_midnight_before('admitted_ts')} + 1 AS first_day",
        f"coalesce({_last_midnight_before('discharged_ts')}, {_MAX_DAY}) AS last_day",
    )
    stays_df = aggregate(
        intervals_df.groupBy("patient_id", "admitted_on", "first_day"),
        last_day="max(last_day)",
    )
    prev_end_expr = f"max(last_day) OVER (PARTITION BY patient_id ORDER BY admitted_on, first_day {_PRECEDING_ROWS_FRAME})"
    disjoint_df = with_columns(
        stays_df, day=f"greatest(first_day, {prev_end_expr} + 1)"
    ).filter("day <= last_day")
    return disjoint_df.selectExpr(
        "patient_id", "day", "struct(last_day, admitted_on) AS stay"
    )


def _find_do_not_call_days(
    calls: DataFrame, admissions: DataFrame, opted_out: DataFrame
) -> DataFrame:
    """Return one row per patient, call date and violated suppression rule."""
    patient_days_df = aggregate(
        calls.groupBy("patient_id", "call_date"), reached=f"any({IS_REACHED})"
    )
    timeline_df = with_columns(
        patient_days_df, day="bigint(unix_date(call_date))"
    ).unionByName(_disjoint_stays(admissions), allowMissingColumns=True)
    window = "PARTITION BY patient_id ORDER BY day"
    cooldown_window = (
        f"{window} RANGE BETWEEN {COOLDOWN_DAYS} PRECEDING AND 1 PRECEDING"
    )
    enriched_df = with_columns(
        timeline_df,
        stay=f"max(stay) OVER ({window})",
        reached_on=f"max(IF(reached, call_date, NULL)) OVER ({cooldown_window})",
    )
    findings_expr = """stack(3,
        'opted_out', document_count IS NOT NULL, NULL,
        'admitted', stay.last_day >= day, stay.admitted_on,
        'reached_before', reached_on IS NOT NULL, reached_on) AS (finding, applies, evidence_date)"""
    call_days_df = enriched_df.filter("call_date IS NOT NULL").join(
        opted_out, "patient_id", "left"
    )
    return call_days_df.selectExpr(
        "struct(patient_id, call_date) AS patient_day", findings_expr
    ).filter("applies")


def audit_calls(
    calls: DataFrame, admissions: DataFrame, opted_out: DataFrame, agenda: DataFrame
) -> DataFrame:
    """Return one row per call and rule violation, with the date of the admission or earlier call as evidence.

    ``calls`` is a materialized table of calls to known patients, and ``agenda`` holds the appointments that
    were active as of each call time.
    """
    keyed_df = with_columns(
        calls,
        patient_day="struct(patient_id, call_date)",
        appointment_day="struct(appointment_id, call_date)",
    )
    patients, appointments = profile_keys(keyed_df, ["patient_day", "appointment_day"])
    do_not_call_df = patients.join(
        keyed_df,
        _find_do_not_call_days(calls, admissions, opted_out),
        "inner",
        spread_by="call_id",
    )
    due_df = agenda.selectExpr(
        "struct(appointment_id, date(call_ts) AS call_date) AS appointment_day"
    )
    unmatched_df = appointments.join(
        keyed_df.filter("appointment_id IS NOT NULL"),
        due_df,
        "left_anti",
        spread_by="call_id",
    )
    output_columns = ("call_id", "finding", "patient_id", "call_date", "evidence_date")
    not_due_df = with_columns(
        unmatched_df, finding="'not_due'", evidence_date="date(NULL)"
    )
    return do_not_call_df.select(*output_columns).union(
        not_due_df.select(*output_columns)
    )
