"""Decide which slots the reminder service covers, and which of them are due for a call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from turnout.functions.call_calendar import call_window
from turnout.functions.codes import ABSENCE, LABEL, SHOW
from turnout.functions.expressions import literal, with_columns

# Nobody needs a reminder of a booking from this week, and the service looks three months ahead.
MIN_LEAD_DAYS = 7
MAX_LEAD_DAYS = 89
# What the rules read of a slot, beside its clinic.
JUDGED_COLUMNS = ("outcome", "lead_days", "code", "subagenda")


def _breaks_rule(column: str) -> str:
    """Test a value against its clinic's allow or deny list. Null is in no list; no rule bars nothing."""
    return f"{column}_rule.allow <=> (NOT coalesce(array_contains({column}_rule.codes, {column}), false))"


_EXCLUSIONS = {
    "no_clinic": "clinic IS NULL",
    "other_outcome": f"outcome IS NOT NULL AND outcome NOT IN ('{SHOW}', '{ABSENCE}')",
    "lead_unknown": "lead_days IS NULL",
    "lead_short": f"lead_days < {MIN_LEAD_DAYS}",
    "lead_long": f"lead_days > {MAX_LEAD_DAYS}",
    "code_rule": _breaks_rule("code"),
    "subagenda_rule": _breaks_rule("subagenda"),
}


def _with_rules(slots: DataFrame, clinic_settings: DataFrame) -> DataFrame:
    return slots.join(
        clinic_settings.selectExpr("clinic", "code_rule", "subagenda_rule"),
        "clinic",
        "left",
    )


def eligibility_verdicts(slots: DataFrame, clinic_settings: DataFrame) -> DataFrame:
    """Add ``verdict``: the first rule that excludes the slot, or 'eligible'."""
    cases = " ".join(
        f"WHEN {test} THEN '{verdict}'" for verdict, test in _EXCLUSIONS.items()
    )
    judged = with_columns(
        _with_rules(slots, clinic_settings), verdict=f"CASE {cases} ELSE 'eligible' END"
    )
    return judged.drop("code_rule", "subagenda_rule")


def eligible_slots(
    slots: DataFrame, clinic_settings: DataFrame, any_clinic: bool = False
) -> DataFrame:
    """Keep the slots that the service covers, with ``label`` 1 for an absence, 0 for a show or null.

    Filter only after deriving features: the other slots still count as history. ``any_clinic`` also
    admits slots outside the active clinics.
    """
    tests = [
        test
        for verdict, test in _EXCLUSIONS.items()
        if not (any_clinic and verdict == "no_clinic")
    ]
    eligible = _with_rules(slots, clinic_settings).filter(
        " AND ".join(f"NOT ({test})" for test in tests)
    )
    return with_columns(eligible, label=LABEL).drop("code_rule", "subagenda_rule")


def due_for_call(
    eligible: DataFrame, run_date: date, period_days: int = 1
) -> DataFrame:
    """Keep the open slots whose reminder falls on the run date, and add ``run_date``."""
    window = call_window(run_date, period_days)
    # A filter on the slot's key, unlike one on its date, can be pushed below the merging of combined slots.
    due = eligible.filter(
        f"label IS NULL AND {window.covers('date(slot_ts)')}" if window else "false"
    )
    return with_columns(due, run_date=literal(run_date))
