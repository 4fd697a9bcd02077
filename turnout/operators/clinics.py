"""Assign mutations to clinics, fill in missing reasons and select the cohort for a period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnout.functions.codes import IN_PERSON
from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.operators.groups import WindowGroups, first_per_key, max_of
from turnout.operators.skew import KeyProfile, profile_keys
from turnout.settings import HISTORY_DAYS, DateRange

RADIOLOGY = "Radiologie"
CLINIC_OR_NONE = "coalesce(clinic, '(none)')"


def _map_codes_to_clinics(clinic_settings: DataFrame, level: str) -> DataFrame:
    """Map each agenda or sub-agenda code to one active clinic, breaking ties by ascending clinic name."""
    codes_df = clinic_settings.filter("active").selectExpr(
        "clinic", f"explode({level}s) AS {level}"
    )
    return aggregate(codes_df.groupBy(level), **{f"_{level}_clinic": "min(clinic)"})


def assign_clinic(df: DataFrame, clinic_settings: DataFrame) -> DataFrame:
    """Add ``clinic`` and ``matched_on`` by matching on the sub-agenda, falling back to the agenda.

    Rows that match no active clinic are kept because they are part of a patient's history.
    """
    for level in ("subagenda", "agenda"):
        df = df.join(_map_codes_to_clinics(clinic_settings, level), level, "left")
    return with_columns(
        df,
        clinic="coalesce(_subagenda_clinic, _agenda_clinic)",
        matched_on="nvl2(_subagenda_clinic, 'subagenda', nvl2(_agenda_clinic, 'agenda', NULL))",
    ).drop("_subagenda_clinic", "_agenda_clinic")


def fill_missing_reasons(
    mutations: DataFrame,
    radiology_reasons: DataFrame,
    appointments: KeyProfile,
    clinic: str = RADIOLOGY,
) -> DataFrame:
    """Fill missing radiology reasons with the latest reason from the radiology system, and add ``reason_source``."""
    latest_reasons_df = first_per_key(
        radiology_reasons.filter("reason <> ''"),
        ["appointment_id"],
        ["recorded_ts DESC NULLS LAST", "reason"],
    ).selectExpr("appointment_id", "reason AS _outside_reason")
    fallback_expr = f"IF(clinic = {literal(clinic)}, _outside_reason, NULL)"
    return with_columns(
        appointments.join(mutations, latest_reasons_df, "left", spread_by="seq"),
        reason=f"coalesce(reason, {fallback_expr})",
        reason_source=f"nvl2(reason, 'log', nvl2({fallback_expr}, 'radiology', NULL))",
    ).drop("_outside_reason")


def _filter_cohort_patients(plans: DataFrame, patients: WindowGroups) -> DataFrame:
    return patients.fold(plans, in_cohort=max_of("qualifies")).filter("in_cohort")


def get_patient_appointment_ids(cohort: DataFrame, log: DataFrame) -> DataFrame:
    """Return the ``appointment_id`` of each log row whose ``patient_id`` appears in ``cohort``."""
    [patients] = profile_keys(log, ["patient_id"])
    matched_df = patients.join(
        log,
        cohort.select("patient_id").distinct(),
        "left_semi",
        spread_by="appointment_id",
    )
    return matched_df.select("appointment_id")


def candidate_cohort_appointments(
    log: DataFrame, period: DateRange, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Select a superset of :func:`cohort_appointments` from the raw log, using filters that allow predicate pushdown."""
    in_person_df = log.filter(IN_PERSON)
    plans = in_person_df.filter(
        period.with_history(history_days).covers_text("planned_date")
    )
    if (period.last - period.first).days >= history_days:
        # Skip the semi-join: for a period this long, nearly every patient in the lookback window is in the cohort.
        return plans.select("appointment_id")
    return get_patient_appointment_ids(
        in_person_df.filter(period.covers_text("planned_date")), plans
    )


def cohort_appointments(
    mutations: DataFrame,
    patients: KeyProfile,
    period: DateRange,
    history_days: int = HISTORY_DAYS,
    any_clinic: bool = False,
) -> DataFrame:
    """Return the IDs of the appointments needed to compute features for a period.

    The cohort is every patient who was ever scheduled for an in-person visit within the period, at an active clinic
    or, with ``any_clinic``, anywhere. Their in-person appointments across the whole hospital are included, back to
    the start of the lookback window.
    """
    in_range_df = mutations.filter(
        f"{IN_PERSON} AND {period.with_history(history_days).covers('planned_date')}"
    )
    plans = aggregate(
        in_range_df.groupBy("appointment_id", "patient_id"),
        qualifies=f"any((clinic IS NOT NULL OR {literal(any_clinic)}) AND {period.covers('planned_date')})",
    )
    return (
        patients.apply(plans, _filter_cohort_patients)
        .select("appointment_id")
        .distinct()
    )
