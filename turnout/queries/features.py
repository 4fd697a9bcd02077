"""Queries that compute slot features over the full change log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import context, history
from turnout.operators.slots import SLOT_KEY
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.settings import CATEGORICAL_FEATURES, NUMERIC_FEATURES, Settings
from turnout.sources.readers import Sources


def slot_outcome_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each slot as a show, no-show or reschedule, and add the timestamp at which its reminder is due."""
    columns = (
        "appointment_id",
        "action_ts",
        "call_ts",
        "moved",
        "moved_by_patient",
        "is_show",
        "is_absence",
    )
    return stages.flagged_slots(
        Sources.in_folder(spark, data_dir), settings, columns
    ).selectExpr(*SLOT_KEY, *columns)


def appointment_change_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the appointment's running reschedule counts at each slot: total, patient-initiated and provider-initiated."""
    columns = (
        "appointment_id",
        "appt_moves",
        "appt_patient_moves",
        "appt_provider_changes",
    )
    with_counts = stages.flagged_slots(
        Sources.in_folder(spark, data_dir), settings, columns, history.running_changes
    )
    return with_counts.selectExpr(*SLOT_KEY, *columns)


def rolling_history_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the patient's shows, no-shows and reschedules in the year before each slot, excluding the last three working days."""
    return stages.slots_with_rolling_counts(
        Sources.in_folder(spark, data_dir), settings
    ).selectExpr(
        *SLOT_KEY,
        "prior_slots",
        "prior_shows",
        "prior_absences",
        "prior_moves",
        "prior_patient_moves",
        "absence_rate",
        "is_new_patient",
    )


def _build_recency_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    sources = Sources.in_folder(spark, data_dir)
    slots = stages.flagged_slots(sources, settings, history.RECENCY_COLUMNS)
    return history.with_call_timestamp(
        sources.profile.patients.apply(slots, history.latest_before_call)
    )


def time_since_last_visit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the patient's latest show and no-show as of each slot's call time, and the days from each to the slot."""
    return _build_recency_features(spark, data_dir, settings).selectExpr(
        *SLOT_KEY,
        "call_ts",
        "last_show_ts",
        "last_absence_ts",
        "days_since_show",
        "days_since_absence",
    )


def previous_day_outcome(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the outcome of the patient's latest slot on or before each slot's call date."""
    return _build_recency_features(spark, data_dir, settings).selectExpr(
        *SLOT_KEY, "call_ts", "previous_slot_ts", "previous_outcome"
    )


def _build_punctuality_features(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    sources = Sources.in_folder(spark, data_dir)
    slots = stages.flagged_slots(sources, settings, history.VISIT_COLUMNS)
    return history.add_punctuality_features(
        sources.profile.patients.gather(slots), settings.history_days
    )


def arrival_punctuality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return how many minutes early each patient arrived on each visit day, with their one-year rolling median."""
    visits = _build_punctuality_features(spark, data_dir, settings).filter("is_visit")
    return visits.selectExpr(
        "patient_id", "slot_date", "slot_ts", "minutes_early", "year_median"
    )


def rolling_punctuality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the patient's rolling median punctuality for each slot, lagged by one visit."""
    return _build_punctuality_features(spark, data_dir, settings).selectExpr(
        *SLOT_KEY, "median_minutes_early"
    )


def appointments_per_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the patient's appointments on each slot's date that were still active when its reminder was due."""
    slots = history.with_call_timestamp(
        stages.all_slots(Sources.in_folder(spark, data_dir), settings)
    )
    return history.appointments_per_day(slots).selectExpr(
        *SLOT_KEY, "slot_date", "is_live", "appts_that_day"
    )


def history_known_at_call(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute point-in-time history counts as of each slot's call time, to avoid look-ahead bias in backtests."""
    sources = Sources.in_folder(spark, data_dir)
    slots = history.with_call_timestamp(stages.all_slots(sources, settings))
    pruned = slots.selectExpr(
        *SLOT_KEY, "appointment_id", "kind", "outcome", "action_ts", "call_ts"
    )
    with_counts = sources.profile.patients.apply(
        pruned, partial(history.known_at_call, history_days=settings.history_days)
    )
    return with_counts.selectExpr(*SLOT_KEY, "call_ts", *history.KNOWN_AT_CALL)


def distance_to_site(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the distance in metres from the patient's postcode to the hospital for each slot."""
    sources = Sources.in_folder(spark, data_dir)
    postcodes = context.postcode_dimension(sources["postcodes"])
    slots = stages.all_slots(sources, settings)
    with_distance = context.add_distance_to_site(
        slots, postcodes, sources.profile.postcodes, settings.site
    )
    return with_distance.selectExpr(*SLOT_KEY, "postcode", "distance_m")


def calendar_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each slot's weekday, month, hour and holiday flag."""
    sources = Sources.in_folder(spark, data_dir)
    slots = context.add_holiday_flag(
        stages.all_slots(sources, settings), sources["school_holidays"]
    )
    return context.add_calendar_features(slots).selectExpr(
        *SLOT_KEY, "weekday", "month_name", "slot_hour", "is_holiday"
    )


def build_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build all slot features: attendance history, recency, punctuality, distance, daily appointment count and calendar."""
    columns = (
        *SLOT_KEY,
        "appointment_id",
        "slot_date",
        "outcome",
        "call_ts",
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
        "prior_slots",
        "prior_moves",
        "absence_rate",
        "is_new_patient",
        "appt_moves",
        "appt_provider_changes",
        "slot_hour",
        "is_holiday",
    )
    sources = Sources.in_folder(spark, data_dir)
    postcodes = context.postcode_dimension(sources["postcodes"])
    features = stages.with_features(
        stages.all_slots(sources, settings),
        sources.profile,
        postcodes,
        settings,
        columns,
    )
    return context.add_holiday_flag(features, sources["school_holidays"]).selectExpr(
        *columns
    )
