"""Queries that select patients to call. They score by historical no-show rate, so no model is required."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import metrics, selection
from turnout.operators.selection import PATIENT_DAY_KEY
from turnout.operators.slots import SLOT_KEY
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.settings import Settings
from turnout.sources.readers import Sources

_DUE_COLUMNS = (
    *SLOT_KEY,
    "run_date",
    "appointment_id",
    "slot_date",
    "clinic",
    "lead_days",
)
_TRIAL_ARM_COLUMNS = ("per_clinic_arm", "listed", "called", "by_call_centre")


def eligible_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return labelled slots eligible for the reminder service, based on booking lead time and per-clinic rules."""
    sources = Sources.in_folder(spark, data_dir)
    return stages.covered(stages.all_slots(sources, settings), sources).selectExpr(
        *SLOT_KEY,
        "appointment_id",
        "slot_date",
        "clinic",
        "code",
        "subagenda",
        "lead_days",
        "label",
    )


def due_for_call(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open appointments whose reminder is due on the run date."""
    return stages.due_slots(Sources.in_folder(spark, data_dir), settings).selectExpr(
        *_DUE_COLUMNS
    )


def suppress_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return appointments due for a call, excluding recently reached, admitted and opted-out patients."""
    sources = Sources.in_folder(spark, data_dir)
    return stages.exclude_suppressed_patients(
        stages.due_slots(sources, settings), sources, settings
    ).selectExpr(*_DUE_COLUMNS)


def patient_day_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the highest-risk appointment per patient and day."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    return patient_days.selectExpr(
        *PATIENT_DAY_KEY, "clinic", "score", "appointment_id", "slot_ts", "slots"
    )


def top_fraction_per_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each day's highest-risk fraction of patients and report every patient's selection probability."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    decisions = selection.select_top_fraction(
        patient_days, ["slot_date"], settings.listing
    )
    return decisions.selectExpr(
        *PATIENT_DAY_KEY, "clinic", "score", "group_size", "chance", "listed"
    )


def approx_daily_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the daily score threshold for the call list without ranking the patients."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    return selection.approx_cutoffs(patient_days, settings.listing.list_share)


def strategy_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build daily call lists with half the patients ranked within their clinic and the rest hospital-wide."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    decisions = selection.assign_strategy_arms(patient_days, settings.listing)
    return decisions.selectExpr(
        *PATIENT_DAY_KEY,
        "clinic",
        "score",
        "per_clinic_arm",
        "group_size",
        "chance",
        "listed",
    )


def trial_arms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Randomise the selected patients into control, call-centre and student-team arms."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    return selection.make_call_decisions(patient_days, settings.listing).selectExpr(
        *PATIENT_DAY_KEY, "clinic", "score", *_TRIAL_ARM_COLUMNS
    )


def replay_call_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build all daily call lists in one batch, applying each patient's decision to all their appointments that day."""
    scored = stages.rate_scored_slots(
        Sources.in_folder(spark, data_dir), settings, "call_ts"
    ).selectExpr(
        *SLOT_KEY,
        "appointment_id",
        "slot_date",
        "date(call_ts) AS call_date",
        "clinic",
        "label",
        "score",
    )
    return selection.call_list(scored, settings.listing).selectExpr(
        *scored.columns, "day_score", *_TRIAL_ARM_COLUMNS
    )


def daily_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the primary metric: the fraction of no-shows captured by selecting each day's highest-risk patients."""
    patient_days = stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    return metrics.daily_recall(patient_days, settings.listing.list_share)


def recall_by_list_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute no-show recall for several list sizes, ranking per day, per day and clinic, or overall."""
    return metrics.recall_by_list_share(
        stages.rate_scored_days(Sources.in_folder(spark, data_dir), settings)
    )
