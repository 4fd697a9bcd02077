"""Queries for booked time slots and their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import slots
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.settings import Settings
from turnout.sources.readers import Sources

_CANDIDATE_COLUMNS = (
    "seq",
    "patient_id",
    "appointment_id",
    "slot_date",
    "slot_ts",
    "action_ts",
    "outcome",
    "reason",
    "duration",
    "code",
    "arrival_time",
)


def _candidates(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    sources = Sources.in_folder(spark, data_dir)
    return slots.slot_candidates(
        sources.mutations, sources.profile.appointments, settings.run_date
    )


def attended_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return attended in-person appointments."""
    return (
        _candidates(spark, data_dir, settings)
        .filter("kind = 'attended'")
        .selectExpr(*_CANDIDATE_COLUMNS)
    )


def missed_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return in-person appointments recorded as missed, labelled by the responsible party."""
    return (
        _candidates(spark, data_dir, settings)
        .filter("kind = 'missed'")
        .selectExpr(*_CANDIDATE_COLUMNS)
    )


def rescheduled_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return slots vacated by rescheduling to another day, labelled by initiator and notice period."""
    rescheduled = _candidates(spark, data_dir, settings).filter("kind = 'rescheduled'")
    return rescheduled.selectExpr(*_CANDIDATE_COLUMNS, "notice_hours")


def cancelled_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cancelled in-person appointments, labelled as timely, late or provider-initiated."""
    cancelled = _candidates(spark, data_dir, settings).filter("kind = 'cancelled'")
    return cancelled.selectExpr(*_CANDIDATE_COLUMNS, "notice_hours")


def planned_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the in-person appointments currently scheduled for the next 30 days."""
    return (
        _candidates(spark, data_dir, settings)
        .filter("kind = 'planned'")
        .selectExpr(*_CANDIDATE_COLUMNS)
    )


def build_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every time slot booked for a patient, with its outcome."""
    return stages.all_slots(Sources.in_folder(spark, data_dir), settings).selectExpr(
        *slots.SLOT_KEY,
        "appointment_id",
        "seq",
        "kind",
        "slot_date",
        "slot_time",
        "action_ts",
        "outcome",
        "reason",
        "notice_hours",
        "lead_days",
        "duration",
        "code",
        "arrival_time",
        "subagenda",
        "postcode",
        "age",
        "consult_type",
    )


def combined_appointments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find slots shared by several of a patient's appointments, and the appointment that represents the visit."""
    return slots.combined_appointments(
        slots.valid_slots(_candidates(spark, data_dir, settings))
    )
