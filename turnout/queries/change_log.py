"""Queries on the appointment change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import agenda, cleaning, reports, slots
from turnout.operators.context import postcode_dimension
from turnout.plans import stages
from turnout.queries import DEFAULT_SETTINGS
from turnout.runtime import new_scratch_path
from turnout.settings import Settings
from turnout.sources.readers import Sources
from turnout.sources.schemas import CLEAN_TYPES
from turnout.sources.tables import VersionedTable


def clean_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per mutation, removing duplicates caused by secondary addresses."""
    return cleaning.clean_mutations(Sources.in_folder(spark, data_dir).log).selectExpr(
        *CLEAN_TYPES
    )


def validate_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that would silently drop or corrupt slots. Fails on a source schema mismatch."""
    sources = Sources.in_folder(spark, data_dir, verify=True)
    return cleaning.find_quality_issues(
        sources.log, postcode_dimension(sources["postcodes"]), sources.profile
    )


def assign_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mutation's clinic and whether it was matched on sub-agenda or agenda."""
    with_clinic = stages.mutations_with_clinic(Sources.in_folder(spark, data_dir))
    return with_clinic.selectExpr(
        "seq", "appointment_id", "agenda", "subagenda", "clinic", "matched_on"
    )


def fill_radiology_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mutation's reason and its source, filling missing values from the radiology system."""
    enriched = stages.enriched_mutations(Sources.in_folder(spark, data_dir))
    return enriched.selectExpr(
        "seq", "appointment_id", "clinic", "reason", "reason_source"
    )


def extract_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract the mutations for the training period's appointments and their patients' history."""
    cohort = stages.cohort(
        Sources.in_folder(spark, data_dir), settings, settings.train_range
    )
    return cohort.mutations.selectExpr(*CLEAN_TYPES, "clinic")


def mutation_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's first, last and reschedule mutations, with the previous booking, notice and lead time."""
    sources = Sources.in_folder(spark, data_dir)
    steps = sources.profile.appointments.apply(sources.mutations, slots.mutation_steps)
    return steps.selectExpr(
        "seq",
        "patient_id",
        "appointment_id",
        "mutation_type",
        "prev_duration",
        "prev_code",
        "prev_planned_date",
        "prev_planned_ts",
        "notice_hours",
        "same_day",
        "lead_days",
        "in_person",
    )


def appointment_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each appointment's version history, with a validity interval per version."""
    sources = Sources.in_folder(spark, data_dir)
    versions = sources.profile.appointments.apply(
        sources.mutations, agenda.appointment_versions
    )
    base_dir = output_dir or new_scratch_path(spark, "outputs")
    return VersionedTable(spark, f"{base_dir}/appointment_versions").replace_and_read(
        versions
    )


def agenda_at_call_moment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointments that were active when their reminder was due, with their eventual outcomes."""
    sources = Sources.in_folder(spark, data_dir)
    return sources.profile.appointments.apply(
        sources.mutations, agenda.agenda_at_call_moment
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per clinic and period, for call service capacity planning."""
    return reports.distinct_patients(
        stages.mutations_with_clinic(Sources.in_folder(spark, data_dir))
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency values in the raw log, such as a placeholder patient ID."""
    log = Sources.in_folder(spark, data_dir).log
    return reports.frequent_keys(
        log, ["patient_id", "postcode", "agenda", "subagenda", "code"]
    )
