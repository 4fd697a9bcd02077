"""Queries that build the lookup tables: postcodes, holidays and patient suppression lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.operators import context, suppression
from turnout.plans.jobs import Outputs, report_unreadable_opt_outs
from turnout.queries import DEFAULT_SETTINGS
from turnout.runtime import new_scratch_path
from turnout.settings import Settings
from turnout.sources.readers import Sources, read_parquet
from turnout.sources.tables import VersionedTable


def postcode_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a table with one coordinate per postcode, reused by jobs with the same output directory."""
    postcodes = context.postcode_dimension(
        Sources.in_folder(spark, data_dir)["postcodes"]
    )
    base_dir = output_dir or new_scratch_path(spark, "outputs")
    return VersionedTable(spark, f"{base_dir}/postcodes").replace_and_read(postcodes)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public and school holidays for every year with appointments."""
    sources = Sources.in_folder(spark, data_dir)
    return context.holiday_calendar(sources.log, sources["school_holidays"])


def read_opt_outs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return patients who opted out of calls, and report unreadable documents in the output directory."""
    documents = Sources.in_folder(spark, data_dir)["opt_out_documents"]
    outputs = Outputs.in_folder(spark, output_dir or new_scratch_path(spark, "outputs"))
    report_unreadable_opt_outs(documents, outputs, settings.run_date)
    return suppression.opted_out_patients(documents)


def unreadable_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed opt-out documents that need repair."""
    return suppression.unreadable_documents(
        Sources.in_folder(spark, data_dir)["opt_out_documents"]
    )


def admitted_patients(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    source: str = "admissions",
) -> DataFrame:
    """Return patients who are in hospital on the run date, according to the admissions table named by ``source``."""
    admissions = read_parquet(spark, f"{data_dir}/{source}.parquet", "admissions")
    return suppression.admitted_patients(admissions, settings.run_date)


def recently_reached(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return patients reached by the call service in the past week."""
    sources = Sources.in_folder(spark, data_dir)
    return suppression.recently_reached(
        sources["call_entries"], sources["call_patients"], settings.run_date
    )
