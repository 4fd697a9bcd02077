"""Find the patients who must not be called: recently reached, currently admitted or opted out."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from turnout.functions.codes import IS_REACHED
from turnout.functions.expressions import aggregate, literal, with_columns
from turnout.functions.strict_json import parse_object, read_as

COOLDOWN_DAYS = 7

_OPT_OUT_ENTRIES = parse_object("body", {"patientnrs": "array<string>"}) + ".patientnrs"


def known_patients(call_patients: DataFrame) -> DataFrame:
    """Keep the call application's records that have a non-empty patient ID."""
    return call_patients.filter("patient_id <> ''")


def reached_patients(call_entries: DataFrame, call_patients: DataFrame) -> DataFrame:
    """Aggregate successful calls per patient and compute the date their suppression ends.

    ``call_entries`` may be a streaming DataFrame.
    """
    successful_calls = call_entries.filter(f"{IS_REACHED} AND call_date IS NOT NULL")
    return aggregate(
        successful_calls.join(known_patients(call_patients), "call_patient_id").groupBy(
            "patient_id"
        ),
        reached_entries="count(*)",
        last_reached_date="max(call_date)",
        suppressed_until=f"date_add(max(call_date), {COOLDOWN_DAYS})",
    )


def recently_reached(
    call_entries: DataFrame, call_patients: DataFrame, run_date: date
) -> DataFrame:
    """Find the patients successfully called on or after the run date minus ``COOLDOWN_DAYS``."""
    recent_calls = call_entries.filter(
        f"call_date >= {literal(run_date - timedelta(COOLDOWN_DAYS))}"
    )
    return reached_patients(recent_calls, call_patients).selectExpr(
        "patient_id", "last_reached_date"
    )


def admitted_patients(admissions: DataFrame, run_date: date) -> DataFrame:
    """Find the patients with an active admission at the start of the run date."""
    midnight = literal(datetime.combine(run_date, time.min))
    active_admissions = admissions.filter(
        f"patient_id <> '' AND admitted_ts <= {midnight} AND (discharged_ts IS NULL OR discharged_ts > {midnight})"
    )
    return aggregate(
        active_admissions.groupBy("patient_id"), admitted_since="min(admitted_ts)"
    )


def opted_out_patients(documents: DataFrame) -> DataFrame:
    """Merge hand-edited opt-out documents into one row per patient.

    Only JSON string entries are used, since numeric entries have lost their leading zeros.
    """
    entries = documents.selectExpr(
        "document_id", f"explode({_OPT_OUT_ENTRIES}) AS entry"
    )
    valid_entries = with_columns(entries, patient_id=read_as("entry", "string")).filter(
        "patient_id <> ''"
    )
    return aggregate(
        valid_entries.groupBy("patient_id"),
        document_count="count(DISTINCT document_id)",
    )


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Find the opt-out documents that cannot be parsed. Their patients may still be called until they are fixed."""
    return documents.filter(f"{_OPT_OUT_ENTRIES} IS NULL").select("document_id")


def suppress_patients(df: DataFrame, *suppression_lists: DataFrame) -> DataFrame:
    """Remove all rows for patients on any of the suppression lists."""
    suppressed_ids = reduce(
        DataFrame.union,
        (patients.select("patient_id") for patients in suppression_lists),
    )
    return df.join(suppressed_ids, "patient_id", "left_anti")
