"""Declared schemas of the source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from turnout.functions.expressions import parse_column_types

MUTATIONS = "appointment_mutations"
# Non-nullable change log columns.
MUTATION_KEY = ("patient_id", "appointment_id", "seq", "mutation_ts")

_RULE_TYPE = "struct<allow: boolean, codes: array<string>>"

SCHEMAS = {
    MUTATIONS: """
        patient_id string, appointment_id bigint, seq bigint, mutation_ts timestamp_ntz, mutation_type string,
        planned_date string, planned_time string, planned_ts string, slot_date date, slot_time string,
        entry_date date, duration int, code string, contact_type string, without_patient int, outcome string,
        reason string, arrival_time string, agenda string, subagenda string, postcode string, age double,
        consult_type string""",
    "radiology_reasons": "appointment_id bigint, reason string, recorded_ts timestamp_ntz",
    "postcodes": "postcode string, lon double, lat double",
    "call_entries": """
        call_id bigint, call_patient_id bigint, appointment_id bigint, call_date date, reached_status int,
        remark string, caller string, note string""",
    "call_patients": "call_patient_id bigint, patient_id string",
    "admissions": """
        admission_id bigint, patient_id string, admitted_ts timestamp_ntz, discharged_ts timestamp_ntz, ward string""",
    "opt_out_documents": "document_id bigint, body string",
    "clinic_settings": f"""
        clinic string, active boolean, agendas array<string>, subagendas array<string>, scoring_model string,
        code_rule {_RULE_TYPE}, subagenda_rule {_RULE_TYPE}""",
    "model_settings": """
        model_name string, member_clinics array<string>, n_estimators int, max_depth int, learning_rate double,
        subsample double""",
    "school_holidays": "school_region string, holiday_name string, start_date date, end_date date",
}

# Optional columns that are used when present.
OPTIONAL_COLUMNS = {
    "model_settings": """
        colsample_bynode double, min_child_samples int, min_child_weight double, gamma double, max_bin int,
        scale_pos_weight double, random_state bigint""",
}

# Column types of the cleaned change log.
CLEAN_TYPES = {
    "seq": "bigint",
    "patient_id": "string",
    "appointment_id": "bigint",
    "mutation_ts": "timestamp_ntz",
    "mutation_type": "string",
    "planned_date": "date",
    "planned_time": "string",
    "planned_ts": "timestamp_ntz",
    "slot_date": "date",
    "slot_time": "string",
    "slot_ts": "timestamp_ntz",
    "entry_date": "date",
    "duration": "int",
    "code": "string",
    "contact_type": "string",
    "without_patient": "int",
    "outcome": "string",
    "reason": "string",
    "arrival_time": "string",
    "agenda": "string",
    "subagenda": "string",
    "postcode": "string",
    "age": "double",
    "consult_type": "string",
}


def get_clean_schema_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string for the given columns of the cleaned change log."""
    return ", ".join(f"{name} {CLEAN_TYPES[name]}" for name in columns)


class SchemaError(ValueError):
    """Raised when a source table does not match its declared schema."""


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise a ``SchemaError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in parse_column_types(SCHEMAS[table]).items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns, casting only where types differ because casts block predicate pushdown."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    expected_types = parse_column_types(SCHEMAS[table]).items()
    exprs = {
        name: name if actual_types.get(name) == dtype else f"CAST({name} AS {dtype})"
        for name, dtype in expected_types
    }
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))
