"""Tests that Spark queries return the same rows as their reference SQL run in DuckDB."""

import pytest

from tests.support import assert_same_rows, collect_records, query_duckdb, write_sources
from turnout.queries import (
    call_lists,
    change_log,
    datasets,
    features,
    lookups,
    reports,
    slots,
)
from turnout.queries.plain_sql import SQL_FOLDER, load_statements

STATEMENTS = load_statements(SQL_FOLDER)
QUERIES = {
    name: query
    for module in (change_log, lookups, slots, features, call_lists, reports, datasets)
    for name, query in vars(module).items()
    if name in STATEMENTS and query.__module__ == module.__name__
}
# Together, these queries cover every step with special handling for skewed keys.
SKEW_SENSITIVE_QUERIES = (
    "validate_mutations",
    "extract_cohort",
    "appointment_versions",
    "agenda_at_call_moment",
    "build_features",
    "history_known_at_call",
    "rebooking_chains",
    "recall_by_list_share",
    "create_train_set",
    "rolling_punctuality",
    "audit_call_rules",
    "freed_slot_refills",
)
# These queries have special handling for empty input tables.
EMPTY_INPUT_SENSITIVE_QUERIES = (
    "appointment_versions",
    "absence_rates",
    "call_effect",
    "daily_recall",
    "recall_by_list_share",
    "fit_numeric_scaling",
    "input_drift",
)


def check(spark, data_dir, query_name):
    expected_rows = query_duckdb(data_dir, STATEMENTS[query_name])
    assert_same_rows(
        collect_records(QUERIES[query_name](spark, data_dir)), expected_rows
    )
    return expected_rows


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_matches_reference_sql_when_skewed_keys_are_split(
    spark, awkward_dir, split_heavy_keys, name
):
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_QUERIES)
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    check(spark, write_sources(tmp_path), name)
