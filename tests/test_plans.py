"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    configured,
    plan_text,
    collect_records,
    query_duckdb,
    track_materialized_dataframes,
)
from turnout.operators import skew
from turnout.plans import stages
from turnout.queries import (
    DEFAULT_SETTINGS,
    call_lists,
    change_log,
    datasets,
    features,
    lookups,
    reports,
    slots,
)
from turnout.queries.plain_sql import SQL_FOLDER, load_statements
from turnout.sources import scopes
from turnout.sources.readers import Sources


@pytest.fixture
def stored(spark, monkeypatch):
    return track_materialized_dataframes(spark, monkeypatch)


@pytest.fixture
def plan_of(spark, small_dir, stored):
    """Yield a function that returns the physical plans of a query and its materialized intermediate DataFrames."""

    def explain(query):
        result_df = query(spark, small_dir)
        return "".join(map(plan_text, [*stored, result_df]))

    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        change_log.extract_cohort,
        features.build_features,
        call_lists.suppress_patients,
        reports.call_effect,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_python_udfs_and_unscalable_operators(spark, plan_of, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    # Only the clinic settings and checkpointed keys may be broadcast; their row counts are checked first.
    for scan in re.findall(r"BroadcastExchange(?s:.*?)(Scan .*)", plan):
        assert "clinic_settings" in scan or "ExistingRDD" in scan


def test_keys_are_not_broadcast_above_row_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(scopes, "BROADCAST_ROWS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(change_log.extract_cohort)
    broadcast_scans = re.findall(r"BroadcastExchange(?s:.*?)(Scan .*)", plan)
    assert broadcast_scans and all(
        "clinic_settings" in scan for scan in broadcast_scans
    )


@pytest.mark.parametrize(
    "query",
    [call_lists.eligible_slots, reports.divide_call_lists],
    ids=lambda q: q.__name__,
)
def test_no_sort_merge_join_on_low_cardinality_keys(spark, plan_of, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            r"SortMergeJoin \[(clinic|agenda|subagenda|call_date)#", plan_of(query)
        )


@pytest.mark.parametrize(
    ("query", "first_filter"),
    [
        (change_log.extract_cohort, "planned_date,2019-01-01"),
        (call_lists.due_for_call, "slot_date,2022-06-18"),
        (call_lists.suppress_patients, "planned_date,2022-06-18"),
        (datasets.create_holdout_set, "planned_date,2022-01-01"),
        (reports.clinic_change_requests, "appointment_id,"),
    ],
)
def test_range_filters_are_pushed_down_to_every_log_scan(plan_of, query, first_filter):
    pushed_filters = re.findall(
        r"appointment_mutations.*PushedFilters: (.*)", plan_of(query)
    )
    assert all(
        "GreaterThanOrEqual" in filters and "LessThanOrEqual" in filters
        for filters in pushed_filters
    )
    assert any(
        f"GreaterThanOrEqual({first_filter}" in filters for filters in pushed_filters
    )


def test_baseline_scoring_materializes_a_small_subset_of_the_log(
    spark, medium_dir, stored
):
    sources = Sources.in_folder(spark, medium_dir)
    expected_rows = query_duckdb(
        medium_dir, load_statements(SQL_FOLDER)["baseline_predictions"]
    )
    assert_same_rows(
        collect_records(
            stages.rate_scored_calls(sources, DEFAULT_SETTINGS).select(
                *expected_rows[0]
            )
        ),
        expected_rows,
    )
    [cleaned_df] = (df for df in stored if "mutation_type" in df.columns)
    assert cleaned_df.count() < sources.log.count() / 4


def test_skew_handling_profiles_keys_once_and_prunes_columns(
    spark, medium_dir, stored, monkeypatch
):
    profile_calls = []
    profile_keys = skew.profile_keys
    monkeypatch.setattr(
        skew,
        "profile_keys",
        lambda *args, **kwargs: profile_calls.append(1)
        or profile_keys(*args, **kwargs),
    )
    spark.sparkContext.setJobGroup("split counts", "")
    with configured(
        spark,
        {skew.HEAVY_KEY_ROWS_SETTING: "500", "spark.sql.shuffle.partitions": "20"},
    ):
        features.rolling_history_counts(spark, medium_dir).toArrow()
    assert len(profile_calls) == 1 and len(stored[0].columns) == 7 and len(stored) <= 3
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("split counts")) <= 26
    )


def test_build_features_shuffles_log_once_and_slots_three_times(plan_of):
    plan = plan_of(features.build_features)
    assert plan.count("appointment_mutations.parquet") == 1
    assert extract_shuffle_keys(plan)[:4] == [
        "patient_id",
        "appointment_id",
        "patient_id, slot_ts",
        "appointment_id",
    ]
    assert "seq" not in extract_shuffle_keys(plan)


@pytest.mark.parametrize(
    "query",
    [change_log.clean_mutations, slots.build_slots],
    ids=lambda query: query.__name__,
)
def test_partial_deduplication_runs_before_shuffle(plan_of, query):
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", plan_of(query))


def test_scan_prunes_unused_columns(plan_of):
    [read_schema] = re.findall(
        r"appointment_mutations.*ReadSchema: struct<(.*)>",
        plan_of(change_log.assign_clinic),
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "appointment_id",
        "seq",
        "agenda",
        "subagenda",
        "postcode",
    ]


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(call_date,2022-06-08)" in plan_of(
        lookups.recently_reached
    )
