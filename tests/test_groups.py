"""Test standard and skew-split window aggregations against a brute-force reference."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import assert_same_rows, frame, parse_timestamp, collect_records
from turnout.functions.clock import WeekdayLag
from turnout.operators.groups import (
    WindowGroups,
    SplitWindowGroups,
    count_of,
    first_per_key,
    max_of,
    min_of,
    lag_of,
    cumulative,
    sum_of,
)
from turnout.operators.skew import KeyProfile, apply_per_key, profile_keys

SCHEMA = (
    "id int, key string, part int, clock timestamp_ntz, asked timestamp_ntz, value int"
)
AGGREGATES = {
    "added": sum_of("value"),
    "counted": count_of(),
    "highest": max_of("value"),
    "lowest": min_of("value", "part = 1"),
}
RUNNING_AGGREGATES = {
    name: cumulative(aggregate) for name, aggregate in AGGREGATES.items()
}


def make_rows():
    rng = random.Random(7)
    start = parse_timestamp("2021-03-20 02:30")
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 8 + [None, None, "a", "b", f"single {row_id}"]),
            "part": rng.choice([0, 1, None]),
            "clock": start
            + timedelta(days=rng.randrange(20), microseconds=rng.randrange(2)),
            "asked": rng.choice(
                [None] + [start + timedelta(days=rng.randrange(-2, 22))] * 9
            ),
            "value": rng.choice([None, None, *range(-3, 9)]),
        }
        for row_id in range(300)
    ]


ROWS = make_rows()


def reference_aggregates(row, in_window):
    window_rows = [
        other for other in ROWS if other["key"] == row["key"] and in_window(other)
    ]
    values = [other["value"] for other in window_rows if other["value"] is not None]
    filtered_values = [
        other["value"]
        for other in window_rows
        if other["value"] is not None and other["part"] == 1
    ]
    return row | {
        "added": sum(values),
        "counted": len(window_rows),
        "highest": max(values, default=None),
        "lowest": min(filtered_values, default=None),
    }


@pytest.fixture(params=[WindowGroups, SplitWindowGroups])
def groups(request, split_heavy_keys):
    return request.param(("key",))


@pytest.fixture
def table(spark):
    return frame(spark, ROWS, SCHEMA).repartition(5)


def test_group_totals(table, groups):
    assert_same_rows(
        collect_records(groups.fold(table, **AGGREGATES)),
        [reference_aggregates(row, lambda other: True) for row in ROWS],
    )


def test_group_totals_with_additional_partition_key(table, groups):
    expected = [
        reference_aggregates(row, lambda other: other["part"] == row["part"])
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(groups.within("part").fold(table, **AGGREGATES)), expected
    )


def test_running_aggregates(table, groups):
    expected = [
        reference_aggregates(
            row,
            lambda other: (other["clock"], -other["id"]) <= (row["clock"], -row["id"]),
        )
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(groups.fold(table, ["clock", "-id"], **RUNNING_AGGREGATES)),
        expected,
    )


def test_lag_combined_with_group_totals(table, groups):
    def get_preceding_values(row):
        return [
            other["value"]
            for other in ROWS
            if other["key"] == row["key"] and other["id"] < row["id"]
        ] or [None]

    expected = [
        reference_aggregates(row, lambda other: True)
        | {"before": get_preceding_values(row)[-1]}
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(
            groups.fold(table, ["id"], **AGGREGATES, before=lag_of("value"))
        ),
        expected,
    )


def test_as_of_includes_equal_timestamps(table, groups):
    expected = [
        reference_aggregates(
            row, lambda other: row["asked"] and other["clock"] <= row["asked"]
        )
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(groups.as_of(table, "clock", "asked", **AGGREGATES)), expected
    )


def test_as_of_lookback_window_excludes_lower_bound(table, groups):
    def make_lookback_filter(row):
        return (
            lambda other: row["asked"]
            and row["asked"] - timedelta(4) < other["clock"] <= row["asked"]
        )

    expected = [
        row | {"added": reference_aggregates(row, make_lookback_filter(row))["added"]}
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(
            groups.as_of(table, "clock", "asked", days=4, added=sum_of("value"))
        ),
        expected,
    )
    with pytest.raises(ValueError, match="only sums"):
        groups.as_of(table, "clock", "asked", days=4, **AGGREGATES)


def test_lagged_aggregates_by_date(table, groups):
    expected = [
        reference_aggregates(
            row, lambda other: (row["clock"].date() - other["clock"].date()).days >= 2
        )
        for row in ROWS
    ]
    lagged_df = groups.lagged(
        table.selectExpr("*", "date(clock) AS day"),
        "day",
        {WeekdayLag.fixed(2): AGGREGATES},
    )
    assert_same_rows(collect_records(lagged_df.drop("day")), expected)


def test_lagged_aggregates_across_dst_transition(table, groups):
    lag_days = (3, 5, 3, 5, 1, 1, 2)
    cutoffs = {
        row["id"]: row["clock"] - timedelta(lag_days[row["clock"].weekday()])
        for row in ROWS
    }
    expected = [
        reference_aggregates(row, lambda other: other["clock"] <= cutoffs[row["id"]])
        for row in ROWS
    ]
    assert_same_rows(
        collect_records(
            groups.lagged(table, "clock", {WeekdayLag(lag_days): AGGREGATES})
        ),
        expected,
    )


def test_empty_input_returns_no_rows(table, groups):
    assert (
        collect_records(
            groups.fold(table.filter("id < 0"), ["id"], **RUNNING_AGGREGATES)
        )
        == []
    )


def test_first_per_key(table):
    last_ids = {row["key"]: row["id"] for row in ROWS}
    assert {
        row["key"]: row["id"]
        for row in collect_records(first_per_key(table, ["key"], ["id DESC"]))
    } == last_ids


def test_small_tables_have_no_heavy_keys(table):
    assert profile_keys(table, ["key"]) == [KeyProfile("key")]


def test_sampling_detects_heavy_key_with_a_third_of_the_rows(spark):
    df = spark.range(3_000_000).selectExpr("id", "IF(id % 3 = 0, -1, id) AS key")
    id_profile, key_profile = profile_keys(df, ["id", "key"])
    assert id_profile.heavy == ()
    assert key_profile.heavy == (spark.sql("SELECT xxhash64(-1L)").first()[0],)


def test_apply_per_key_handles_heavy_and_regular_keys(table, split_heavy_keys):
    actual_df = apply_per_key(
        table, "key", lambda df, groups: groups.fold(df, ["id"], **RUNNING_AGGREGATES)
    )
    assert_same_rows(
        collect_records(actual_df),
        [
            reference_aggregates(row, lambda other: other["id"] <= row["id"])
            for row in ROWS
        ],
    )


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, table, split_heavy_keys, how):
    lookup_df = frame(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, looked_up int"
    )
    [profile] = profile_keys(table, ["key"])
    assert len(profile.heavy) == sum(
        row_count > 25 for row_count in Counter(row["key"] for row in ROWS).values()
    )
    assert_same_rows(
        collect_records(profile.join(table, lookup_df, how, spread_by="id")),
        collect_records(table.join(lookup_df, "key", how)),
    )
