"""Tests that shuffle volume stays low on a large log when the lookup keys are too many to broadcast."""

import pytest

from tests.support import (
    configured,
    frame,
    parse_timestamp,
    collect_records,
    track_materialized_dataframes,
    write_sources,
)
from turnout.operators.sieve import BloomFilter
from turnout.sources import scopes
from turnout.sources.readers import Sources
from turnout.streaming.appointments import AppointmentState

ROWS, APPOINTMENTS = 6_000, 2_000


def sum_shuffle_metric(df, column, metric="shuffleRecordsWritten"):
    """Execute the plan and sum a metric (records written by default) over the shuffles that include ``column``."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        node_value = node.metrics().apply(metric).value() if shuffles_column else 0
        return node_value + sum(
            sum_subtree(node.children().apply(n)) for n in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.toArrow()
    return sum_subtree(fresh_df._jdf.queryExecution().executedPlan())


@pytest.fixture
def sources(spark, tmp_path, monkeypatch):
    """Yield sources with a synthetic log where mutation 0 has a higher-priority duplicate for another appointment."""
    defaults = {
        "patient_id": "1",
        "mutation_ts": parse_timestamp("2022-01-03 09:00"),
        "postcode": "2000 BB",
    }
    log = [
        defaults | {"seq": n, "appointment_id": n % APPOINTMENTS} for n in range(ROWS)
    ]
    log.append(log[0] | {"appointment_id": 1, "postcode": "1000 AA"})
    monkeypatch.setattr(scopes, "BROADCAST_ROWS", 50)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Sources.in_folder(
            spark, write_sources(tmp_path / "tables", appointment_mutations=log)
        )


@pytest.mark.parametrize(
    ("most_blocks", "most_passing"), [(1000, 1050), (6, 4500), (0, 10_001)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, most_blocks, most_passing
):
    df = frame(spark, [(n,) for n in (*range(10_000), None)], "id long")
    bloom = BloomFilter(df.filter("id % 10 = 0 OR id IS NULL"), 1001, most_blocks)
    passing, failing = (
        [row["id"] for row in collect_records(filter_fn(df))]
        for filter_fn in (bloom.passing, bloom.failing)
    )
    assert {*range(0, 10_000, 10), None} <= set(passing) and len(
        passing
    ) <= most_passing
    assert len(passing + failing) == len({*passing, *failing}) == 10_001


def test_extract_shuffle_volume_is_close_to_output_size(spark, sources, monkeypatch):
    materialized = track_materialized_dataframes(spark, monkeypatch)
    actual = collect_records(
        sources.extract(sources.log.filter("appointment_id % 10 = 0")).mutations
    )
    assert sorted(row["seq"] for row in actual) == list(range(0, ROWS, 10))
    assert 0 < sum_shuffle_metric(materialized[-1], "mutation_ts") < 1.1 * len(actual)


def test_rough_extract_shuffles_few_rows_besides_duplicates(
    spark, sources, monkeypatch
):
    materialized = track_materialized_dataframes(spark, monkeypatch)
    mutations = sources.rough_extract(
        sources.log.filter("appointment_id % 2 = 0")
    ).mutations
    ids_by_seq = {
        row["seq"]: row["appointment_id"] for row in collect_records(mutations)
    }
    assert (
        ids_by_seq.keys() >= set(range(0, ROWS, 2))
        and ids_by_seq[0] == 1
        and mutations.count() == len(ids_by_seq)
    )
    assert (
        0
        < sum(
            sum_shuffle_metric(df, "mutation_ts") for df in [*materialized, mutations]
        )
        < ROWS / 100
    )


def test_batch_shuffles_known_mutations_once(spark, sources, monkeypatch, tmp_path):
    materialized = track_materialized_dataframes(spark, monkeypatch)
    state = AppointmentState(spark, str(tmp_path / "state"))
    state.apply(sources.log, 0)
    assert (
        0
        < sum(sum_shuffle_metric(df, "mutation_ts") for df in materialized)
        < 1.1 * ROWS
    )
    assert sum(row["mutations"] for row in collect_records(state.read())) == ROWS
