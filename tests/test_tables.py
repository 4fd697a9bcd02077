"""Tests for atomic table writes and source schema validation."""

from pathlib import Path

import pytest

from tests.support import day, frame, parse_timestamp, collect_records, write_sources
from turnout.models.portfolio import model_specs
from turnout.queries.change_log import validate_mutations
from turnout.runtime import collect_small
from turnout.sources.folders import PartitionDirectory
from turnout.sources.readers import Sources, read_query
from turnout.sources.schemas import SchemaError
from turnout.sources.scopes import PartitionLayout, KeyFilter
from turnout.sources.tables import MergedTable, PartitionedTable, VersionedTable


def ids(table):
    return sorted(row["id"] for row in collect_records(table.read()))


def make_failing_df(spark):
    return spark.range(8, numPartitions=8).filter(
        "assert_true(id < 7, 'lost executor') IS NULL"
    )


def test_replace_overwrites_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert (table.replace(spark.range(5)), table.replace(spark.range(2))) == (5, 2)
    assert ids(table) == [0, 1]


def test_empty_or_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(2))
    assert table.replace(spark.range(0)) == 0
    with pytest.raises(Exception, match="lost executor"):
        table.replace(make_failing_df(spark))
    assert ids(table) == [0, 1]
    assert [path.name for path in tmp_path.iterdir()] == ["version=1"]


def test_partition_append_is_atomic_and_idempotent(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "run date, id bigint", "run")
    first_run = day("2022-06-15")
    second_run = day("2022-06-16")
    assert table.read().columns == ["run", "id"] and ids(table) == []
    assert (
        table.append(first_run, spark.range(1)),
        table.append(first_run, spark.range(9)),
    ) == (1, 0)
    with pytest.raises(Exception, match="lost executor"):
        table.append(second_run, make_failing_df(spark))
    spark.range(50, 60).write.parquet(str(tmp_path / "_draft-of-a-killed-run"))
    assert not table.has(second_run)
    assert collect_records(table.read()) == [{"run": first_run, "id": 0}]
    assert table.append(second_run, spark.range(5, 7)) == 2
    assert (
        sorted(row["id"] for row in collect_records(spark.read.parquet(str(tmp_path))))
        == ids(table)
        == [0, 5, 6]
    )


def test_first_concurrent_writer_to_commit_wins(spark, tmp_path):
    directory = PartitionDirectory(spark, str(tmp_path))

    def write(staging_path, filename):
        Path(staging_path).mkdir()
        Path(staging_path, filename).touch()

    def write_after_concurrent_commit(staging_path):
        directory.publish("run", 1, lambda other_path: write(other_path, "quick"))
        write(staging_path, "slow")

    with pytest.raises(FileExistsError):
        directory.publish("run", 1, write_after_concurrent_commit)
    assert [
        str(path.relative_to(tmp_path)) for path in sorted(tmp_path.rglob("*"))
    ] == ["run=1", "run=1/quick"]


@pytest.mark.parametrize("batches_per_snapshot", [1, 50])
def test_merge_applies_inserts_updates_and_deletes(
    spark, tmp_path, batches_per_snapshot
):
    schema = "owner string, id int, value string"
    table = MergedTable(
        spark,
        str(tmp_path),
        schema,
        ["owner", "id"],
        PartitionLayout(),
        batches_per_snapshot,
    )

    def merge(batch_id, owners, *rows):
        key_filter = KeyFilter.touched_by(
            frame(spark, [(owner,) for owner in owners], "owner string"), "owner"
        )
        table.merge(batch_id, key_filter, frame(spark, rows, schema))
        return sorted(
            (row["id"], row["value"], row["changed_in_batch"])
            for row in collect_records(table.read())
        )

    initial = [
        ("a", 1, None),
        ("a", 2, "old"),
        ("a", 3, "gone"),
        ("b", 4, "untouched"),
        (None, 6, "gone"),
    ]
    merge(1, ["a", "b", None], *initial)
    merged = merge(2, ["a", None], ("a", 1, None), ("a", 2, "new"), ("a", 5, "added"))
    assert merged == [(1, None, 1), (2, "new", 2), (4, "untouched", 1), (5, "added", 2)]
    assert merge(2, ["a", "b"]) == merged
    assert table.changes(2).count() == 5
    with pytest.raises(ValueError, match="cannot follow"):
        merge(0, ["a"])


def test_batch_with_late_row_rewrites_only_affected_partitions(spark, tmp_path):
    layout = PartitionLayout(["id"], ids_per_block=10_000)
    table = MergedTable(
        spark,
        str(tmp_path),
        "id bigint, value int",
        ["id"],
        layout,
        batches_per_snapshot=1,
    )
    table.upsert(0, spark.range(-10_000, 90_000, 100).selectExpr("id", "0 AS value"))
    batch = frame(spark, [(-100, 1), (85_000, 1), (85_001, 1)], "id bigint, value int")
    key_filter = KeyFilter.touched_by(batch, "id")
    assert {Path(file).parent.name for file in table.read(key_filter).inputFiles()} == {
        "part=p-63",
        "part=p-8",
    }
    table.merge(1, key_filter, batch)
    assert {path.name for path in tmp_path.glob("snapshot=1/part=*")} == {
        "part=p-63",
        "part=p-8",
    }
    table.merge(2, KeyFilter(spark.range(10_000)), batch.limit(0))
    assert tuple(table.read().selectExpr("count(*)", "sum(value)").first()) == (901, 3)


def test_timestamp_key_filter_prunes_date_partitions(spark, tmp_path):
    schema = "slot_ts timestamp_ntz"
    timestamps = [
        (parse_timestamp(f"{year}-03-01 09:00"),) for year in (1960, 2020, 2021)
    ]
    table = MergedTable(
        spark, str(tmp_path), schema, ["slot_ts"], PartitionLayout(["slot_ts"])
    )
    table.upsert(0, frame(spark, timestamps, schema))
    filtered = table.read(KeyFilter(frame(spark, timestamps[:2], schema)))
    assert filtered.count() == len(filtered.inputFiles()) == 2


def test_key_filter_matches_all_sparse_ids(spark):
    df = spark.range(60_000).selectExpr("id AS number", "xxhash64(id) AS id")
    assert (
        KeyFilter(df.filter("number % 2 = 0").select("id")).pick(df).count() == 30_000
    )


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    valid_sources = Sources.in_folder(spark, write_sources(tmp_path / "good"))
    invalid_log = valid_sources.log.selectExpr(
        "* EXCEPT (age, patient_id)", "7 AS patient_id"
    )
    invalid_log.write.parquet(f"{tmp_path}/appointment_mutations.parquet")
    with pytest.raises(
        SchemaError, match="patient_id is int, expected string; age is missing"
    ):
        validate_mutations(spark, str(tmp_path))


def test_read_query_binds_schema_parameter(spark):
    spark.sql("SELECT 1 AS number, '007' AS patient").createOrReplaceGlobalTempView(
        "records"
    )
    sql = "SELECT patient AS patient_id, number AS call_patient_id FROM IDENTIFIER(:schema || '.records')"
    actual = collect_records(read_query(spark, "call_patients", sql, "global_temp"))
    assert actual == [{"call_patient_id": 1, "patient_id": "007"}]


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(3), "clinics", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 clinics"):
        collect_small(spark.range(4), "clinics", limit=3)
