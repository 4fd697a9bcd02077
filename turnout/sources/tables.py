"""Parquet-backed tables with overwrite, append and merge semantics.

Every write is atomic and safe to retry. Published files are never rewritten or
deleted, so writes do not affect concurrent readers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.expressions import (
    aggregate,
    parse_column_types,
    create_literal_df,
    literal,
    with_columns,
)
from turnout.operators.groups import first_per_key
from turnout.sources.folders import PartitionDirectory
from turnout.sources.scopes import PartitionLayout, KeyFilter

_NO_SNAPSHOT = -1


class OverwriteTable(Protocol):
    """A table that is fully overwritten on each write."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def replace(self, rows: DataFrame) -> int: ...


class AppendOnlyTable(Protocol):
    """An append-only table in which each partition is written at most once."""

    def has(self, partition: object) -> bool: ...

    def read(self) -> DataFrame: ...

    def read_part(self, partition: object) -> DataFrame: ...

    def append(self, partition: object, rows: DataFrame) -> int: ...


def _publish_rows(
    folder: PartitionDirectory, key: str, value: object, rows: DataFrame
) -> int:
    """Publish rows to a ``key=value`` subdirectory and return the row count. Empty input is not published."""
    row_count = 0

    def write(staging_path: str) -> bool:
        nonlocal row_count
        rows.write.parquet(staging_path)
        row_count = folder.spark.read.schema(rows.schema).parquet(staging_path).count()
        return row_count > 0

    folder.publish(key, value, write)
    return row_count


class VersionedTable:
    """A table that is overwritten by publishing a new ``version=N`` directory. Reads use the latest version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = PartitionDirectory(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._folder.numbers("version"))

    def read(self) -> DataFrame:
        """Read the current version."""
        versions = self._folder.numbers("version")
        if not versions:
            raise FileNotFoundError(f"no table is stored in {self._folder.path}")
        return self._folder.spark.read.parquet(
            self._folder.child("version", versions[-1])
        )

    def replace(self, rows: DataFrame) -> int:
        """Write a new version and return its row count. Empty input leaves the current version in place."""
        return _publish_rows(
            self._folder,
            "version",
            max(self._folder.numbers("version"), default=0) + 1,
            rows,
        )

    def replace_and_read(self, rows: DataFrame) -> DataFrame:
        """Write a new version and read it back, or return an empty DataFrame if the input is empty."""
        return self.read() if self.replace(rows) else rows.limit(0)


class PartitionedTable:
    """A standard partitioned Parquet table in which each partition is appended exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        self._folder = PartitionDirectory(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    def has(self, partition: object) -> bool:
        """Return whether a partition exists, ignoring incomplete writes."""
        return self._folder.has(self._partition_by, partition)

    def read(self) -> DataFrame:
        """Read all partitions using the declared schema."""
        if not self._folder.values(self._partition_by):
            return create_literal_df(self._folder.spark, [], self._schema)
        df = self._folder.spark.read.schema(self._schema).parquet(self._folder.path)
        return df.selectExpr(*parse_column_types(self._schema))

    def read_part(self, partition: object) -> DataFrame:
        """Read a single partition using the schema it was written with."""
        df = self._folder.spark.read.parquet(
            self._folder.child(self._partition_by, partition)
        )
        return with_columns(df, **{self._partition_by: literal(partition)})

    def append(self, partition: object, rows: DataFrame) -> int:
        """Write a new partition and return the number of rows written. An existing partition is left unchanged."""
        if self.has(partition):
            return 0
        return _publish_rows(
            self._folder, self._partition_by, partition, rows.drop(self._partition_by)
        )


class MergedTable:
    """A keyed merge-on-read table maintained by numbered batches of inserts, updates and deletes.

    Each batch writes only changed rows, and reads return the latest record per key. Rows are partitioned by
    a layout on key columns, so reads with a key filter can prune partitions. Changed partitions are periodically
    compacted into a ``snapshot=N`` directory, which holds a manifest locating the other partitions and receives
    subsequent batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: PartitionLayout = PartitionLayout(),
        batches_per_snapshot: int = 50,
    ) -> None:
        self._folder = PartitionDirectory(spark, path)
        self._schema = f"{schema}, changed_in_batch bigint, is_deleted boolean"
        self._types = parse_column_types(schema)
        self._key = list(key)
        self._layout = layout
        self._batches_per_snapshot = batches_per_snapshot
        self.columns = list(self._types)

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._snapshot(self._snapshot_before(batch_id)).has("batch", batch_id)

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if no batch has been committed."""
        snapshot = self._snapshot_before()
        return max(
            self._snapshot(snapshot).numbers("batch"),
            default=None if snapshot == _NO_SNAPSHOT else snapshot,
        )

    def is_new(self) -> bool:
        """Return whether no batch has been committed yet, so there are no existing rows to compare against."""
        return self.last_batch() is None

    def holds_only(self, batch_id: int) -> bool:
        """Return whether this is the only committed batch, in which case its changes make up the entire table."""
        return (
            self._snapshot(_NO_SNAPSHOT).numbers("batch") == [batch_id]
            and self.last_batch() == batch_id
        )

    def read_versions(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read stored row versions, including superseded ones. For an insert-only table, these are the current rows."""
        if key_filter is None:
            return self._read(self._paths(lambda _: True))
        return key_filter.pick(
            self._read(
                self._paths(lambda p: self._layout.may_hold(p, key_filter, self._types))
            )
        )

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the current rows with ``changed_in_batch``, optionally filtered on a subset of the key columns."""
        return self.current(self.read_versions(key_filter))

    def current(self, versions: DataFrame) -> DataFrame:
        """Reduce the output of :meth:`read_versions` to the latest record per key, excluding deleted keys."""
        return self._newest(versions).drop("is_deleted")

    def changes(self, batch_id: int) -> DataFrame:
        """Read a batch's changes. An update appears as the old row, flagged ``is_deleted``, and the new row."""
        batch_dir = self._batch(batch_id)
        return self._read(
            [
                batch_dir.child("part", partition)
                for partition in batch_dir.values("part")
            ]
        )

    def note(self, batch_id: int) -> str | None:
        """Read the metadata note committed with a batch."""
        return self._batch(batch_id).read_note()

    def commit(
        self, batch_id: int, changes: DataFrame, note: str | None = None
    ) -> None:
        """Commit a batch of changes with an ``is_deleted`` column. Already committed batches are skipped."""
        if self.has(batch_id):
            return
        last_batch_id = self.last_batch()
        snapshot_dir = self._snapshot(self._snapshot_before())
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot follow batch {last_batch_id} in {self._folder.path}"
            )
        batch_df = changes.selectExpr(
            *self.columns, f"bigint({batch_id}) AS changed_in_batch", "is_deleted"
        )
        snapshot_dir.publish(
            "batch", batch_id, partial(self._write, self._in_parts(batch_df), note)
        )
        if len(snapshot_dir.values("batch")) >= self._batches_per_snapshot:
            self._compact(batch_id)

    def upsert(self, batch_id: int, rows: DataFrame, note: str | None = None) -> None:
        """Insert rows, replacing those with the same key."""
        self.commit(batch_id, with_columns(rows, is_deleted="false"), note)

    def merge(
        self,
        batch_id: int,
        key_filter: KeyFilter,
        rows: DataFrame,
        note: str | None = None,
    ) -> None:
        """Replace the records matching ``key_filter`` with ``rows``, writing only the differences."""
        if self.is_new():
            self.upsert(batch_id, rows, note)
            return
        existing_df = self.read(key_filter).selectExpr(*self.columns, "-1 AS _balance")
        combined_df = existing_df.union(rows.selectExpr(*self.columns, "1 AS _balance"))
        diff_df = aggregate(
            combined_df.groupBy(F.struct(*self.columns).alias("_row")),
            _balance="sum(_balance)",
        )
        self.commit(
            batch_id,
            diff_df.filter("_balance <> 0").selectExpr(
                "_row.*", "_balance < 0 AS is_deleted"
            ),
            note,
        )

    def _compact(self, batch_id: int) -> None:
        manifest, batch_dirs = self._contents()
        changed = {
            partition for folder in batch_dirs for partition in folder.values("part")
        }
        latest_df = self._in_parts(
            self._newest(self._read(self._paths(changed.__contains__)))
        )
        sort_columns = ["part", *self._layout.columns, *self._key]
        sorted_df = latest_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        self._folder.publish(
            "snapshot",
            batch_id,
            partial(
                self._write, sorted_df, manifest | dict.fromkeys(changed, batch_id)
            ),
        )

    def _contents(self) -> tuple[dict[str, int], list[PartitionDirectory]]:
        """Return the partition-to-snapshot manifest and the batch directories written since the latest snapshot."""
        latest_snapshot = self._snapshot_before()
        snapshot_dir = self._snapshot(latest_snapshot)
        batch_dirs = [
            snapshot_dir.subfolder("batch", batch_id)
            for batch_id in snapshot_dir.numbers("batch")
        ]
        return (
            {} if latest_snapshot == _NO_SNAPSHOT else snapshot_dir.read_note()
        ), batch_dirs

    def _paths(self, partition_filter: Callable[[str], bool]) -> list[str]:
        manifest, batch_dirs = self._contents()
        compacted = [
            (self._snapshot(snapshot), p)
            for p, snapshot in manifest.items()
            if partition_filter(p)
        ]
        deltas = [
            (folder, p)
            for folder in batch_dirs
            for p in folder.values("part")
            if partition_filter(p)
        ]
        # A partition whose rows were all deleted has no directory.
        return [
            folder.child("part", p)
            for folder, p in compacted + deltas
            if folder.has("part", p)
        ]

    def _snapshot_before(self, batch_id: float = math.inf) -> int:
        return max(
            (
                number
                for number in self._folder.numbers("snapshot")
                if number < batch_id
            ),
            default=_NO_SNAPSHOT,
        )

    def _snapshot(self, number: int) -> PartitionDirectory:
        return self._folder.subfolder("snapshot", number)

    def _batch(self, batch_id: int) -> PartitionDirectory:
        return self._snapshot(self._snapshot_before(batch_id)).subfolder(
            "batch", batch_id
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(
            versions, self._key, ["changed_in_batch DESC", "is_deleted"]
        ).filter("NOT is_deleted")

    def _in_parts(self, rows: DataFrame) -> DataFrame:
        return with_columns(rows, part=self._layout.part_of_row(self._types))

    def _write(self, rows: DataFrame, note: object, path: str) -> None:
        rows.write.partitionBy("part").parquet(path, compression="zstd")
        PartitionDirectory(self._folder.spark, path).write_note(note)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self._folder.spark
        if not paths:
            return create_literal_df(spark, [], self._schema).limit(0)
        return spark.read.schema(self._schema).parquet(*paths)
