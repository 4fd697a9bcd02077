"""Compute global row numbers and prefix sums without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate
from turnout.runtime import materialize

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def add_prefix_sums(df: DataFrame, order_by: Sequence[str], size_col: str) -> DataFrame:
    """Add ``rows_before``, ``size_before`` and ``size_total`` columns. ``order_by`` must be a unique sort key.

    Rows are range-partitioned by the sort key. Each partition adds its local running sum to the total of the
    preceding partitions. Only these totals, one row per shuffle partition, are collected and broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    totals_df = aggregate(
        partitioned_df.groupBy("part"),
        part_rows="count(*)",
        part_size=f"sum({size_col})",
    )
    offsets_df = totals_df.selectExpr(
        "part",
        f"coalesce(sum(part_rows) OVER (ORDER BY part {_PRECEDING_ROWS_FRAME}), 0) AS row_offset",
        f"coalesce(sum(part_size) OVER (ORDER BY part {_PRECEDING_ROWS_FRAME}), 0) AS size_offset",
        "sum(part_size) OVER () AS size_total",
    )
    partition_window = f"OVER (PARTITION BY part ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME})"
    return partitioned_df.join(F.broadcast(offsets_df), "part").selectExpr(
        *df.columns,
        f"row_offset + count(*) {partition_window} AS rows_before",
        f"size_offset + coalesce(sum({size_col}) {partition_window}, 0) AS size_before",
        "size_total",
    )
