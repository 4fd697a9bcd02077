"""Split a corpus into contiguous shards of nearly equal byte size, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, with_columns
from turnout.llm.common.prefix_sums import add_prefix_sums
from turnout.runtime import materialize, materialize_as_parquet

# Byte size of a text plus its trailing separator.
TEXT_BYTES = "coalesce(octet_length(text), 0) + 1L"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    size: str = TEXT_BYTES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position within the shard), both zero-based.

    The cumulative size of the ordered rows is split into equal byte ranges, and each row is assigned to the range
    containing its midpoint. A shard therefore differs from the target size by at most the largest row, and may be
    empty if rows are larger than shards. ``order_by`` and ``size`` are SQL expressions.

    All rows and columns are preserved; existing ``shard`` and ``slot`` columns are replaced. Null keys sort
    first, and a null size counts as 0. Ties and duplicate rows, however many, get consecutive slots in input order
    and may span a shard boundary. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    sort_keys = {f"key_{i}": key for i, key in enumerate(order_by)}
    materialized_df = materialize_as_parquet(
        docs.selectExpr(
            "struct(*) AS payload",
            *(f"{key} AS {name}" for name, key in sort_keys.items()),
            f"coalesce(bigint({size}), 0) AS bytes",
            "monotonically_increasing_id() AS row_id",
        )
    )
    prefix_sums_df = add_prefix_sums(
        materialized_df.drop("payload"), [*sort_keys, "row_id"], "bytes"
    )
    midpoint_shard = f"CAST(2 * size_before + bytes AS decimal(20)) * {num_shards} DIV greatest(2 * size_total, 1)"
    sharded_df = materialize(
        prefix_sums_df.selectExpr(
            "row_id",
            "rows_before",
            f"int(least({midpoint_shard}, {num_shards - 1})) AS shard",
        )
    )
    shard_starts_df = F.broadcast(
        aggregate(sharded_df.groupBy("shard"), first_row="min(rows_before)")
    )
    assignments_df = with_columns(
        sharded_df.join(shard_starts_df, "shard"), slot="rows_before - first_row"
    )
    payload = (
        F.col("payload")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    return (
        materialized_df.join(assignments_df, "row_id")
        .select(payload.alias("payload"))
        .select("payload.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
