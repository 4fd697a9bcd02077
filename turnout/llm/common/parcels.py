"""Shuffle billions of small integer records as compressed blocks instead of individual rows.

Each block (column ``parcel``) holds the records from one input chunk for one bucket (column ``address``). Stored
as rows, records of two or three integers would take several times the space of the source text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from turnout.llm.common.arrays import lengths_to_bounds, get_run_bounds
from turnout.runtime import materialize, get_shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "address int, parcel binary"
_TASKS_PER_PARTITION = 4
# Process small blocks in batches sized to fit in the CPU cache.
_RECORDS_PER_BATCH = 16_384
_PACKED_BYTES_PER_BATCH = 1 << 17


def pack_blocks(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Pack records into one block per bucket, preserving order. Compresses best if the first column is ascending."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    bounds = get_run_bounds(bucket_ids)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for lo, hi in pairwise(get_run_bounds(bounds[:-1] // _RECORDS_PER_BATCH).tolist()):
        indices, offsets = (
            order[bounds[lo] : bounds[hi]],
            bounds[lo : hi + 1] - bounds[lo],
        )
        records = np.array([column[indices] for column in columns], "<i8")
        base_values = records[0, offsets[:-1]]
        records[0, 1:] = np.diff(records[0])
        records[0, offsets[:-1]] = base_values
        planes = np.ascontiguousarray(
            records.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
        )
        blocks += (
            compressor.compress(planes[:, :, start:end].ravel())
            for start, end in pairwise(offsets.tolist())
        )
    return pa.record_batch(
        {
            "address": pa.array(bucket_ids[bounds[:-1]], pa.int32()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def receive(blocks: pa.Array | pa.ChunkedArray, num_columns: int) -> np.ndarray:
    """Decompress and decode blocks into a matrix of shape ``(num_columns, num_records)``."""
    parts = [np.empty((num_columns, 0), np.int64)]
    decompressor = zstandard.ZstdDecompressor()
    offsets = lengths_to_bounds(pc.binary_length(blocks).to_numpy())[:-1]
    for lo, hi in pairwise(get_run_bounds(offsets // _PACKED_BYTES_PER_BATCH).tolist()):
        decompressed = map(decompressor.decompress, blocks[lo:hi].to_pylist())
        planes = [
            np.frombuffer(payload, np.uint8).reshape(num_columns, 8, -1)
            for payload in decompressed
        ]
        records = np.stack(
            list(np.concatenate(planes, axis=2).transpose(1, 0, 2)), axis=2
        ).view("<i8")[:, :, 0]
        # Subtract the previous block's sum at each block start so one cumsum can delta-decode all blocks.
        starts = lengths_to_bounds([part.shape[2] for part in planes])[:-1]
        records[0, starts[1:]] -= np.add.reduceat(records[0], starts)[:-1]
        records[0] = np.cumsum(records[0])
        parts.append(records)
    return np.concatenate(parts, axis=1)


def choose_bucket_count(
    spark: SparkSession, total_size: int, size_per_bucket: int
) -> int:
    """Return a bucket count high enough to limit bucket size and fully utilize the cluster."""
    return max(get_shuffle_partitions(spark), math.ceil(total_size / size_per_bucket))


def apply_per_bucket(
    df: DataFrame,
    num_buckets: int,
    func: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``address`` bucket. Buckets are spread evenly across tasks and loaded one at a time."""
    num_tasks = min(
        num_buckets, _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    grouped = df.repartitionById(num_tasks, "address").groupBy("address")
    return grouped.applyInArrow(
        lambda table: pa.Table.from_batches([func(table)]), schema
    )


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files, which would otherwise remain until garbage collection."""
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df
