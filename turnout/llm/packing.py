"""Tokenize documents and pack them into training sequences with sum-of-squares bin packing.

The algorithm counts open sequences per fill level and places each piece so as to minimize the sum of the squared
counts (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006). This keeps gaps of all sizes
available, so most sequences are closed by a piece that fits exactly. Pieces are hash-partitioned into independent
buckets (lanes) of bounded size, which are packed in parallel.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.functions.expressions import aggregate
from turnout.llm.common.arrays import lengths_to_bounds, owners, ranges
from turnout.llm.common.parcels import apply_per_bucket
from turnout.llm.common.texts import iter_chunks, from_byte_buffer, select_safe_texts
from turnout.llm.tokenizing import Encoder
from turnout.operators.skew import profile_keys
from turnout.runtime import materialize_as_parquet

ID_BYTES = 4
_CHUNK_BYTES = 5 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ARRIVAL_ORDER_COLUMNS = ("doc_id", "start", "length")
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and its ``ids`` as little-endian 32-bit integers.
    A null or empty text yields only the EOS token. Null ids and duplicate rows are treated like any other row.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4", copy=False)
            doc_tokens = np.diff(bounds) + 1
            piece_counts = -(-doc_tokens // capacity)
            doc_idx = owners(lengths_to_bounds(piece_counts))
            start = capacity * ranges(np.zeros_like(piece_counts), piece_counts)
            length = np.minimum(capacity, doc_tokens[doc_idx] - start)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": from_byte_buffer(
                        ids, ID_BYTES * lengths_to_bounds(length), pa.binary()
                    ),
                }
            )

    return select_safe_texts(docs).mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def pack_sum_of_squares(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield a sequence index and an offset for each piece, in input order. Ties go to the fullest sequence."""
    open_counts = np.zeros(capacity + 1, np.int64)
    # Change in the sum of squares when a sequence leaves or enters a fill level. Empty and full ones are excluded.
    leave_cost = np.full(capacity + 1, np.inf)
    enter_cost = np.ones(capacity + 1)
    leave_cost[0] = enter_cost[capacity] = 0
    sequences_by_level = defaultdict(list)
    num_sequences = 0
    for length in lengths:
        costs = leave_cost[: capacity - length + 1] + enter_cost[length:]
        level = capacity - length - int(costs[::-1].argmin())
        sequence_idx = sequences_by_level[level].pop() if level else num_sequences
        num_sequences += level == 0
        sequences_by_level[level + length].append(sequence_idx)
        for changed_level, delta in ((level, -1), (level + length, 1)):
            if 0 < changed_level < capacity:
                open_counts[changed_level] += delta
                leave_cost[changed_level] = (
                    1 - 2 * open_counts[changed_level]
                    if open_counts[changed_level]
                    else np.inf
                )
                enter_cost[changed_level] = 1 + 2 * open_counts[changed_level]
        yield sequence_idx, level


def _pack_bucket(rows: pa.Table, lanes: int, capacity: int) -> pa.RecordBatch:
    pieces = pa.RecordBatch.from_struct_array(rows["piece"].combine_chunks())
    pieces = pieces.sort_by([(name, "ascending") for name in _ARRIVAL_ORDER_COLUMNS])
    sequence_idx, offset = np.array(
        list(pack_sum_of_squares(pieces["length"].to_pylist(), capacity))
    ).T
    sequence_id = sequence_idx * lanes + rows["address"][0].as_py()
    return pa.record_batch(
        [*pieces.columns, sequence_id, offset],
        names=[*pieces.schema.names, *_PLACEMENT_COLUMNS],
    )


def _assign_bucket(materialized_df: DataFrame, lanes: int) -> Column:
    """Hash pieces into buckets, salting heavily duplicated pieces with their file name and row index."""
    [key_profile] = profile_keys(
        materialized_df, [f"struct({', '.join(_ARRIVAL_ORDER_COLUMNS)})"]
    )
    metadata = materialized_df.metadataColumn("_metadata")
    salt = F.when(
        F.expr(key_profile.is_heavy),
        F.struct(metadata["file_name"], metadata["row_index"]),
    )
    return F.pmod(F.xxhash64(*_ARRIVAL_ORDER_COLUMNS, salt), lanes).cast("int")


def pack_pieces(
    pieces: DataFrame, capacity: int, lane_pieces: int = 16_384
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` for pieces with a ``length`` from 1 to ``capacity``.

    Each bucket packs about ``lane_pieces`` pieces ordered by ``doc_id`` and ``start``; larger buckets need less
    padding. The result is independent of input partitioning, unless a piece has so many duplicates that they are
    salted across buckets. Sequence ids are unique but may have gaps. Empty input returns no rows.
    """
    materialized_df = materialize_as_parquet(pieces.drop(*_PLACEMENT_COLUMNS))
    num_buckets = max(1, math.ceil(materialized_df.count() / lane_pieces))
    bucketed_df = materialized_df.select(
        F.struct("*").alias("piece"),
        _assign_bucket(materialized_df, num_buckets).alias("address"),
    )
    schema = (
        StructType(list(materialized_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return apply_per_bucket(
        bucketed_df,
        num_buckets,
        partial(_pack_bucket, lanes=num_buckets, capacity=capacity),
        schema.toDDL(),
    )


def assemble_sequences(packed_df: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return each sequence's ``ids``, padded to ``capacity``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sequences_df = aggregate(
        packed_df.groupBy("sequence_id"),
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))",
        tokens="sum(length)",
    )
    concatenated_ids = "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail))"
    padded_ids = f"rpad({concatenated_ids}, {ID_BYTES * capacity}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}')"
    return sequences_df.selectExpr(
        "sequence_id",
        "tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        f"{padded_ids} AS ids",
    )
