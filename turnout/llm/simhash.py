"""Group near-duplicate documents by SimHash, using covering LSH to find every pair within a Hamming radius.

Assign each bit position a non-zero vector of ``radius + 1`` bits. Every non-zero vector v then defines a mask:
the positions whose vector has an odd dot product with v. Some v is orthogonal to the vectors of any ``radius``
positions, so fingerprints that differ only there agree under that mask (Pagh, "Locality-sensitive hashing
without false negatives", 2016).

Fingerprints are deduplicated first. A hot bucket is split by applying the same scheme to its unmasked bits,
which introduces no false negatives and limits a bucket to about 2**16 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, with_columns
from turnout.llm.common.arrays import lengths_to_bounds, is_run_start, owners, ranges
from turnout.llm.common.components import (
    EDGES_SCHEMA,
    contract_edges,
    find_connected_components,
)
from turnout.llm.common.joins import salted_join
from turnout.llm.common.parcels import choose_bucket_count, apply_per_bucket
from turnout.llm.common.texts import (
    iter_chunks,
    hash_bytes,
    select_texts_with_id,
    to_byte_buffer,
    split_words,
)
from turnout.runtime import broadcast_if_small, materialize

_CHUNK_BYTES = 1 << 20
_ENTRIES_PER_TASK = 1_000_000
_SAMPLES_PER_HOT_BUCKET = 32
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance between linked fingerprints.

    Buckets with more than about ``bucket_size`` fingerprints are split, which does not affect the results.
    """

    shingle_words: int = 4
    radius: int = 4
    bucket_size: int = 4096


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_bounds = split_words(pc.ascii_lower(texts))
    word_buffer, byte_bounds = to_byte_buffer(
        pc.binary_join_element_wise(words, "", " ")
    )
    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_idx = owners(lengths_to_bounds(shingle_counts))
    word_starts = ranges(word_bounds[:-1], shingle_counts)
    word_stops = np.minimum(word_starts + shingle_words, word_bounds[1:][text_idx])
    spans = map(
        slice, byte_bounds[word_starts].tolist(), (byte_bounds[word_stops] - 1).tolist()
    )
    hash_octets = (
        hash_bytes(map(word_buffer.tobytes().__getitem__, spans))
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    histograms = (
        np.bincount(text_idx * 256 + octet, minlength=256 * len(texts))
        for octet in hash_octets.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's ``fingerprint``: the bits that are set in over half the XXH64 hashes of its shingles.

    A text shorter than ``shingle_words`` is treated as a single shingle. A null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            fingerprints = _compute_fingerprints(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    return select_texts_with_id(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that include ``base_mask``, such that any ``radius`` other bits all lie outside at least one mask."""
    vectors = range(1, 2 ** (radius + 1))
    free_bits = list(
        zip((bit for bit in range(64) if not base_mask >> bit & 1), cycle(vectors))
    )
    return [
        base_mask
        | sum(
            ((bit_vector & vector).bit_count() & 1) << bit
            for bit, bit_vector in free_bits
        )
        for vector in vectors
    ]


def _sql_array(masks: list[int]) -> str:
    return f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"


def _build_bucket_entries(nodes: DataFrame, config: SimHash) -> DataFrame:
    """Emit one entry per fingerprint and mask, using finer masks for hot buckets detected by sampling."""
    masks = covering_masks(config.radius)
    entries = with_columns(
        with_columns(nodes, mask=f"explode({_sql_array(masks)})"),
        bucket="fingerprint & mask",
    )
    sample_interval = max(1, config.bucket_size // _SAMPLES_PER_HOT_BUCKET)
    sample_counts = (
        entries.filter(f"pmod(xxhash64(fingerprint), {sample_interval}) = 0")
        .groupBy("mask", "bucket")
        .count()
    )
    hot_buckets = broadcast_if_small(
        sample_counts.filter(f"count * {sample_interval} > {config.bucket_size}")
    )
    if hot_buckets.isEmpty():
        return entries
    finer_masks_sql = ", ".join(
        _sql_array(covering_masks(config.radius, mask)) for mask in masks
    )
    return with_columns(
        entries.join(hot_buckets, ["mask", "bucket"], "left"),
        mask=f"explode(IF(count IS NULL, array(mask), map_from_arrays({_sql_array(masks)}, array({finer_masks_sql}))[mask]))",
    )


def _find_close_pairs(entries: pa.Table, radius: int) -> Iterator[np.ndarray]:
    """Yield same-bucket node pairs within Hamming distance ``radius``, comparing at a larger offset in each pass."""
    mask, fingerprint, node = (
        entries[name].to_numpy() for name in ("mask", "fingerprint", "node")
    )
    order = np.lexsort((fingerprint & mask, mask))
    mask = mask[order]
    fingerprint = fingerprint[order]
    node = node[order]
    same_bucket = np.append(~is_run_start(mask, fingerprint & mask), False)
    active = np.arange(len(node))
    for offset in count(1):
        active = active[same_bucket[active + offset]]
        if not active.size:
            return
        match_idx = active[
            np.bitwise_count(
                (fingerprint[active] ^ fingerprint[active + offset]).view(np.uint64)
            )
            <= radius
        ]
        yield np.stack([node[match_idx], node[match_idx + offset]])


def _spanning_edges(entries: pa.Table, radius: int) -> pa.RecordBatch:
    return contract_edges(_find_close_pairs(entries, radius))


def group_fingerprints(
    fingerprints: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``doc_id`` and ``fingerprint``."""
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        aggregate(fingerprints.groupBy("fingerprint"), node="min(doc_id)")
    )
    tasks = choose_bucket_count(
        fingerprints.sparkSession,
        nodes.count() << (config.radius + 1),
        _ENTRIES_PER_TASK,
    )
    entries = _build_bucket_entries(nodes, config).selectExpr(
        f"int(pmod(xxhash64(mask, fingerprint & mask), {tasks})) AS address",
        "mask",
        "fingerprint",
        "node",
    )
    roots = find_connected_components(
        apply_per_bucket(
            entries, tasks, partial(_spanning_edges, radius=config.radius), EDGES_SCHEMA
        )
    )
    components = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(parent, node) AS component_id"
    )
    return salted_join(
        fingerprints, components, "fingerprint", spread_by="doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row, based on its full text.

    Null and blank texts are linked like any others. Duplicate rows are preserved, rows with a null id are dropped,
    and an empty input returns no rows.
    """
    return group_fingerprints(add_fingerprints(docs, config.shingle_words), config)


def drop_near_duplicates(docs: DataFrame, config: SimHash = SimHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, one row is kept per distinct text. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, config)
    doc_status = aggregate(
        groups.groupBy("doc_id"), stays="max(doc_id = component_id)", copies="count(*)"
    )
    duplicate_ids = broadcast_if_small(
        doc_status.filter("NOT stays OR copies > 1")
    ).alias("exception")
    join_condition = F.expr("doc.doc_id = exception.doc_id")
    retained_duplicates = docs.alias("doc").join(
        duplicate_ids.filter("stays"), join_condition, "left_semi"
    )
    return (
        docs.alias("doc")
        .join(duplicate_ids, join_condition, "left_anti")
        .union(retained_duplicates.dropDuplicates(["doc_id", "text"]))
    )
