"""Generate candidate passages for verification by joining compact windows on min-hash, then on their intervals.

Each window is paired only with its anchor, the first window with the same min-hash, which avoids a quadratic
number of pairs. Each chunk of texts shuffles one window per min-hash to be matched with other chunks. Its other
windows go to the chunk's home bucket and are joined with the anchor there, so even a passage that occurs in a
third of all documents causes no task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.llm.common.arrays import is_run_start, argsort_rows, spread
from turnout.llm.common.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    choose_bucket_count,
    apply_per_bucket,
    receive,
    pack_blocks,
)
from turnout.llm.common.texts import iter_chunks
from turnout.llm.substrings.windows import Repeats, text_windows

_CHUNK_BYTES = 2 << 20
_TEXT_BYTES_PER_TASK = 16 << 20
# Row indices of a window matrix, which has one column per window.
_FIELDS = _HASH, _DOC, _CENTRE, _LEFT, _RIGHT, _HOME = range(6)
_IDENTITY = slice(_HASH, _CENTRE + 1)
# The group index is packed into a position's high bits so that intervals of different groups never overlap.
_GROUP_SHIFT = 32
_POSITION_MASK = 2**_GROUP_SHIFT - 1
_COLUMNS = ("doc_id", "start", "stop", "source_id", "source_start", "source_stop")


def _find_colliding_windows(windows: np.ndarray) -> np.ndarray:
    """Return the indices of windows whose min-hash is not unique, sorted by min-hash, document and centre."""
    order = np.argsort(windows[_HASH])
    is_first = is_run_start(windows[_HASH].take(order))
    colliding_idx = order[~(is_first & np.roll(is_first, -1))]
    return colliding_idx[argsort_rows(*windows[_IDENTITY].take(colliding_idx, axis=1))]


def _find_anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sorted min-hashes, return the indices of the non-anchor windows and of their respective anchors."""
    is_first = is_run_start(hashes)
    return (
        np.flatnonzero(~is_first),
        np.flatnonzero(is_first)[np.cumsum(is_first)[~is_first] - 1],
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], repeats: Repeats, tasks: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        windows = text_windows(doc_ids, chunk["text"], repeats)
        windows = np.vstack(
            [windows, spread(doc_ids[:1], tasks).repeat(windows.shape[1])]
        )
        colliding_idx = _find_colliding_windows(windows)
        duplicate_idx = colliding_idx[~is_run_start(windows[_HASH, colliding_idx])]
        chunk_anchors = windows.take(
            np.delete(np.arange(windows.shape[1]), duplicate_idx), axis=1
        )
        yield _add_home_flag(
            pack_blocks(chunk_anchors[_HASH] % tasks, chunk_anchors), at_home=False
        )
        yield _add_home_flag(
            pack_blocks(
                windows[_HOME, colliding_idx], windows.take(colliding_idx, axis=1)
            ),
            at_home=True,
        )


def _add_home_flag(parcels: pa.RecordBatch, at_home: bool) -> pa.RecordBatch:
    return parcels.append_column("at_home", pa.repeat(at_home, len(parcels)))


def _route_anchor_pairs(parcels: pa.Table) -> pa.RecordBatch:
    """Route each window anchored in another chunk to its home bucket, together with that anchor.

    Anchors are also routed to their own home buckets.
    """
    at_home = parcels["at_home"].to_numpy()
    chunk_anchors = receive(parcels["parcel"].filter(~at_home), len(_FIELDS))
    chunk_anchors = chunk_anchors.take(_find_colliding_windows(chunk_anchors), axis=1)
    duplicate_idx, anchor_idx = _find_anchors(chunk_anchors[_HASH])
    pair_blocks = pack_blocks(
        np.repeat(chunk_anchors[_HOME, duplicate_idx], 2),
        chunk_anchors[:, np.column_stack([duplicate_idx, anchor_idx]).ravel()],
    )
    global_anchors = chunk_anchors[:, is_run_start(chunk_anchors[_HASH])]
    home_blocks = (
        parcels.filter(at_home)
        .select(pair_blocks.schema.names)
        .cast(pair_blocks.schema)
    )
    return pa.concat_batches(
        [
            pair_blocks,
            pack_blocks(global_anchors[_HOME], global_anchors),
            *home_blocks.to_batches(),
        ]
    )


def find_ranges_with_min_depth(
    starts: np.ndarray, stops: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least ``min_depth`` of the given half-open intervals."""
    begins = np.sort(starts)[min_depth - 1 :]
    ends = np.sort(stops)[: len(begins)]
    begins, ends = begins[begins < ends], ends[begins < ends]
    is_new_range = np.ones(len(begins), bool)
    is_new_range[1:] = begins[1:] > ends[:-1]
    return begins[is_new_range], ends[np.roll(is_new_range, -1)]


def _overlaps_any(
    starts: np.ndarray, stops: np.ndarray, intervals: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    begins, ends = intervals
    return np.searchsorted(begins, stops) > np.searchsorted(ends, starts, "right")


def _passage_starts(windows: np.ndarray, width: int) -> np.ndarray:
    """Return the half-open interval in which each window's subsequences of ``width`` shingles start."""
    centre = windows[_CENTRE]
    return np.stack(
        [
            centre - windows[_LEFT].clip(max=width - 1),
            centre + (windows[_RIGHT] - width + 2).clip(max=1),
        ]
    )


def _chain_alignments(
    windows: np.ndarray, anchors: np.ndarray, is_seen: np.ndarray, repeats: Repeats
) -> np.ndarray:
    """Chain pairs of windows that overlap at about the same offset between two documents.

    A chain is kept if enough hash functions agree somewhere in it, or if one of its pairs overlaps a passage
    whose min-hashes were all seen before (``is_seen``).
    """
    offset = anchors[_CENTRE] - windows[_CENTRE]
    order = argsort_rows(windows[_DOC], anchors[_DOC], offset)
    order = order[(windows[_DOC] != anchors[_DOC])[order]]
    windows = windows.take(order, axis=1)
    anchors = anchors.take(order, axis=1)
    offset = offset[order]
    diagonal = np.cumsum(
        is_run_start(windows[_DOC], anchors[_DOC])
        | (np.diff(offset, prepend=0) > repeats.width)
    )
    starts, stops = _passage_starts(windows, repeats.width) + (diagonal << _GROUP_SHIFT)
    is_candidate = is_seen[order] | _overlaps_any(
        starts, stops, find_ranges_with_min_depth(starts, stops, repeats.votes)
    )
    begins, ends = find_ranges_with_min_depth(starts, stops, 1)
    start_order = np.argsort(starts)
    chain_start_idx = np.searchsorted(starts[start_order], begins)
    source_starts, source_stops = _passage_starts(
        anchors.take(start_order, axis=1), repeats.width
    )
    chains = [
        windows[_DOC, start_order[chain_start_idx]],
        begins & _POSITION_MASK,
        ends & _POSITION_MASK,
        anchors[_DOC, start_order[chain_start_idx]],
        np.minimum.reduceat(source_starts, chain_start_idx),
        np.maximum.reduceat(source_stops, chain_start_idx),
    ]
    return np.stack(chains)[
        :, np.logical_or.reduceat(is_candidate[start_order], chain_start_idx)
    ]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and each value's index among them, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def _find_shared_spans(windows: np.ndarray, repeats: Repeats) -> list[np.ndarray]:
    """Find spans where at least ``repeats.votes`` min-hashes also occur elsewhere, extended while half as many do."""
    windows = windows.compress(is_run_start(*windows[_IDENTITY]), axis=1)
    doc_ids, doc_idx = _factorize(windows[_DOC])
    starts, stops = _passage_starts(windows, repeats.width) + (doc_idx << _GROUP_SHIFT)
    extended_spans = np.stack(
        find_ranges_with_min_depth(starts, stops, (repeats.votes + 1) // 2)
    )
    begins, ends = extended_spans[
        :,
        _overlaps_any(
            *extended_spans, find_ranges_with_min_depth(starts, stops, repeats.votes)
        ),
    ]
    return [
        doc_ids[begins >> _GROUP_SHIFT],
        begins & _POSITION_MASK,
        ends & _POSITION_MASK,
    ]


def _build_candidate_batch(
    columns: list[np.ndarray], is_shared: bool = False
) -> pa.RecordBatch:
    null_source_columns = [pa.nulls(len(columns[0]), pa.int64())] * (
        len(_COLUMNS) - len(columns)
    )
    batch = pa.record_batch([*columns, *null_source_columns], names=_COLUMNS)
    return batch.append_column("is_shared", pa.repeat(is_shared, len(batch)))


def _join_intervals(parcels: pa.Table, repeats: Repeats) -> pa.RecordBatch:
    windows = receive(parcels["parcel"], len(_FIELDS))
    order = argsort_rows(*windows[_IDENTITY])
    at_home, windows = (windows[_HOME] == parcels["address"][0].as_py())[
        order
    ], windows[:_HOME].take(order, axis=1)
    shared_spans = _find_shared_spans(windows.compress(at_home, axis=1), repeats)
    distinct_idx = np.flatnonzero(is_run_start(*windows[_IDENTITY]))
    matched_windows, anchors = (
        windows.take(distinct_idx[idx], axis=1)
        for idx in _find_anchors(windows[_HASH, distinct_idx])
    )
    doc_ids, doc_idx = _factorize(matched_windows[_DOC])
    starts, stops = _passage_starts(matched_windows, repeats.width) + (
        doc_idx << _GROUP_SHIFT
    )
    begins, ends = find_ranges_with_min_depth(starts, stops, repeats.hashes)
    alignments = _chain_alignments(
        matched_windows, anchors, _overlaps_any(starts, stops, (begins, ends)), repeats
    )
    seen_spans = [
        doc_ids[begins >> _GROUP_SHIFT],
        begins & _POSITION_MASK,
        ends & _POSITION_MASK,
    ]
    return pa.concat_batches(
        [
            _build_candidate_batch(list(alignments)),
            _build_candidate_batch(seen_spans),
            _build_candidate_batch(shared_spans, is_shared=True),
        ]
    )


def find_candidate_passages(texts: DataFrame, repeats: Repeats) -> DataFrame:
    """Find possible starts of minimum-length passages that duplicate one in an earlier document, ``source_id``.

    Both ranges, ``start`` to ``stop`` and ``source_start`` to ``source_stop``, are half-open and measured in words.
    Rows with a null source mark passages whose min-hashes were all seen before, not necessarily in one place.
    If ``is_shared`` is set, they instead mark spans that may be either a duplicate or the source of another span.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    tasks = choose_bucket_count(texts.sparkSession, total_bytes, _TEXT_BYTES_PER_TASK)
    window_blocks = texts.mapInArrow(
        partial(_partition_windows, repeats=repeats, tasks=tasks),
        f"{SHUFFLE_BLOCK_SCHEMA}, at_home boolean",
    )
    anchored_blocks = apply_per_bucket(
        window_blocks, tasks, _route_anchor_pairs, SHUFFLE_BLOCK_SCHEMA
    )
    schema = ", ".join(f"{name} long" for name in _COLUMNS) + ", is_shared boolean"
    return apply_per_bucket(
        anchored_blocks, tasks, partial(_join_intervals, repeats=repeats), schema
    )
