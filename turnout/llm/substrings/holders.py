"""Find more candidate sources for passages whose min-hashes first occur in documents that contain only part of them.

A source that contains most of a passage's shingles must contain one of its few rarest (prefix filtering). Only
those probes are joined with the inverted shingle index, so a frequent line that always appears in a different
context generates no pairs. Neither does a heavily edited copy of a frequent text where its edits keep every source
below the similarity threshold. As a source, an edited copy of an earlier text is joined only with documents that
share one of its edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate, with_columns
from turnout.llm.common.arrays import lengths_to_bounds, owners, ranges, rolling_sums
from turnout.llm.common.joins import salted_join, get_texts_by_id
from turnout.llm.common.texts import iter_chunks, split_and_hash_words
from turnout.llm.substrings.prospects import find_previous_occurrences, within_reach
from turnout.llm.substrings.windows import Repeats, shingle_hashes
from turnout.operators.groups import first_per_key
from turnout.runtime import broadcast_if_small, materialize_as_parquet

_CHUNK_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 16_384
# A shingle is rare relative to another that is at least this many times as frequent.
_RARE_FACTOR = 4
_PROBES_SCHEMA = "doc_id long, stretch long, place long, shingle long, holders long"


def _extract_spans(
    batches: Iterator[pa.RecordBatch], repeats: Repeats
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        shingles, bounds = shingle_hashes(chunk["text"], repeats.shingle_words)
        text_idx = owners(chunk["stretches"].offsets.to_numpy())
        starts, stops = (
            field.to_numpy() for field in chunk["stretches"].flatten().flatten()
        )
        ends = np.minimum(
            stops + repeats.width - 1,
            np.diff(bounds)[text_idx] - repeats.shingle_words + 1,
        )
        lengths = (ends - starts).clip(0)
        values = shingles.view(np.int64)[ranges(bounds[text_idx] + starts, lengths)]
        span_shingles = pa.ListArray.from_arrays(lengths_to_bounds(lengths), values)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_idx),
                "start": starts,
                "shingles": span_shingles,
            }
        )


def build_shingle_index(
    docs: DataFrame, spans: DataFrame, repeats: Repeats
) -> DataFrame:
    """Index each position (``place``) of every ``shingle`` that occurs in the spans of multiple documents.

    Identical spans are deduplicated first.
    """
    spans_by_doc = aggregate(
        spans.groupBy("doc_id"), stretches="collect_list(struct(start, stop))"
    )
    texts = spans_by_doc.join(get_texts_by_id(docs, spans.select("doc_id")), "doc_id")
    span_shingles = texts.mapInArrow(
        partial(_extract_spans, repeats=repeats),
        "doc_id long, start long, shingles array<long>",
    )
    distinct_spans = aggregate(
        span_shingles.groupBy("shingles"), origin="min(struct(doc_id, start))"
    )
    exploded = distinct_spans.selectExpr(
        "origin.*", "posexplode(shingles) AS (step, shingle)"
    )
    postings = materialize_as_parquet(
        exploded.selectExpr("shingle", "doc_id", "start + step AS place")
    )
    shingle_stats = aggregate(
        postings.groupBy("shingle"),
        holders="count(*)",
        first_doc="min(doc_id)",
        last_doc="max(doc_id)",
    )
    shared_shingles = shingle_stats.filter("first_doc < last_doc").drop("last_doc")
    return materialize_as_parquet(
        salted_join(postings, shared_shingles, "shingle", spread_by="doc_id")
    )


def _select_probe_positions(
    frequencies: np.ndarray,
    is_open: np.ndarray,
    prev_positions: np.ndarray,
    repeats: Repeats,
) -> np.ndarray:
    """Select probes such that a source must contain at least one to match an uncovered (``is_open``) shingle.

    Each window uses either its rarest shingles or its uncovered ones, whichever have the lower total frequency.
    Similarity is set-based, so a shingle whose previous occurrence is in the same window is not counted again.
    """
    width = repeats.width
    is_indexed = frequencies > 0
    is_selected = np.zeros(len(frequencies), bool)
    sizes = np.arange(width + 1)
    max_missing = sizes - np.ceil(sizes * repeats.similarity - 1e-9).astype(int).clip(1)
    is_feasible = (rolling_sums(~is_indexed, width) <= max_missing[width]) & (
        rolling_sums(is_open, width) > 0
    )
    starts = np.flatnonzero(
        is_feasible & is_indexed[: len(is_feasible)] & is_indexed[width - 1 :]
    )
    sort_keys = frequencies * len(frequencies) + np.arange(len(frequencies))
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        windows = starts[
            batch_start : batch_start + _WINDOW_BATCH_SIZE, None
        ] + np.arange(width)
        is_first = prev_positions[windows] < windows[:, :1]
        rarest = np.sort(np.where(is_first, sort_keys[windows], sort_keys.max()))[
            :, : max_missing[width] + 1
        ] % len(frequencies)
        in_prefix = (
            sizes[: max_missing[width] + 1] <= max_missing[is_first.sum(1), None]
        )
        use_rarest = (frequencies[rarest] * in_prefix).sum(1) <= (
            frequencies[windows] * is_open[windows]
        ).sum(1)
        is_selected[rarest[in_prefix & use_rarest[:, None]]] = True
        is_selected[windows[is_open[windows] & ~use_rarest[:, None]]] = True
    return np.flatnonzero(is_selected & is_indexed)


def _prune_probe_positions(
    frequencies: np.ndarray,
    is_open: np.ndarray,
    shingles: np.ndarray,
    words: np.ndarray,
    repeats: Repeats,
) -> np.ndarray:
    """Keep the probe positions where a source could reach the similarity threshold.

    Where that depends on rare shingles, probe those instead if their total frequency is lower.
    """
    prev_positions = find_previous_occurrences(
        np.append(shingles, np.zeros(len(frequencies), shingles.dtype))[
            : len(frequencies)
        ]
    )
    check_feasible = partial(
        within_reach,
        is_open=is_open,
        words=words,
        is_repeat=prev_positions >= 0,
        repeats=repeats,
    )
    positions = _select_probe_positions(frequencies, is_open, prev_positions, repeats)
    is_feasible = check_feasible(frequencies > 0)
    positions = positions[is_feasible[positions]]
    if not positions.size:
        return positions
    is_frequent = frequencies * _RARE_FACTOR > frequencies[positions].max()
    frequent_positions = positions[
        (is_frequent & check_feasible(is_frequent, is_open=is_open & is_frequent))[
            positions
        ]
    ]
    alternative_positions = np.union1d(
        frequent_positions,
        np.flatnonzero(is_feasible & ~is_frequent & (frequencies > 0)),
    )
    return min(positions, alternative_positions, key=lambda idx: frequencies[idx].sum())


def _iter_uncovered_documents(
    batch: pa.RecordBatch, repeats: Repeats
) -> Iterator[tuple]:
    """Yield the row index, shingles, frequencies and uncovered mask of each document with an uncovered position."""
    fields = [field.to_numpy() for field in batch["seen"].flatten().flatten()]
    bounds = lengths_to_bounds(batch["seen"].value_lengths().to_numpy())
    for row, spans in enumerate(batch["spans"].to_pylist()):
        positions, *values = (field[bounds[row] : bounds[row + 1]] for field in fields)
        shingles, frequencies = np.zeros(
            (2, max(positions.max() + 1, repeats.width)), np.int64
        )
        shingles[positions], frequencies[positions] = values
        is_uncovered = frequencies > 0
        for start, stop in spans or ():
            is_uncovered[start:stop] = False
        if is_uncovered.any():
            yield row, shingles, frequencies, is_uncovered


def _build_probe_batch(batch: pa.RecordBatch, repeats: Repeats) -> pa.RecordBatch:
    probes = [np.empty((5, 0), np.int64)]
    doc_ids = batch["doc_id"].to_numpy()
    has_text = "text" in batch.schema.names
    if has_text:
        all_shingles, bounds = shingle_hashes(batch["text"], repeats.shingle_words)
        words, _ = split_and_hash_words(pc.ascii_lower(batch["text"]))
    for row, shingles, frequencies, is_uncovered in _iter_uncovered_documents(
        batch, repeats
    ):
        if has_text:
            doc_slice = slice(bounds[row], bounds[row + 1])
            positions = _prune_probe_positions(
                frequencies,
                is_uncovered,
                all_shingles[doc_slice],
                words[doc_slice],
                repeats,
            )
        else:
            positions = _select_probe_positions(
                frequencies, is_uncovered, np.full(len(frequencies), -1), repeats
            )
        span_ids = np.cumsum(np.diff(positions, prepend=0) > repeats.width)
        probes.append(
            np.array(
                [
                    np.full(len(positions), doc_ids[row]),
                    span_ids,
                    positions,
                    shingles[positions],
                    frequencies[positions],
                ]
            )
        )
    return pa.record_batch(
        list(np.hstack(probes)),
        names=["doc_id", "stretch", "place", "shingle", "holders"],
    )


def build_uncovered_probes(
    shingle_index: DataFrame,
    covered_spans: DataFrame,
    repeats: Repeats,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Return the probe shingles used to look up sources for text outside the shingle ranges in ``covered_spans``.

    If ``texts`` is provided, positions where no source could reach the similarity threshold are pruned.
    """

    def build_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_probe_batch(batch, repeats)
            for batch in (iter_chunks(batches, _CHUNK_BYTES) if has_text else batches)
        )

    later_occurrences = (
        shingle_index.filter("doc_id > first_doc")
        .repartition("doc_id")
        .groupBy("doc_id")
    )
    seen_by_doc = aggregate(
        later_occurrences, seen="collect_list(struct(place, shingle, holders))"
    )
    spans_by_doc = aggregate(
        covered_spans.groupBy("doc_id"), spans="collect_list(array(start, stop))"
    )
    probe_inputs = seen_by_doc.join(spans_by_doc, "doc_id", "left")
    has_text = texts is not None
    return materialize_as_parquet(
        (probe_inputs.join(texts, "doc_id") if has_text else probe_inputs).mapInArrow(
            build_probe_batches, _PROBES_SCHEMA
        )
    )


def _find_source_variants(
    sources: DataFrame, shingle_index: DataFrame, query_shingles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sources that differ from an earlier one only in rare shingles (variants), and those shingles (edits).

    Each source is compared with a reference, the most representative source containing its most frequent probe,
    aligned at that probe. A difference counts only if it is among the ``query_shingles`` of a later document that
    still needs a source.
    """
    postings = shingle_index.selectExpr(
        "doc_id AS source_id", "place", "shingle", "holders"
    )

    def get_postings(ids: DataFrame) -> DataFrame:
        return postings.join(
            broadcast_if_small(ids.toDF("source_id").distinct()),
            "source_id",
            "left_semi",
        )

    weights = aggregate(
        get_postings(sources.select("source_id")).groupBy("source_id"),
        weight="sum(holders)",
    )
    references = first_per_key(
        sources.join(weights, "source_id"), ["shingle"], ["weight DESC", "source_id"]
    )
    references = references.selectExpr(
        "shingle", "source_id AS model_id", "source_low AS model_low"
    )
    pairs = first_per_key(sources, ["source_id"], ["holders DESC", "shingle"]).join(
        references, "shingle"
    )
    later_sources = with_columns(
        pairs.filter("model_id < source_id"),
        shift="source_low - model_low",
        most="holders",
    )
    alignments = materialize_as_parquet(
        later_sources.select("source_id", "model_id", "shift", "most")
    )

    reference_postings = get_postings(alignments.select("model_id")).selectExpr(
        "source_id AS model_id", "place", "shingle"
    )
    aligned_postings = with_columns(
        postings.join(broadcast_if_small(alignments), "source_id"),
        place="place - shift",
    )
    diffs = aligned_postings.join(
        broadcast_if_small(reference_postings), reference_postings.columns, "left_anti"
    )
    flagged_diffs = diffs.selectExpr(
        "source_id", "shingle", f"holders * {_RARE_FACTOR} <= most AS is_rare"
    ).distinct()
    last_query_docs = aggregate(
        query_shingles.groupBy("shingle"), last_asker="max(doc_id)"
    )
    edits = materialize_as_parquet(
        flagged_diffs.join(last_query_docs, "shingle")
        .filter("source_id < last_asker")
        .drop("last_asker")
    )
    variants = materialize_as_parquet(
        alignments.select("source_id").join(
            edits.filter("NOT is_rare"), "source_id", "left_anti"
        )
    )
    return variants, edits.drop("is_rare").join(variants, "source_id", "left_semi")


def _join_probes_to_sources(
    probes: DataFrame, sources: DataFrame, shingle_index: DataFrame
) -> DataFrame:
    """Join probes to the sources that contain them, including a variant only if the document shares one of its edits.

    For any other document, the variant's earlier reference has the same shingles at the same relative positions.
    """
    query_shingles = shingle_index.join(
        broadcast_if_small(probes.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    query_shingles = materialize_as_parquet(
        query_shingles.select("doc_id", "shingle").distinct()
    )
    variants, edits = _find_source_variants(sources, shingle_index, query_shingles)
    direct_pairs = salted_join(
        probes,
        sources.join(variants, "source_id", "left_anti"),
        "shingle",
        spread_by="doc_id",
    )
    if variants.isEmpty():
        return direct_pairs
    variant_pairs = (
        salted_join(query_shingles, edits, "shingle", spread_by="doc_id")
        .filter("source_id < doc_id")
        .drop("shingle")
        .distinct()
    )
    return direct_pairs.unionByName(
        variant_pairs.join(probes, "doc_id").join(sources, ["shingle", "source_id"])
    )


def find_candidate_sources(
    probes: DataFrame,
    shingle_index: DataFrame,
    repeats: Repeats,
    max_sources: int | None = None,
) -> DataFrame:
    """Return earlier documents that contain a probe as candidate sources for the passages around that probe.

    ``max_sources`` limits each probe to that many sources, smallest ids first. Without it, only sources made
    redundant by a still earlier one are excluded.
    """
    probe_postings = shingle_index.join(
        broadcast_if_small(probes.select("shingle").distinct()), "shingle", "left_semi"
    )
    by_source = probe_postings.withColumnRenamed("doc_id", "source_id").groupBy(
        "shingle", "source_id"
    )
    sources = aggregate(
        by_source,
        source_low="min(place)",
        source_high="max(place)",
        holders="max(holders)",
    )
    probe_ranges = materialize_as_parquet(
        aggregate(
            probes.groupBy("doc_id", "stretch", "shingle"),
            low="min(place)",
            high="max(place)",
        )
    )
    if max_sources is None:
        pairs = _join_probes_to_sources(
            probe_ranges, materialize_as_parquet(sources), shingle_index
        )
    else:
        ranked_sources = with_columns(
            sources, rank="row_number() OVER (PARTITION BY shingle ORDER BY source_id)"
        )
        pairs = salted_join(
            probe_ranges,
            ranked_sources.filter(f"rank <= {max_sources}"),
            "shingle",
            spread_by="doc_id",
        )
    return aggregate(
        pairs.filter("source_id < doc_id").groupBy("doc_id", "stretch", "source_id"),
        start=f"greatest(min(low) - {repeats.width - 1}, 0)",
        stop="max(high) + 1",
        source_start=f"greatest(min(source_low) - {repeats.width - 1}, 0)",
        source_stop="max(source_high) + 1",
    ).drop("stretch")
