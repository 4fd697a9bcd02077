"""Verify a document's candidate passages using the exact Jaccard similarity of their shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from turnout.llm.common.arrays import (
    lengths_to_bounds,
    distinct,
    is_run_start,
    ranges,
    get_run_bounds,
    rolling_sums,
)
from turnout.llm.substrings.windows import Repeats

_CHAIN_BATCH_SIZE = 2_048


class Match(NamedTuple):
    """Matching half-open shingle ranges in a document and its source."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    similarity: float


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _mask_bounds(mask: np.ndarray) -> tuple[int, int]:
    return int(mask.argmax()), len(mask) - int(mask[::-1].argmax())


def _dense_match_bounds(
    passage: np.ndarray, sorted_source: np.ndarray, sort_order: np.ndarray, width: int
) -> tuple[int, int]:
    """Return the source range where a passage's shingles occur densely, ignoring isolated hits."""
    unique_shingles = distinct(passage)
    lower = np.searchsorted(sorted_source, unique_shingles)
    positions = np.sort(
        sort_order[
            ranges(
                lower, np.searchsorted(sorted_source, unique_shingles, "right") - lower
            )
        ]
    )
    lead_positions = positions[width // 2 :]
    dense_idx = np.flatnonzero(
        lead_positions - positions[: len(lead_positions)] < width
    )
    return (
        (int(positions[dense_idx[0]]), int(lead_positions[dense_idx[-1]]) + 1)
        if dense_idx.size
        else (0, 0)
    )


def find_most_similar_window(
    passage: np.ndarray, source: np.ndarray
) -> tuple[int, int, float]:
    """Find the most similar passage-length window in the source, using the whole source if it is shorter."""
    length = min(len(passage), len(source))
    positions = np.arange(len(source))
    sort_order = np.argsort(source, kind="stable")
    prev_occurrence = np.full(len(source), -1)
    is_duplicate = source[sort_order[1:]] == source[sort_order[:-1]]
    prev_occurrence[sort_order[1:][is_duplicate]] = sort_order[:-1][is_duplicate]
    # A shingle increases the distinct count of each window that contains it but not its previous occurrence.
    first_window = np.maximum(prev_occurrence, positions - length) + 1

    def count_distinct_per_window(mask: np.ndarray) -> np.ndarray:
        entry_counts = np.cumsum(np.bincount(first_window[mask], minlength=len(source)))
        return (entry_counts - np.cumsum(mask) + mask)[: len(source) - length + 1]

    unique_shingles = distinct(passage)
    in_passage = _isin_sorted(source, unique_shingles)
    similarities = count_distinct_per_window(in_passage) / (
        len(unique_shingles) + count_distinct_per_window(~in_passage)
    )
    best_start = int(similarities.argmax())
    return best_start, best_start + length, float(similarities[best_start])


def _aligned_runs(
    query: np.ndarray,
    sorted_source: np.ndarray,
    sort_order: np.ndarray,
    hits: np.ndarray,
) -> np.ndarray:
    """Return runs of hits that are consecutive in both query and source, as array rows (start, stop, source start).

    A shingle that occurs more than once in the source is aligned to the occurrence that best matches the offset of
    the nearest anchor. Anchors are the hits with the fewest occurrences in the source.
    """
    query_pos = np.flatnonzero(hits)
    lower = np.searchsorted(sorted_source, query[query_pos])
    upper = np.searchsorted(sorted_source, query[query_pos], "right")
    source_pos = sort_order[lower]
    occurrences = upper - lower
    if occurrences.max() > 1:
        anchors = np.flatnonzero(occurrences == occurrences.min())
        nearest_anchor = anchors[
            np.searchsorted(
                (query_pos[anchors[1:]] + query_pos[anchors[:-1]]) / 2, query_pos
            )
        ]
        expected_pos = query_pos + (source_pos - query_pos)[nearest_anchor]
        composite_keys = (
            np.searchsorted(sorted_source, sorted_source) * len(sorted_source)
            + sort_order
        )
        insertion_idx = np.searchsorted(
            composite_keys, lower * len(sorted_source) + expected_pos
        )
        left, right = (
            sort_order[index.clip(lower, upper - 1)]
            for index in (insertion_idx - 1, insertion_idx)
        )
        source_pos = np.where(expected_pos - left < right - expected_pos, left, right)
    bounds = get_run_bounds(
        query_pos - np.arange(len(query_pos)), source_pos - query_pos
    )
    return np.stack(
        [query_pos[bounds[:-1]], query_pos[bounds[1:] - 1] + 1, source_pos[bounds[:-1]]]
    )


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    left, right = distinct(left), distinct(right)
    intersection_size = int(_isin_sorted(left, right).sum())
    return intersection_size / (len(left) + len(right) - intersection_size)


def _chain_runs(
    query: np.ndarray, source: np.ndarray, runs: np.ndarray, repeats: Repeats
) -> Iterator[Match]:
    """Chain each run with as many later runs as the similarity threshold allows, regardless of gap size."""
    starts, stops, source_starts = runs
    source_stops = source_starts + stops - starts
    cumulative_hits = lengths_to_bounds(stops - starts)
    # The score measures excess hits. A chain can meet the threshold only if its stop score is at least its start score.
    start_scores = (1 + repeats.similarity) * cumulative_hits[
        :-1
    ] - repeats.similarity * (starts + source_starts)
    stop_scores = (1 + repeats.similarity) * cumulative_hits[
        1:
    ] - repeats.similarity * (stops + source_stops)
    suffix_max = np.maximum.accumulate(np.append(stop_scores + 1e-6, -np.inf)[::-1])[
        ::-1
    ]
    pending = (
        suffix_max[stops.searchsorted(starts + repeats.width)] >= start_scores
    ).nonzero()[0]
    next_run = 0
    batch_size = max(_CHAIN_BATCH_SIZE // len(starts), 1)
    while pending.size:
        first_runs = pending[:batch_size, None]
        pending = pending[batch_size:]
        in_chain = np.arange(len(starts)) >= first_runs
        low = np.minimum.accumulate(
            np.where(in_chain, source_starts, len(source)), axis=1
        )
        high = np.maximum.accumulate(source_stops * in_chain, axis=1)
        length = stops - starts[first_runs]
        hit_counts = cumulative_hits[1:] - cumulative_hits[first_runs]
        is_candidate = (
            hit_counts
            >= repeats.similarity * (length + np.maximum(high - low - hit_counts, 0))
            - 1e-9
        )
        is_candidate &= np.minimum(length, high - low) >= repeats.width
        for row in is_candidate[:, next_run:].any(1).nonzero()[0].tolist():
            for last_run in next_run + is_candidate[row, next_run:].nonzero()[0][::-1]:
                bounds = list(
                    map(
                        int,
                        (
                            starts[first_runs[row, 0]],
                            stops[last_run],
                            low[row, last_run],
                            high[row, last_run],
                        ),
                    )
                )
                similarity = _jaccard(
                    query[slice(*bounds[:2])], source[slice(*bounds[2:])]
                )
                if similarity >= repeats.similarity:
                    next_run = last_run + 1
                    yield Match(*bounds, similarity)
                    break
            if next_run == len(starts):
                return
        pending = pending[start_scores[pending] <= suffix_max[next_run]]


def _may_match(
    query_pos: np.ndarray,
    source_pos: np.ndarray,
    last_uncovered: np.ndarray,
    repeats: Repeats,
) -> bool:
    """Check whether hits around an uncovered position are dense enough in both query and source to allow a match."""
    threshold = repeats.similarity
    hit_idx = np.arange(len(query_pos))
    min_hits = max(math.ceil(2 * repeats.width * threshold / (1 + threshold) - 1e-9), 1)
    if len(query_pos) < min_hits:
        return False
    scores = (1 + threshold) * hit_idx - threshold * (query_pos + source_pos)
    latest_start = np.minimum(
        hit_idx - min_hits + 1,
        query_pos.searchsorted(last_uncovered[query_pos], "right") - 1,
    )
    gains = scores - np.minimum.accumulate(scores)[latest_start]
    return (gains[latest_start >= 0] >= threshold - 1 - 1e-6).any()


def find_matching_passages(
    query: np.ndarray,
    source: np.ndarray,
    hits: np.ndarray,
    covered: np.ndarray,
    repeats: Repeats,
) -> Iterator[Match]:
    """Verify chains of ``hits``, then the remaining ranges with a high hit density, bisecting those that fail.

    Both sides are first trimmed to start and end on a shared shingle. When shingles are unique and in order,
    a hit-count filter prunes most ranges that would fail or are already ``covered``.
    """
    width = repeats.width
    min_hits = repeats.width * repeats.similarity - 1e-9
    hits_start, hits_stop = _mask_bounds(hits)
    if np.count_nonzero(hits) < max(min_hits, 1) or hits_stop - hits_start < width:
        return
    sort_order = np.argsort(source, kind="stable")
    sorted_source = source[sort_order]
    unmatched = np.ones(len(query), bool)
    query_pos = hits.nonzero()[0]
    source_pos = sort_order[sorted_source.searchsorted(query[query_pos])]
    can_prune = (
        (source_pos[1:] > source_pos[:-1]).all()
        and is_run_start(sorted_source).all()
        and is_run_start(np.sort(query)).all()
    )
    last_uncovered = np.maximum.accumulate(np.where(covered, -1, np.arange(len(query))))
    if can_prune and not _may_match(query_pos, source_pos, last_uncovered, repeats):
        return
    for match in _chain_runs(
        query, source, _aligned_runs(query, sorted_source, sort_order, hits), repeats
    ):
        unmatched[match.start : match.stop] = False
        yield match
    if not unmatched[hits_start:hits_stop].any():
        return
    is_dense = rolling_sums(hits, width) >= min_hits
    bounds = get_run_bounds(is_dense).tolist()
    pending = [
        (run_start, run_stop)
        for run_start, run_stop in zip(bounds, bounds[1:])
        if is_dense[run_start]
    ]
    while pending:
        run_start, run_stop = pending.pop()
        start, stop = (
            run_start + offset
            for offset in _mask_bounds(hits[run_start : run_stop + width - 1])
        )
        if (
            stop - start < width
            or not unmatched[start:stop].any()
            or covered[start:stop].all()
        ):
            continue
        hit_slice = slice(*query_pos.searchsorted((start, stop)))
        if can_prune and not _may_match(
            query_pos[hit_slice], source_pos[hit_slice], last_uncovered, repeats
        ):
            continue
        low, high = _dense_match_bounds(
            query[start:stop], sorted_source, sort_order, width
        )
        if high - low < width:
            continue
        source_start, source_stop, similarity = find_most_similar_window(
            query[start:stop], source[low:high]
        )
        if similarity >= repeats.similarity:
            yield Match(start, stop, low + source_start, low + source_stop, similarity)
        elif run_stop - run_start > 1:
            pending += [
                ((run_start + run_stop) // 2, run_stop),
                (run_start, (run_start + run_stop) // 2),
            ]


class Verifier:
    """Tracks which of a document's shingles are covered by a match as its candidates are verified."""

    def __init__(self, shingles: np.ndarray, repeats: Repeats) -> None:
        self.shingles = shingles[shingles != 0]
        self.repeats = repeats
        self.covered = np.zeros(len(self.shingles), bool)
        # Both masks are indexed by the start position of a minimum-length passage.
        self.familiar, self.traced = np.zeros(
            (2, max(len(self.shingles) - repeats.width + 1, 0)), bool
        )

    def check(self, start: int, stop: int, source: np.ndarray) -> Iterator[Match]:
        """Compare passages starting in ``[start, stop)`` with a source excerpt and yield matches that add coverage."""
        width = self.repeats.width
        source = source[source != 0]
        query = self.shingles[start : stop + width - 1]
        if (
            min(len(query), len(source)) < width
            or self.covered[start : start + len(query)].all()
        ):
            return
        if np.array_equal(query, source):
            hits = np.ones(len(query), bool)
            matches = [Match(0, len(query), 0, len(query), 1.0)]
        else:
            hits = _isin_sorted(query, np.sort(source))
            hits_start, hits_stop = _mask_bounds(hits)
            if hits_stop - hits_start < width or not hits[hits_start]:
                return
            matches = find_matching_passages(
                query,
                source,
                hits,
                self.covered[start : start + len(query)],
                self.repeats,
            )
        self.traced[start:stop] |= rolling_sums(hits, width) == width
        for match in matches:
            span = slice(start + match.start, start + match.stop)
            if not self.covered[span].all():
                self.covered[span] = True
                yield match._replace(start=span.start, stop=span.stop)

    def patchworks(self) -> Iterator[tuple[int, int, bool]]:
        """Yield (start, digest, covered) for each passage flagged in ``familiar`` that no single excerpt contains."""
        untraced = self.familiar & ~self.traced
        if untraced.any():
            digests = rolling_sums(self.shingles.view(np.int64), self.repeats.width)
            # A passage repeated within this document qualifies only if its first occurrence does too.
            _, first_idx, inverse_idx = np.unique(
                digests, return_index=True, return_inverse=True
            )
            starts = np.flatnonzero(untraced & untraced[first_idx[inverse_idx]])
            covered = (
                rolling_sums(self.covered, self.repeats.width)[starts]
                == self.repeats.width
            )
            yield from zip(starts.tolist(), digests[starts].tolist(), covered.tolist())
