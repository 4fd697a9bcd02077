"""Compute a similarity upper bound from a document alone, to find where any source could still reach the threshold.

A shingle missing from the source lowers a passage's similarity. So do the source's own shingles that span that gap.
There are at least ``shingle_words - 1`` of those, minus the number of words by which the two sides of the gap overlap.
"""

from __future__ import annotations

import numpy as np

from turnout.llm.common.arrays import is_run_start, get_run_bounds
from turnout.llm.substrings.windows import Repeats


def find_previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the position of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    prev_positions = np.full(len(shingles), -1)
    duplicate_idx = np.flatnonzero(~is_run_start(shingles[order]))
    prev_positions[order[duplicate_idx]] = order[duplicate_idx - 1]
    return prev_positions


def _max_similarity_gains(
    usable: np.ndarray, words: np.ndarray, is_repeat: np.ndarray, repeats: Repeats
) -> np.ndarray:
    """Return each position's maximum contribution to ``|intersection| - similarity * |union|`` of the shingle sets."""
    shingle_words = repeats.shingle_words
    threshold = repeats.similarity
    gains = np.where(usable, 1 - threshold, -threshold * ~is_repeat)
    bounds = get_run_bounds(usable)
    run_idx = 2 + np.flatnonzero(usable[bounds[2:-1]])
    gap_starts = bounds[run_idx - 1]
    starts = bounds[run_idx]
    stops = bounds[run_idx + 1]
    words_before, words_after = (
        words.take(offsets[:, None] + np.arange(shingle_words - 1), mode="clip")
        for offsets in (gap_starts, starts)
    )
    gap_shingle_counts = np.full(len(run_idx), shingle_words - 1)
    for overlap in range(1, shingle_words):
        gap_shingle_counts[
            (words_before[:, -overlap:] == words_after[:, :overlap]).all(1)
        ] = (shingle_words - 1 - overlap)
    # Cap the penalty at the run length: a source may also lack a short run, which merges the gaps on either side.
    gains[starts - 1] -= (
        np.minimum(threshold * gap_shingle_counts, stops - starts) * ~is_repeat[starts]
    )
    return gains


def within_reach(
    usable: np.ndarray,
    is_open: np.ndarray,
    words: np.ndarray,
    is_repeat: np.ndarray,
    repeats: Repeats,
) -> np.ndarray:
    """Return a mask of the positions in passages that could match a source containing only ``usable`` shingles.

    Only passages with an uncovered (``is_open``) position are considered.
    """
    num_positions = len(usable)
    prefix_sums = np.append(
        0, np.cumsum(_max_similarity_gains(usable, words, is_repeat, repeats))
    )
    reversed_suffix_max = np.maximum.accumulate(
        np.where(usable, prefix_sums[1:], -np.inf)[::-1]
    )
    starts = np.flatnonzero(usable)
    stops = num_positions - np.searchsorted(
        reversed_suffix_max, prefix_sums[starts] - 1e-6
    )
    uncovered_counts = np.append(0, np.cumsum(is_open))
    max_stops = np.zeros(num_positions, np.int64)
    max_stops[starts] = stops * (
        (stops - starts >= repeats.width)
        & (uncovered_counts[stops] > uncovered_counts[starts])
    )
    return np.maximum.accumulate(max_stops) > np.arange(num_positions)
