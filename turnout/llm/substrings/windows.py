"""Compact windows: represent all subsequences of a text that share a min-hash with three positions.

In the Cartesian tree of a text's hash values, a node at ``centre`` whose subtree spans ``left`` to ``right`` is the
minimum of exactly the subsequences that contain the centre and stay within that span. Only about two in ``width``
nodes span ``width`` or more (Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation", 2023).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.common.arrays import is_run_start, owners, ranges, mix64
from turnout.llm.common.texts import split_and_hash_words

_POSITION_MASK = np.uint64(2**32 - 1)
# Sized so that a batch of hashes fits in the CPU cache.
_VALUE_BATCH_SIZE = 16_000


@dataclass(frozen=True)
class Repeats:
    """Near-duplicate criteria: at least ``min_words`` words whose shingle sets reach the Jaccard ``similarity``.

    A passage becomes a candidate if ``votes`` of its ``hashes`` min-hashes occur elsewhere. This is probabilistic, so
    a few of the shortest passages near the similarity threshold are missed.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.votes <= self.hashes and 2 <= self.shingle_words <= self.min_words
        ):
            raise ValueError(
                "need 1 <= votes <= hashes and 2 <= shingle_words <= min_words"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the shingle starting at each word, and each text's bounds. Incomplete shingles get 0."""
    word_hashes, bounds = split_and_hash_words(pc.ascii_lower(texts))
    padded_hashes = np.append(word_hashes, np.zeros(shingle_words, np.uint64))
    shingles = np.empty_like(word_hashes)
    factors = mix64(np.arange(shingle_words, dtype=np.uint64)) | np.uint64(1)
    for start in range(0, len(word_hashes), _VALUE_BATCH_SIZE):
        batch = shingles[start : start + _VALUE_BATCH_SIZE]
        batch[:] = mix64(
            sum(
                padded_hashes[i : i + len(batch)] * factor
                for i, factor in enumerate(factors, start)
            )
        )
    tail_lengths = np.diff(bounds).clip(max=shingle_words - 1)
    shingles[ranges(bounds[1:] - tail_lengths, tail_lengths)] = 0
    return shingles, bounds


def _next_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each next smaller value, or ``len(values)`` if none, using a sparse table of range minima."""
    sparse_table = [np.append(values, np.uint64(0))]
    while (span := 1 << (len(sparse_table) - 1)) < len(values):
        sparse_table.append(
            np.minimum(
                sparse_table[-1],
                np.append(sparse_table[-1][span:], np.zeros(span, np.uint64)),
            )
        )
    next_idx = np.arange(1, len(values) + 1)
    for level in reversed(range(len(sparse_table))):
        next_idx += (sparse_table[level][next_idx] > values) * (1 << level)
    return next_idx


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct minima of sliding windows of size ``width``, with positions packed into the lower 32 bits."""
    batch_minima = [values[:0]]
    for start in range(0, len(values), _VALUE_BATCH_SIZE):
        batch = values[start : start + _VALUE_BATCH_SIZE + width - 1]
        minima = batch & ~_POSITION_MASK | np.arange(
            start, start + len(batch), dtype=np.uint64
        )
        span = 1
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        batch_minima.append(minima.compress(is_run_start(minima)))
    all_minima = np.concatenate(batch_minima)
    return all_minima[is_run_start(all_minima)]


def compact_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return the Cartesian tree nodes that span at least ``width`` values, as array rows (left, centre, right).

    Values are ordered by their upper 32 bits, then by position. Zeros separate texts and belong to no window.
    """
    # A node qualifies if it is the minimum of `width` consecutive values. The ancestors bounding its subtree do too.
    nodes = _sliding_minima(values, width)
    centres = (nodes & _POSITION_MASK).astype(np.int64)
    right_bounds = np.append(centres, len(values))[_next_smaller(nodes)] - 1
    left_bounds = np.append(centres[::-1], -1)[_next_smaller(nodes[::-1])][::-1] + 1
    return np.stack([left_bounds, centres, right_bounds])[:, values[centres] != 0]


def text_windows(doc_ids: np.ndarray, texts: pa.Array, repeats: Repeats) -> np.ndarray:
    """Return windows for all hash functions, as array rows (min-hash, doc ID, centre, left extent, right extent)."""
    shingles, bounds = shingle_hashes(texts, repeats.shingle_words)
    word_to_text = owners(bounds)
    validity_bits = (shingles != 0).astype(np.uint64) << np.uint64(32)
    windows = []
    for factor in mix64(np.arange(repeats.hashes, dtype=np.uint64), seed=1) | np.uint64(
        1
    ):
        hashes = shingles * factor | validity_bits
        left, centre, right = compact_windows(hashes, repeats.width)
        text_idx = word_to_text[centre]
        min_hash = hashes[centre].view(np.int64)
        windows.append(
            [
                min_hash,
                doc_ids[text_idx],
                centre - bounds[text_idx],
                centre - left,
                right - centre,
            ]
        )
    return np.concatenate(windows, axis=1)
