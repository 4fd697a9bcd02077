"""NumPy helpers for processing ragged and sorted arrays within a task."""

from __future__ import annotations

import numpy as np


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def get_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values."""
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the stable lexicographic sort indices for int64 columns, with the first column as the primary sort key.

    This radix sort packs each digit with its row index, because NumPy's sort is several times faster than argsort.
    """
    order = indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    for column in reversed(columns) if index_bits else ():
        offsets = (column - column.min()).view(np.uint64)
        for shift in range(0, int(offsets.max()).bit_length(), 64 - index_bits):
            packed = offsets.take(order) >> np.uint64(shift) << np.uint64(
                index_bits
            ) | indices.view(np.uint64)
            packed.sort()
            order = order.take(packed.view(np.int64) & (1 << index_bits) - 1)
    return order


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def rolling_sums(values: np.ndarray, window_size: int) -> np.ndarray:
    """Sum each sliding window of ``window_size`` integers, modulo 2**64."""
    prefix_sums = lengths_to_bounds(values)
    return prefix_sums[window_size:] - prefix_sums[:-window_size]


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def spread(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash int64 values uniformly into buckets."""
    return mix64(values.view(np.uint64)).view(np.int64) % num_buckets
