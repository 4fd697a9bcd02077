"""Elias-Fano encoding of sorted integers: about log2(mean gap) + 2 bits per value, searchable without decoding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from turnout.llm.common.arrays import lengths_to_bounds

# For each byte value, the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


class _BitSelectIndex:
    """Finds the position of the n-th set bit using a cumulative popcount per byte."""

    def __init__(self, packed_bits: np.ndarray) -> None:
        self.octets = packed_bits
        self.before = lengths_to_bounds(np.bitwise_count(packed_bits))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self.before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[self.octets[byte_idx], ranks - self.before[byte_idx]]
        )


class EliasFano:
    """A sorted sequence stored as bit-packed low bits and unary-coded gaps between the high bits."""

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        """Encode a non-decreasing sequence of non-negative integers."""
        count = len(values)
        universe = int(values.max(initial=0)) + 1
        width = max(universe // max(count, 1), 1).bit_length() - 1
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        low = np.packbits(
            np.unpackbits(value_bytes, axis=1, count=width, bitorder="little"),
            bitorder="little",
        )
        high = np.zeros(count + (universe >> width) + 2, bool)
        high[(values >> width) + np.arange(count) + 1] = True
        header = np.array([count, universe, width])
        return [
            header,
            np.append(low, np.zeros(8, np.uint8)),
            np.packbits(high, bitorder="little"),
        ]

    def __init__(self, arrays: Iterator[np.ndarray]) -> None:
        """Load a sequence from the next three arrays without copying its low bits."""
        self.count, self.universe, self.width = next(arrays).tolist()
        low, high = next(arrays), next(arrays)
        self._low_words = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        self._ones = _BitSelectIndex(high)
        self._zeros = _BitSelectIndex(~high)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit_offset = index * self.width
        return self._low_words[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self.width) - 1
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        return (self._ones.select(index) - index - 1) << self.width | self._low(index)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self.universe)
        high = targets >> self.width
        low = targets & ((1 << self.width) - 1)
        left = self._zeros.select(high) - high
        bucket_end = self._zeros.select(high + 1) - high - 1
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while active.size:
            mid = (left[active] + right[active]) >> 1
            is_below = self._low(mid) < low[active]
            left[active[is_below]], right[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low(left) == low)
