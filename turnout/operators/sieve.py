"""Bloom filter that drops most non-matching rows before a shuffle when the key set is too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, with_columns
from turnout.runtime import BROADCAST_ROWS, materialize

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


class BloomFilter:
    """A Bloom filter over ``count`` materialized keys, stored as a broadcast table of at most ``max_blocks`` rows.

    Matching is null-safe, with no false negatives and a false positive rate of about 0.1%. That rate rises once
    the filter reaches ``max_blocks``. Input rows must contain the key columns, with the same types.
    """

    def __init__(
        self, keys: DataFrame, count: int, max_blocks: int = BROADCAST_ROWS
    ) -> None:
        num_blocks = min(count // _KEYS_PER_BLOCK + 1, max_blocks)
        key_sql = ", ".join(keys.columns)
        self._block = f"pmod(xxhash64(0, {key_sql}), {num_blocks})"
        hash_expr = f"xxhash64({key_sql})"
        # When blocks are over capacity, each key sets bits in only some of the words to avoid saturating them.
        stride = min(
            max(count // max(num_blocks * _KEYS_PER_BLOCK, 1), 1), _WORDS_PER_BLOCK
        )
        word_offset = (
            f"shiftrightunsigned({hash_expr}, {6 * _WORDS_PER_BLOCK}) % {stride}"
        )
        self._bits = {
            f"_word{n}": f"shiftleft(bigint({word_offset} = {n % stride}), int(shiftright({hash_expr}, {6 * n}) & 63))"
            for n in range(_WORDS_PER_BLOCK)
        }
        self._words = None
        if num_blocks:
            # Repartition first: keys are cheaper to shuffle than each task's partially aggregated blocks.
            by_block = (
                with_columns(keys, _block=self._block)
                .repartition("_block")
                .groupBy("_block")
            )
            words_df = aggregate(
                by_block,
                **{word: f"bit_or({mask})" for word, mask in self._bits.items()},
            )
            self._words = F.broadcast(materialize(words_df))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the key set."""
        return self._rows(df, passing=True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the key set."""
        return self._rows(df, passing=False)

    def _rows(self, df: DataFrame, passing: bool) -> DataFrame:
        if self._words is None:
            return df.filter(f"{passing}")
        all_bits_set = " AND ".join(
            f"(~{word} & {mask}) = 0" for word, mask in self._bits.items()
        )
        joined_df = df.join(self._words, F.expr(f"_block = {self._block}"), "left")
        return joined_df.filter(f"coalesce({all_bits_set}, false) = {passing}").drop(
            "_block", *self._bits
        )
