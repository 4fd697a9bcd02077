"""Tokenize texts into word keys and trigrams, and assign each trigram to a model shard."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.common.arrays import spread
from turnout.llm.common.texts import (
    from_byte_buffer,
    hash_words,
    to_byte_buffer,
    split_words,
)
from turnout.llm.ngrams.trie import ID_BITS, START

ID_SPACE_SIZE = 2**ID_BITS
# Sentinels for the first-word position: they mark a standalone bigram and the totals of a salted word.
NO_WORD = ID_SPACE_SIZE - 1
TOTALS = ID_SPACE_SIZE - 2
_FIRST_RARE_ID = ID_SPACE_SIZE // 2 + 1


def is_rare(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that belong to rare words. Only the low ``ID_BITS`` bits are needed."""
    low_bits = keys & (ID_SPACE_SIZE - 1)
    return (low_bits >= _FIRST_RARE_ID) & (low_bits < TOTALS)


class Tokens(NamedTuple):
    """The flattened tokens of a batch of texts, with the offsets of each text."""

    words: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Lowercase ASCII and split on ASCII whitespace. Words are never empty, so an empty token ends each text."""
        words, bounds = split_words(pc.ascii_lower(texts))
        data, offsets = to_byte_buffer(words)
        offsets_with_eos = np.insert(offsets, bounds[1:], offsets[bounds[1:]])
        return cls(
            from_byte_buffer(data, offsets_with_eos, pa.binary()).view(pa.string()),
            bounds + np.arange(len(bounds)),
        )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training words, their counts, and the model's shard layout.

    A common word's key is its 1-based rank. Any other word's key holds 62 bits of its hash, so tasks can
    distinguish words without a vocabulary that grows with the corpus.
    """

    common: pa.Array
    counts: np.ndarray
    shards: int
    context_tokens: int

    @cached_property
    def _rank_table(self) -> tuple[pd.Index, np.ndarray]:
        hash_index = pd.Index(hash_words(self.common))
        unique_idx = np.flatnonzero(~hash_index.duplicated())
        return hash_index[unique_idx], np.append(unique_idx + 1, 0)

    def _ranks_by_hash(self, hashes: np.ndarray) -> np.ndarray:
        hash_index, ranks = self._rank_table
        return ranks[hash_index.get_indexer(hashes)]

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's 1-based rank among common words, or 0. Hash matches are verified by string comparison."""
        ranks = self._ranks_by_hash(hash_words(words))
        is_match = pc.equal(
            self.common.take(pa.array(ranks - 1, mask=ranks == 0)), words
        )
        return ranks * is_match.fill_null(False).to_numpy(zero_copy_only=False)

    def keys(self, words: pa.Array) -> np.ndarray:
        """Return the key of each word."""
        hashes = hash_words(words)
        keys = self._ranks_by_hash(hashes)
        rare_idx = np.flatnonzero(keys == 0)
        hash_bits = (hashes[rare_idx] >> np.uint64(1)).view(np.int64)
        keys[rare_idx] = hash_bits & -ID_SPACE_SIZE | _FIRST_RARE_ID + hash_bits % (
            TOTALS - _FIRST_RARE_ID
        )
        return keys

    def trigrams(self, tokens: Tokens) -> np.ndarray:
        """Return each token's trigram as rows of first, middle and last keys. Texts are left-padded with ``START``."""
        rows = [self.keys(tokens.words)]
        for _ in range(2):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][tokens.bounds[:-1]] = START
        return np.stack(rows)

    def common_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each common word, or 0 for any other key."""
        return np.concatenate([[0], self.counts, [0]]).take(keys, mode="clip")

    def parts(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salt values that each word's contexts are split across."""
        return self.common_counts(keys) // self.context_tokens + 1

    def shards_of_parts(self, keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return the shard of each (word key, salt) pair."""
        return spread(keys | salts << ID_BITS, self.shards)

    def shards_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Assign trigrams to shards by their middle word, which co-locates their bigram and trigram contexts.

        A word with at least ``context_tokens`` occurrences is salted across several shards: its trigrams by the
        preceding word, and its bigrams by the following word.
        """
        first, middle, last = trigrams
        num_salts = self.parts(middle)
        salts = np.zeros_like(middle)
        salted_idx = np.flatnonzero(num_salts > 1)
        salts[salted_idx] = spread(
            np.where(first == NO_WORD, last, first)[salted_idx], num_salts[salted_idx]
        )
        return self.shards_of_parts(middle, salts)
