"""Build the model's shards from corpus-wide counts, and look up trigrams in them.

Trigrams are shuffled first by their last two words, to compute each bigram's continuation count, and then by
their context. Each shard assigns local ids to the words in its nodes and stores their keys as its dictionary.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa

from turnout.llm.common.arrays import distinct, ranges, spread
from turnout.llm.common.parcels import SHUFFLE_BLOCK_SCHEMA, receive, pack_blocks
from turnout.llm.ngrams.lexicon import ID_SPACE_SIZE, NO_WORD, TOTALS, Lexicon, is_rare
from turnout.llm.ngrams.trie import ID_BITS, START, ContinuationCounts, Trie, build_trie

TRIGRAM_BLOCK_SCHEMA = f"{SHUFFLE_BLOCK_SCHEMA}, tails binary"
_NO_TAIL = 1 << 2 * ID_BITS
# The multiplier is odd, so a row's hash and its other columns uniquely determine the first column.
_MIXER = 0x2545F4914F6CDD1D


def _pack_ids(ids: np.ndarray) -> np.ndarray:
    return sum(row << position * ID_BITS for position, row in enumerate(ids[::-1]))


def _unpack_ids(packed_ids: np.ndarray) -> np.ndarray:
    ids = packed_ids >> np.array([[2 * ID_BITS], [ID_BITS], [0]])
    ids &= ID_SPACE_SIZE - 1
    return ids


def _locate_rare_words(packed_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rare word's position in its trigram and that trigram's index. Only upper-half ids can be rare."""
    candidates = np.flatnonzero(packed_ids & _pack_ids(np.full(3, ID_SPACE_SIZE // 2)))
    candidate_idx, positions = np.nonzero(
        is_rare(_unpack_ids(packed_ids[candidates])).T
    )
    return positions, candidates[candidate_idx]


def pack_trigram_blocks(
    bucket_ids: np.ndarray, trigrams: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Pack trigrams and values into blocks. Low key bits share one integer; only rare words add a tail of high bits."""
    packed_ids = _pack_ids(trigrams & (ID_SPACE_SIZE - 1))
    order = np.argsort(packed_ids)
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))[order]
    packed_ids = packed_ids[order]
    (positions, rare_idx), used_buckets = _locate_rare_words(
        packed_ids
    ), np.flatnonzero(np.bincount(bucket_ids))
    tails = np.append(
        trigrams[positions, order[rare_idx]] >> ID_BITS,
        np.full(len(used_buckets), _NO_TAIL),
    )
    blocks = pack_blocks(
        bucket_ids, [packed_ids, *(column[order] for column in values)]
    )
    return blocks.append_column(
        "tails",
        pack_blocks(np.append(bucket_ids[rare_idx], used_buckets), [tails])["parcel"],
    )


def unpack_trigram_blocks(
    parcels: pa.Table | pa.RecordBatch, num_value_columns: int
) -> tuple[np.ndarray, ...]:
    """Unpack blocks from ``pack_trigram_blocks`` into trigram keys and their value columns."""
    packed_ids, *columns = receive(parcels["parcel"].drop_null(), 1 + num_value_columns)
    [tails] = receive(parcels["tails"].drop_null(), 1)
    keys = _unpack_ids(packed_ids)
    keys[_locate_rare_words(packed_ids)] |= tails[tails != _NO_TAIL] << ID_BITS
    return keys, *columns


def _factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, uniques = pd.factorize(values)
    unique_idx = np.empty(len(uniques), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group code and one row index per group. Uses one hash per row unless hashes collide."""
    codes, unique_idx = _factorize_values(
        reduce(lambda acc, column: acc * _MIXER + column, columns)
    )
    duplicate_idx = np.flatnonzero(unique_idx[codes] != np.arange(len(codes)))
    representative_idx = unique_idx[codes[duplicate_idx]]
    if all(
        np.array_equal(column[duplicate_idx], column[representative_idx])
        for column in columns[1:]
    ):
        return codes, unique_idx
    for column in columns[1:]:
        codes, unique_idx = _factorize_values(
            pd.factorize(column)[0] * len(unique_idx) + codes
        )
    return codes, unique_idx


def _sum_trigram_counts(
    trigrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_idx = _factorize_rows(*trigrams)
    return trigrams.take(unique_idx, axis=1), np.bincount(codes, counts).astype(
        np.int64
    )


def count_by_suffix(trigrams: np.ndarray, lexicon: Lexicon) -> pa.RecordBatch:
    """Count trigrams and partition them by their last two words, or by the last word alone if it is rare."""
    trigrams, counts = _sum_trigram_counts(trigrams)
    _, middle, last = trigrams
    suffix_keys = np.where(is_rare(last), last, middle << ID_BITS | last)
    return pack_trigram_blocks(spread(suffix_keys, lexicon.shards), trigrams, counts)


def _stack_fields(*fields: np.ndarray | int) -> np.ndarray:
    return np.array(np.broadcast_arrays(*fields), np.int64)


def _compute_partial_totals(
    words: np.ndarray, continuations: np.ndarray, lexicon: Lexicon, discount: float
) -> np.ndarray:
    """For each shard of a salted word, count its bigrams above the discount, then sum all counts and those above it."""
    is_salted = lexicon.parts(words) > 1
    (words, word_codes), counts = (
        np.unique(words[is_salted], return_inverse=True),
        continuations[is_salted],
    )
    num_salts = lexicon.parts(words)
    exceeds_discount = counts > discount
    sums = (
        np.bincount(word_codes, terms).repeat(num_salts)
        for terms in (exceeds_discount, counts, counts * exceeds_discount)
    )
    shard_ids = lexicon.shards_of_parts(
        words.repeat(num_salts), ranges(np.zeros_like(num_salts), num_salts)
    )
    records = _stack_fields(shard_ids, TOTALS, words.repeat(num_salts), *sums)
    return records[:, _factorize_rows(shard_ids, words.repeat(num_salts))[1]]


def forward_to_shards(
    parcels: pa.Table, lexicon: Lexicon, discount: float
) -> pa.RecordBatch:
    """Route trigrams, bigrams that need a node (with their last word's count) and salted words' totals to shards."""
    trigrams, counts = _sum_trigram_counts(*unpack_trigram_blocks(parcels, 1))
    first, middle, last = trigrams
    (bigram_codes, bigram_idx), rare_idx = _factorize_rows(
        middle, last
    ), np.flatnonzero(is_rare(last))
    continuations = np.bincount(bigram_codes, np.where(middle == START, counts, 1))
    last_word_counts, (word_codes, _) = lexicon.common_counts(last), _factorize_rows(
        last[rare_idx]
    )
    last_word_counts[rare_idx] = np.bincount(word_codes, counts[rare_idx])[word_codes]
    trigram_shards = lexicon.shards_of(trigrams)
    has_node = counts > discount

    # Replicate each bigram to the shard serving its standalone queries and to those of trigrams interpolated with it.
    standalone_idx = bigram_idx[continuations > discount]
    required_idx = np.append(standalone_idx, np.flatnonzero(has_node))
    bigram_shards = np.append(
        lexicon.shards_of(
            _stack_fields(NO_WORD, middle[standalone_idx], last[standalone_idx])
        ),
        trigram_shards[has_node],
    )
    _, unique_idx = _factorize_rows(bigram_shards, bigram_codes[required_idx])
    bigram_shards = bigram_shards[unique_idx]
    required_idx = required_idx[unique_idx]
    records = np.hstack(
        [
            _stack_fields(
                trigram_shards,
                first,
                middle,
                np.where(has_node, last, NO_WORD),
                counts,
                0,
            ),
            _stack_fields(
                bigram_shards,
                NO_WORD,
                middle[required_idx],
                last[required_idx],
                continuations[bigram_codes[required_idx]],
                last_word_counts[required_idx],
            ),
            _compute_partial_totals(
                middle[bigram_idx], continuations, lexicon, discount
            ),
        ]
    )
    return pack_trigram_blocks(records[0], records[1:4], *records[4:])


def _ids(dictionary: pd.Index, keys: np.ndarray) -> np.ndarray:
    """Map word keys to 1-based ids in a shard's dictionary. Words absent from the shard's nodes map to 0."""
    return dictionary.get_indexer(keys.ravel()).reshape(keys.shape) + 1


def build_shard(
    parcels: pa.Table, discount: float, pseudo_count: float, total_mass: float
) -> list[np.ndarray]:
    """Build a shard's dictionary, unigram probabilities and trie from the blocks emitted by ``forward_to_shards``."""
    keys, counts, aux_counts = unpack_trigram_blocks(parcels, 2)
    is_bigram = keys[0] == NO_WORD
    is_total = keys[0] == TOTALS
    is_trigram = ~is_bigram & ~is_total
    node_keys = [
        *keys[1:, is_bigram],
        keys[1, is_total],
        keys[0, is_trigram & (counts > discount)],
    ]
    dictionary = distinct(np.concatenate(node_keys))
    if len(dictionary) >= ID_SPACE_SIZE:
        raise ValueError(
            f"the nodes of one shard hold {ID_SPACE_SIZE} words or more; lower shard_tokens"
        )
    ids = _ids(pd.Index(dictionary), keys)

    def sum_by_middle_word(mask: np.ndarray, terms: np.ndarray) -> np.ndarray:
        return np.bincount(ids[1, mask], terms[mask], len(dictionary) + 1)

    salted_totals = sum_by_middle_word(is_total, counts)
    totals = np.where(
        salted_totals > 0,
        salted_totals,
        sum_by_middle_word(is_trigram, np.where(keys[1] == START, counts, 1)),
    )
    local_discounted_totals = sum_by_middle_word(is_bigram, (counts - discount).clip(0))
    discounted_totals = np.where(
        salted_totals > 0,
        sum_by_middle_word(is_total, aux_counts - float(discount) * keys[2]),
        local_discounted_totals,
    )
    bigrams, unique_idx = np.unique(_pack_ids(ids[1:, is_bigram]), return_index=True)
    # If no node ends in a word, its lift depends only on backoff weights, so its unigram probability is irrelevant.
    unigram_probs = np.full(len(dictionary) + 1, pseudo_count / total_mass)
    unigram_probs[ids[2, is_bigram]] = (
        aux_counts[is_bigram] + pseudo_count
    ) / total_mass
    trigrams = _pack_ids(ids[:, is_trigram])
    order = np.argsort(trigrams)
    continuations = ContinuationCounts(
        bigrams, counts[is_bigram][unique_idx], totals, discounted_totals
    )
    return [
        dictionary,
        unigram_probs,
        *build_trie(
            trigrams[order],
            counts[is_trigram][order],
            unigram_probs,
            discount,
            continuations,
        ),
    ]


class Shard:
    """Serves trigram lookups from the arrays returned by ``build_shard``."""

    def __init__(self, arrays: list[np.ndarray], lexicon: Lexicon) -> None:
        dictionary, self.unigrams, *trie_arrays = arrays
        self.dictionary = pd.Index(dictionary)
        self.trie = Trie(trie_arrays)
        self.lexicon = lexicon

    def lifts(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's lift. For a salted middle word, omit the bigram lift, which is queried separately."""
        unique_trigrams, trigram_codes = np.unique(
            _pack_ids(_ids(self.dictionary, trigrams)), return_inverse=True
        )
        bigram_lifts, trigram_lifts = self.trie.lift_steps(
            unique_trigrams, self.unigrams
        )
        include_bigram = (trigrams[0] == NO_WORD) | (
            self.lexicon.parts(trigrams[1]) == 1
        )
        return (
            bigram_lifts[trigram_codes] * include_bigram + trigram_lifts[trigram_codes]
        )
