"""One shard of the model: smoothed trigram probabilities in a three-level trie.

Each level stores two Elias-Fano sequences: monotone pointers to its nodes' children, and labels made monotone by
prefix sums. A third word is labeled by its rank among the successors of the second, which is far smaller
than its id (Pibiri and Venturini, "Efficient data structures for massive n-gram datasets", 2017). Logarithms are
base 10 and quantized to one byte.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from turnout.llm.common.arrays import lengths_to_bounds, distinct, is_run_start
from turnout.llm.ngrams.elias_fano import EliasFano

# An n-gram's word ids are packed into one integer, with the first word in the most significant bits.
ID_BITS = 21
START = 0
_WORD = 2**ID_BITS - 1
_PAIR = 2 ** (2 * ID_BITS) - 1
_NO_VALUE = 255
_ABSENT = -1


class _TrieLevel:
    """The nodes at one depth, ordered by parent and label."""

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, parent_count: int
    ) -> list[np.ndarray]:
        pointers = lengths_to_bounds(np.bincount(parents, minlength=parent_count))
        gaps = np.where(is_run_start(parents), labels + 1, np.diff(labels, prepend=0))
        return EliasFano.encode(pointers) + EliasFano.encode(lengths_to_bounds(gaps))

    def __init__(self, arrays: Iterator[np.ndarray]) -> None:
        self.pointers = EliasFano(arrays)
        self.labels = EliasFano(arrays)

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return two rows: node index and rank among siblings. Consecutive duplicate queries are looked up once."""
        is_new = is_run_start(parents, labels)
        parents, labels = parents[is_new], labels[is_new]
        results = np.full((2, len(parents)), _ABSENT)
        valid_idx = np.flatnonzero((parents != _ABSENT) & (labels != _ABSENT))
        is_new_parent = is_run_start(parents[valid_idx])
        contexts = parents[valid_idx[is_new_parent]]
        context_codes = np.cumsum(is_new_parent) - 1
        starts = self.pointers[contexts]
        ends = self.pointers[contexts + 1]
        positions, is_exact = self.labels.successor(
            self.labels[starts][context_codes] + labels[valid_idx] + 1
        )
        found = is_exact & (positions <= ends[context_codes])
        results[:, valid_idx[found]] = (
            positions[found] - 1,
            positions[found] - 1 - starts[context_codes[found]],
        )
        return results.take(np.cumsum(is_new) - 1, axis=1)


class _QuantizedLogValues:
    """One log value per node, uniformly quantized to 255 levels."""

    @staticmethod
    def encode(
        nodes: np.ndarray, keys: np.ndarray, probabilities: np.ndarray
    ) -> list[np.ndarray]:
        log_probs = np.log10(probabilities).clip(max=0)
        step = log_probs.min(initial=-1e-9) / (_NO_VALUE - 1)
        # The extra trailing code is a sentinel for absent nodes (index -1).
        codes = np.full(len(nodes) + 1, _NO_VALUE, np.uint8)
        codes[np.searchsorted(nodes, keys)] = np.rint(log_probs / step)
        return [np.array([step]), codes]

    def __init__(self, arrays: Iterator[np.ndarray]) -> None:
        self.step = next(arrays)[0]
        self.codes = next(arrays)

    def get(self, nodes: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        codes = self.codes[nodes]
        return np.where(codes == _NO_VALUE, default, codes * self.step)


class ContinuationCounts(NamedTuple):
    """Sorted bigrams with their continuation counts, plus raw and discounted totals indexed by first word id.

    Bigrams that need no node may be omitted, but still contribute to the totals.
    """

    bigrams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kept: np.ndarray

    @classmethod
    def of(
        cls, trigrams: np.ndarray, counts: np.ndarray, discount: float
    ) -> ContinuationCounts:
        """Compute continuation counts from all distinct trigrams of a corpus."""
        bigrams, suffix_codes = np.unique(trigrams & _PAIR, return_inverse=True)
        continuations = np.bincount(
            suffix_codes, np.where(trigrams >> ID_BITS & _WORD == START, counts, 1)
        )
        words = bigrams >> ID_BITS
        return cls(
            bigrams,
            continuations,
            np.bincount(words, continuations),
            np.bincount(words, (continuations - discount).clip(0)),
        )

    def backoff(self, words: np.ndarray) -> np.ndarray:
        """Return each word's weight for backing off to the unigram distribution."""
        return 1 - self.kept[words] / self.totals[words]

    def probabilities(
        self, bigrams: np.ndarray, unigram_probs: np.ndarray, discount: float
    ) -> np.ndarray:
        """Return the given bigrams' probabilities, interpolated with the unigram distribution."""
        words = bigrams >> ID_BITS
        discounted_counts = (
            self.counts[np.searchsorted(self.bigrams, bigrams)] - discount
        ).clip(0)
        return (
            discounted_counts / self.totals[words]
            + self.backoff(words) * unigram_probs[bigrams & _WORD]
        )


def build_trie(
    trigrams: np.ndarray,
    counts: np.ndarray,
    unigram_probs: np.ndarray,
    discount: float,
    continuations: ContinuationCounts | None = None,
) -> list[np.ndarray]:
    """Apply interpolated Kneser-Ney smoothing to the counts of sorted trigrams and encode the result as a trie.

    If the trigrams cover only some of the corpus's contexts, corpus-wide ``continuations`` must be provided.
    An n-gram whose count is fully discounted needs no node, since backing off gives its exact probability.
    """
    continuations = continuations or ContinuationCounts.of(trigrams, counts, discount)
    context_codes = np.cumsum(is_run_start(trigrams >> ID_BITS)) - 1
    has_node = counts > discount
    totals = np.bincount(context_codes, counts)[context_codes[has_node]]
    pair_backoff = (
        np.bincount(context_codes, np.minimum(counts, discount))[
            context_codes[has_node]
        ]
        / totals
    )
    trigrams = trigrams[has_node]
    counts = counts[has_node]
    bigrams = distinct(
        np.concatenate(
            [continuations.bigrams[continuations.counts > discount], trigrams & _PAIR]
        )
    )
    bigram_probs = continuations.probabilities(bigrams, unigram_probs, discount)
    trigram_probs = (counts - discount) / totals + pair_backoff * bigram_probs[
        np.searchsorted(bigrams, trigrams & _PAIR)
    ]
    pairs = distinct(np.concatenate([bigrams, trigrams >> ID_BITS]))
    words = distinct(
        np.concatenate(
            [pairs >> ID_BITS, backoff_words := np.flatnonzero(continuations.kept)]
        )
    )
    ranks = np.searchsorted(pairs, trigrams & _PAIR) - np.searchsorted(
        pairs, trigrams & _PAIR & ~_WORD
    )
    return [
        *_TrieLevel.encode(np.zeros_like(words), words, 1),
        *_TrieLevel.encode(
            np.searchsorted(words, pairs >> ID_BITS), pairs & _WORD, len(words)
        ),
        *_TrieLevel.encode(
            np.searchsorted(pairs, trigrams >> ID_BITS), ranks, len(pairs)
        ),
        *_QuantizedLogValues.encode(
            words, backoff_words, continuations.backoff(backoff_words)
        ),
        *_QuantizedLogValues.encode(pairs, trigrams >> ID_BITS, pair_backoff),
        *_QuantizedLogValues.encode(pairs, bigrams, bigram_probs),
        *_QuantizedLogValues.encode(trigrams, trigrams, trigram_probs),
    ]


class Trie:
    """Serves lookups directly from the encoded arrays returned by ``build_trie``."""

    def __init__(self, encoded: list[np.ndarray]) -> None:
        arrays = iter(encoded)
        self.words, self.pairs, self.triples = (_TrieLevel(arrays) for _ in range(3))
        self.word_backoff, self.pair_backoff, self.bigram_p, self.trigram_p = (
            _QuantizedLogValues(arrays) for _ in range(4)
        )

    def _descend(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_nodes, _ = self.words.find(np.zeros_like(pairs), pairs >> ID_BITS)
        return word_nodes, *self.pairs.find(word_nodes, pairs & _WORD)

    def lifts(self, trigrams: np.ndarray, unigram_probs: np.ndarray) -> np.ndarray:
        """Return each trigram's lift: log10(P(last | first, middle) / P(last))."""
        return np.add(*self.lift_steps(trigrams, unigram_probs))

    def lift_steps(
        self, trigrams: np.ndarray, unigram_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each lift into its bigram-over-unigram and trigram-over-bigram components."""
        bigrams, suffix_codes = np.unique(trigrams & _PAIR, return_inverse=True)
        unigram_logp = np.log10(unigram_probs[bigrams & _WORD])
        word_nodes, bigram_nodes, ranks = self._descend(bigrams)
        bigram_logp = self.bigram_p.get(
            bigram_nodes, self.word_backoff.get(word_nodes, 0.0) + unigram_logp
        )
        _, context_nodes, _ = self._descend(trigrams >> ID_BITS)
        trigram_nodes, _ = self.triples.find(context_nodes, ranks[suffix_codes])
        trigram_logp = self.trigram_p.get(
            trigram_nodes,
            self.pair_backoff.get(context_nodes, 0.0) + bigram_logp[suffix_codes],
        )
        return (bigram_logp - unigram_logp)[suffix_codes], trigram_logp - bigram_logp[
            suffix_codes
        ]


def arrow_uri(uri: str) -> str:
    """Rewrite Spark's ``s3a`` and ``s3n`` URI schemes, which PyArrow does not recognize, to ``s3``."""
    return re.sub("^s3[an]:", "s3:", uri)


def write_arrays(uri: str, arrays: list[np.ndarray | pa.Array]) -> None:
    """Write arrays to an Arrow file atomically. A retried task rewrites the same file."""
    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    table = pa.table(
        {
            str(i): pa.LargeListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
    )
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Memory-map a file written by ``write_arrays``, falling back to a regular read on non-local filesystems."""
    filesystem, path = fs.FileSystem.from_uri(arrow_uri(uri))
    source = (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )
    with source:
        columns = pa.ipc.open_file(source).get_batch(0).columns
    return [column.values.to_numpy(zero_copy_only=False) for column in columns]
