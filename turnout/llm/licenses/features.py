"""Split texts into paragraphs and extract binary word unigram and bigram features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from turnout.llm.common.arrays import lengths_to_bounds, distinct, owners
from turnout.llm.common.texts import from_byte_buffer, to_byte_buffer, split_words

_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, bounds = to_byte_buffer(pc.utf8_lower(texts))
    return split_words(
        from_byte_buffer(_PUNCTUATION_TO_SPACE[data], bounds, pa.string())
    )


class Paragraphs(NamedTuple):
    """Paragraphs with their source text indices and their code point offsets in the source text."""

    texts: pa.Array
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Paragraphs:
        """Split texts after blank or sentence-ending lines, keeping wrapped lines together."""
        line_lists = pc.split_pattern(texts, "\n")
        lines = line_lists.flatten()
        text_bounds = line_lists.offsets.to_numpy()
        last_byte = pc.binary_slice(
            pc.ascii_rtrim_whitespace(lines).cast(pa.binary()), -1, 2**31
        )
        ends_paragraph = pc.is_in(
            last_byte, pa.array([b"", b".", b"!", b"?"])
        ).to_numpy(zero_copy_only=False)
        ends_paragraph[text_bounds[1:] - 1] = True
        bounds = np.append(0, np.flatnonzero(ends_paragraph) + 1)
        text_ids = owners(text_bounds)[bounds[:-1]]
        offsets = lengths_to_bounds(pc.utf8_length(lines).to_numpy() + 1)
        text_starts = offsets[text_bounds[text_ids]]
        paragraphs = pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n")
        return cls(
            paragraphs,
            text_ids,
            offsets[bounds[:-1]] - text_starts,
            offsets[bounds[1:]] - text_starts - 1,
        )


class PresenceMatrix(NamedTuple):
    """A sparse binary matrix in CSR format, with column indices in ``columns`` and row offsets in ``bounds``."""

    columns: np.ndarray
    bounds: np.ndarray

    def row(self, index: int) -> np.ndarray:
        """Return the column indices of a row's nonzero entries."""
        return self.columns[self.bounds[index] : self.bounds[index + 1]]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        rows = owners(self.bounds)
        num_rows = len(self.bounds) - 1
        return np.column_stack(
            [np.bincount(rows, column[self.columns], num_rows) for column in matrix.T]
        )

    def transposed(self, num_columns: int) -> PresenceMatrix:
        """Return the transpose of this matrix."""
        rows = owners(self.bounds)[np.argsort(self.columns, kind="stable")]
        return PresenceMatrix(
            rows, lengths_to_bounds(np.bincount(self.columns, minlength=num_columns))
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """A vocabulary of unigram and bigram features. Each bigram is encoded from the IDs of its two words."""

    words: pa.Array
    pairs: pa.Array

    @classmethod
    def of(cls, sentences: Sequence[str]) -> NgramVocabulary:
        """Build a vocabulary from all unigrams and bigrams in the sentences."""
        words, bounds = _words(pa.array(sentences))
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        sentence_ids = owners(bounds)
        bigrams = (word_ids[:-1] * len(encoded.dictionary) + word_ids[1:])[
            sentence_ids[:-1] == sentence_ids[1:]
        ]
        return cls(encoded.dictionary, pa.array(distinct(bigrams)))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def presence(self, texts: pa.Array) -> PresenceMatrix:
        """Return the binary feature matrix for the texts, ignoring case and ASCII punctuation."""
        words, bounds = _words(texts)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        text_ids = owners(bounds)[positions]
        starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(text_ids) == 0))
        bigram_ids = (
            pc.index_in(
                word_ids[starts] * len(self.words) + word_ids[starts + 1], self.pairs
            )
            .fill_null(-1)
            .to_numpy()
        )
        bigram_keys = (text_ids[starts] * len(self) + len(self.words) + bigram_ids)[
            bigram_ids >= 0
        ]
        rows, columns = np.divmod(
            distinct(np.concatenate([text_ids * len(self) + word_ids, bigram_keys])),
            len(self),
        )
        return PresenceMatrix(
            columns, lengths_to_bounds(np.bincount(rows, minlength=len(texts)))
        )
