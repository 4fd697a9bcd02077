"""Tokenize texts in batches, using fast paths only when a probe shows that they produce the same token IDs.

Each distinct word is encoded once. Normalisation and pre-tokenization dominate the runtime, so words made of plain
letters and trailing punctuation are normalised with a translation table and passed directly to the subword model.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from turnout.llm.common.texts import get_chunk_slices, split_words

_PART_BYTES = 4 << 20
_WORD_CACHE_BYTES = 24 << 20
_ID_LIST_TYPE = pa.list_(pa.uint32())
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_TRAILING_PUNCTUATION)}]*)")


class Encoder:
    """A per-task tokenizer with a size-limited cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        # With an end-of-word suffix and whitespace dropped, a word's token IDs do not depend on its context.
        self._works_by_word = getattr(
            self._model, "end_of_word_suffix", None
        ) and not self._ids(string.whitespace)
        self._spelling = self._plain_spelling()
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and each text's offsets. No special tokens are added."""
        if self._works_by_word:
            words, bounds = split_words(texts)
            ids = self._recall(words)
        else:
            ids = pa.array(list(map(self._ids, texts.to_pylist())), _ID_LIST_TYPE)
            bounds = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds].astype(np.int64)

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table that normalises plain characters, or return None if the fast path is unsafe."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(
                set(token) <= set(_LETTERS + _TRAILING_PUNCTUATION)
                for token in added_tokens
            )
        ):
            return None

        def pre_tokenize(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(character): "".join(pre_tokenize(character))
            for character in _LETTERS + _TRAILING_PUNCTUATION
        }
        expected = [
            _LETTERS.translate(char_map),
            _TRAILING_PUNCTUATION.translate(char_map),
        ]
        return (
            char_map
            if pre_tokenize(_LETTERS + _TRAILING_PUNCTUATION) == expected
            else None
        )

    def _forget(self) -> None:
        self._words, self._remembered = pa.array([], pa.string()), pa.array(
            [], _ID_LIST_TYPE
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._remembered.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        num_cached = len(self._words)
        id_chunks = [self._remembered]
        uncached = dict_encoded.dictionary[num_cached:]
        for chunk in get_chunk_slices(uncached, _PART_BYTES):
            id_chunks.append(
                pa.array(
                    list(
                        map(
                            self._word_ids,
                            uncached[chunk].to_numpy(zero_copy_only=False),
                        )
                    ),
                    _ID_LIST_TYPE,
                )
            )
        self._words, self._remembered = dict_encoded.dictionary, pa.concat_arrays(
            id_chunks
        )
        return self._remembered.take(dict_encoded.indices[num_cached:])

    def _word_ids(self, word: str) -> list[int]:
        if not (self._spelling and (match := _PLAIN_WORD.fullmatch(word))):
            return self._ids(word)
        return [
            token.id
            for group in match.groups()
            for token in self._model.tokenize(group.translate(self._spelling))
        ]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
