"""Identify languages using kernel ridge regression with a string kernel.

The kernel counts the distinct byte n-grams of length 1 to 4 shared by two texts, normalized so that
self-similarity is 1. Case, digits and ASCII punctuation are ignored. The Nyström approximation restricts
the regression to kernel values against a few hundred landmark passages. The model has one output per language
and is fitted to one-hot targets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.draws import uniform
from turnout.functions.expressions import aggregate, with_columns
from turnout.llm.common.arrays import distinct, is_run_start, owners
from turnout.llm.common.texts import (
    SAFE_TEXT,
    get_chunk_slices,
    iter_chunks,
    limit_arrow_batch_size,
    to_byte_buffer,
)
from turnout.runtime import broadcast_if_small, materialize

UNDETERMINED = "und"
_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 18
_MIN_PASSAGE_LENGTH = 12
_TRAINING_TASKS = 16
# Outputs sum to about 1 for texts like the training data. A sum below this threshold counts as out-of-distribution.
_FAMILIARITY_THRESHOLD = 0.5

# Map non-letter ASCII to a space. Byte 255 never occurs in UTF-8, so it is used as padding and maps to 0.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(255)] + [0],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. At most ``sample_rows`` labeled texts are sampled, balanced across languages.

    Landmarks are passages of up to ``passage_chars`` characters from those texts. Allow a few dozen per language.
    """

    sample_rows: int = 6000
    landmarks: int = 384
    passage_chars: int = 2000
    ridge: float = 0.01


def extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct byte n-grams as parallel arrays of text indices and integer-packed n-grams."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    data, bounds = to_byte_buffer(
        pc.binary_join_element_wise(
            b" ", lowercased, b" " + b"\xff" * _MAX_NGRAM_LENGTH, b""
        )
    )
    data = _BYTE_NORMALIZATION_TABLE[data]
    keep_mask = (data != 32) | is_run_start(data)
    data = data[keep_mask]
    text_ids = owners(bounds)[keep_mask]
    longest_ngrams = np.ndarray(
        len(data) - _MAX_NGRAM_LENGTH + 1, ">u4", data, strides=1
    )
    keys = distinct(
        (text_ids[: len(longest_ngrams)] << 32 | longest_ngrams)[
            data[: len(longest_ngrams)] != 0
        ]
    )
    text_id_parts, ngram_parts = [], []
    # Shorter n-grams are prefixes of the longest ones, so a single sort covers all lengths.
    for bits in range(8 * _MAX_NGRAM_LENGTH, 0, -8):
        unpadded = keys[keys & 255 != 0]
        text_id_parts.append(unpadded >> bits)
        ngram_parts.append(unpadded & ((1 << bits) - 1))
        keys = keys >> 8
        keys = keys[is_run_start(keys)]
    return np.concatenate(text_id_parts), np.concatenate(ngram_parts)


def _multiply_presence_matrix(
    texts: pa.Array, vocab: pd.Index, matrix: np.ndarray, max_norm: float = np.inf
) -> np.ndarray:
    """Multiply the texts' normalized n-gram presence vectors by a matrix with one row per ``vocab`` entry."""
    text_ids, ngrams = extract_distinct_ngrams(texts)
    norms = np.sqrt(np.bincount(text_ids)).clip(max=max_norm)
    ngram_ids = vocab.get_indexer(ngrams)
    text_ids = text_ids[ngram_ids >= 0]
    ngram_ids = ngram_ids[ngram_ids >= 0]
    is_used = np.zeros(len(vocab), bool)
    is_used[ngram_ids] = True
    presence = np.zeros((len(texts), is_used.sum()), np.float32)
    presence[text_ids, np.cumsum(is_used)[ngram_ids] - 1] = 1
    return presence @ matrix[is_used] / norms[:, None]


@dataclass(frozen=True)
class Landmarks:
    """N-gram vocabulary, presence matrix and norms of the landmark passages."""

    grams: pd.Index
    presence: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array) -> Landmarks:
        """Build landmarks from one or more passages."""
        passage_ids, ngrams = extract_distinct_ngrams(passages)
        vocab, ngram_ids = np.unique(ngrams, return_inverse=True)
        presence = np.zeros((len(vocab), len(passages)), bool)
        presence[ngram_ids, passage_ids] = True
        return cls(pd.Index(vocab), presence, np.sqrt(np.bincount(passage_ids)))

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        return _multiply_presence_matrix(texts, self.grams, self.presence) / self.norms

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights so that scoring needs only one matrix multiplication."""
        blocks = np.array_split(self.presence, len(self.presence) // 4096 + 1)
        return np.vstack(
            [block @ (coefficients / self.norms[:, None]) for block in blocks]
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model with one weight per landmark n-gram and language.

    Texts much longer than the landmarks have small kernel values even when they match well. To compensate, text
    norms are clipped to ``max_norm``, the largest landmark norm. This does not change the ranking of languages.
    """

    languages: tuple[str, ...]
    grams: pd.Index
    weights: np.ndarray
    max_norm: float = np.inf

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        chunks = (
            texts[chunk_slice] for chunk_slice in get_chunk_slices(texts, _CHUNK_BYTES)
        )
        outputs = np.vstack(
            [
                _multiply_presence_matrix(
                    chunk, self.grams, self.weights, self.max_norm
                )
                for chunk in chunks
            ]
        )
        clipped_outputs = outputs.clip(0)
        scores = (
            clipped_outputs.max(axis=1)
            / clipped_outputs.sum(axis=1).clip(_FAMILIARITY_THRESHOLD)
        ).round(6)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(outputs.argmax(axis=1)),
            UNDETERMINED,
        )
        return pa.StructArray.from_arrays(
            [predictions, pc.if_else(has_letter, scores, 0.0)], ["lang_pred", "score"]
        )

    def _verdict(self, docs_df: DataFrame) -> Column:
        limit_arrow_batch_size(docs_df.sparkSession)
        return F.arrow_udf(
            lambda texts: self._judge(texts), "lang_pred string, score double"
        )(F.expr(SAFE_TEXT))

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

        The score, from 0 to 1, is the predicted language's share of all positive outputs. It is low for
        mixed-language and out-of-distribution texts. Ties are broken by language name. Null texts and texts without
        letters get ``und`` with score 0. Null IDs and duplicate rows are preserved, and empty input returns no rows.
        """
        return docs_df.select("doc_id", self._verdict(docs_df).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_identified(self, docs_df: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Filter to rows with an identified language scoring at least ``min_score``, preserving all columns."""
        prediction = self._verdict(docs_df)
        return docs_df.where(
            (prediction["lang_pred"] != UNDETERMINED)
            & (prediction["score"] >= min_score)
        )


def _compute_language_quota(counts_df: DataFrame, sample_rows: int) -> float:
    """Compute the per-language quota needed to fill the sample, allowing for languages with fewer texts."""
    quotas_df = with_columns(
        counts_df,
        quota=f"explode(transform(sequence(0, 100), n -> {sample_rows} * pow(0.9D, n)))",
    )
    feasible_df = aggregate(
        quotas_df.groupBy("quota"), texts="sum(least(count, quota))"
    ).where(f"texts >= {sample_rows}")
    return feasible_df.selectExpr(f"coalesce(min(quota), {sample_rows})").first()[0]


def _sample_training_texts(labeled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Take a hash-based stratified sample of distinct texts. ``turn`` estimates a text's rank within its language."""
    labeled_df = labeled_df.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", f"{SAFE_TEXT} AS text"
    )
    counts_df = broadcast_if_small(labeled_df.groupBy("lang").count())
    ranked_df = with_columns(
        labeled_df.join(counts_df, "lang"),
        turn=f"{uniform(0, 'sample', 'text')} * count",
    )
    candidates_df = ranked_df.where(
        f"turn < {_compute_language_quota(counts_df, config.sample_rows)}"
    ).where(F.col("text").rlike(r"\p{L}"))
    sample_df = materialize(
        candidates_df.distinct().repartition(_TRAINING_TASKS, "turn")
    )
    max_rank = (
        sample_df.select("turn")
        .orderBy("turn")
        .limit(config.sample_rows)
        .agg(F.max("turn"))
        .first()[0]
    )
    # Sample passage lengths log-uniformly so that the model learns short texts as well as long ones.
    max_length = f"least(length(text), {config.passage_chars})"
    length = f"int(ceil({_MIN_PASSAGE_LENGTH} * pow({max_length} / {_MIN_PASSAGE_LENGTH}, {uniform(0, 'length', 'text')})))"
    start = (
        f"1 + int(greatest(length(text) - {length}, 0) * {uniform(0, 'start', 'text')})"
    )
    return with_columns(
        sample_df.where(F.col("turn") <= max_rank),
        passage=f"substring(text, {start}, {length})",
    )


def fit_language_identifier(
    labeled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Fit a model on ``text`` and ``lang``, using both the full text and one passage from each sampled row.

    Rows with no label or no letters are ignored, and duplicate rows count once. If no training data remains, the
    model predicts ``und`` for every text.
    """
    sample_df = _sample_training_texts(labeled_df, config)
    landmarks_df = (
        sample_df.select("turn", "lang", "passage")
        .orderBy("turn", "lang")
        .limit(config.landmarks)
    )
    passages = landmarks_df.toArrow()["passage"].combine_chunks()
    if not len(passages):
        return LanguageIdentifier(
            (UNDETERMINED,), pd.Index([], np.int64), np.zeros((0, 1))
        )
    landmarks = Landmarks.of(passages)

    def compute_kernel_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            values = landmarks.kernel(chunk["text"]).astype(np.float32)
            yield chunk.drop_columns("text").append_column(
                "kernel", pa.array(list(values))
            )

    examples_df = sample_df.selectExpr(
        "turn", "lang", "posexplode(array(text, passage)) AS (form, text)"
    )
    table = examples_df.mapInArrow(
        compute_kernel_rows, "turn double, lang string, form int, kernel array<float>"
    ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("turn", "lang", "form")])
    kernel = np.vstack(table["kernel"].to_numpy(), dtype=np.float64)
    languages, labels = np.unique(table["lang"].to_numpy(), return_inverse=True)
    normal_matrix = kernel.T @ kernel + config.ridge * landmarks.kernel(passages)
    coefficients, *_ = np.linalg.lstsq(
        normal_matrix, kernel.T @ np.eye(len(languages))[labels], rcond=1e-12
    )
    return LanguageIdentifier(
        tuple(languages),
        landmarks.grams,
        landmarks.fold(coefficients),
        landmarks.norms.max(),
    )
