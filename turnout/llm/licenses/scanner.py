"""Classify every paragraph in a corpus and verify the predicted license families against their templates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from turnout.llm.common.texts import iter_chunks, select_safe_texts
from turnout.llm.licenses.features import NgramVocabulary, Paragraphs
from turnout.llm.licenses.templates import UNKNOWN

_CHUNK_BYTES = 1 << 20
_NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "p_unknown": pa.float64(), "notices": pa.list_(_NOTICE_TYPE)}
)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Templates:
    """The class label and normalized n-gram weights of each template. Rarer n-grams have higher weights."""

    classes: np.ndarray
    shares: np.ndarray

    def closest(self, label: int, features: np.ndarray) -> tuple[int, float]:
        """Return the index and weighted containment score of the best matching template in class ``label``."""
        template_ids = np.flatnonzero(self.classes == label)
        containment = self.shares[np.ix_(features, template_ids)].sum(axis=0)
        return int(template_ids[containment.argmax()]), round(
            float(containment.max()), 6
        )


@dataclass(frozen=True)
class LicenseScanner:
    """A calibrated logistic regression classifier over ``families``, where index 0 is the unknown class.

    A paragraph is a license notice if its unknown-class probability is below ``max_unknown`` and its containment
    score for a template of the predicted family is at least ``min_similarity``.
    """

    families: tuple[str, ...]
    ngrams: NgramVocabulary
    weights: np.ndarray
    bias: np.ndarray
    templates: Templates
    min_similarity: float
    max_unknown: float = 0.5

    def _notices(self, features: np.ndarray) -> Iterator[dict]:
        """Yield a paragraph's license notices, removing each matched template's n-grams before reclassifying."""
        remaining_features, seen_labels = features, {0}
        while True:
            probs = softmax(self.weights[remaining_features].sum(axis=0) + self.bias)
            label = 1 + int(probs[1:].argmax())
            if probs[0] >= self.max_unknown or label in seen_labels:
                return
            seen_labels.add(label)
            template_id, similarity = self.templates.closest(label, features)
            if similarity < self.min_similarity:
                return
            yield {
                "family": self.families[label],
                "probability": probs[label].round(6),
                "similarity": similarity,
            }
            remaining_features = remaining_features[
                self.templates.shares[remaining_features, template_id] == 0
            ]

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            paragraphs = Paragraphs.of(chunk["text"])
            presence = self.ngrams.presence(paragraphs.texts)
            p_unknown = softmax(presence.times(self.weights) + self.bias)[:, 0]
            notices = [[] for _ in range(len(chunk))]
            for idx in np.flatnonzero(p_unknown < self.max_unknown):
                span = {"start": paragraphs.starts[idx], "end": paragraphs.ends[idx]}
                notices[paragraphs.owners[idx]] += (
                    notice | span for notice in self._notices(presence.row(idx))
                )
            min_p_unknown = np.minimum.reduceat(
                p_unknown, np.searchsorted(paragraphs.owners, np.arange(len(chunk)))
            )
            yield pa.record_batch(
                [chunk["doc_id"], min_p_unknown.round(6), notices], schema=_SCAN_SCHEMA
            )

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``license``, ``probability``, ``similarity`` and all ``notices`` for each row.

        Each notice has a family, probability, similarity and the code point range of its paragraph. ``license`` comes
        from the most probable notice, with ties going to the first. Rows without a notice, including null and empty
        texts, get ``unknown`` with the minimum unknown-class probability across their paragraphs. Null IDs and
        duplicate rows are preserved, and empty input returns no rows.
        """
        texts_df = select_safe_texts(docs_df)
        best_notice = "get(notices, int(array_position(notices.probability, array_max(notices.probability))) - 1)"
        return texts_df.mapInArrow(
            self._scan, from_arrow_schema(_SCAN_SCHEMA)
        ).selectExpr(
            "doc_id",
            f"coalesce({best_notice}.family, '{UNKNOWN}') AS license",
            f"coalesce({best_notice}.probability, p_unknown) AS probability",
            f"{best_notice}.similarity AS similarity",
            "notices",
        )
