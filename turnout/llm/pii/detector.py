"""Train a classifier for ambiguous PII spans, and detect and redact spans row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from turnout.functions.expressions import let, literal, with_columns
from turnout.llm.pii.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from turnout.llm.pii.generators import (
    UNAMBIGUOUS_GENERATORS,
    AMBIGUOUS_GENERATORS,
    FEATURE_VECTOR,
    FEATURES,
    PII_KINDS,
    candidate_spans_expr,
    prefix_scan,
)

KIND_NAMES = f"array({', '.join(map(literal, PII_KINDS))})"
_CALIBRATION_MODULUS = 4
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class Learning:
    """Training settings. Uses at most ``sample_spans`` labeled spans and holds out a quarter for calibration.

    ``miss_cost`` is the cost of a false negative relative to a false positive when selecting thresholds.
    """

    sample_spans: int = 50_000
    trees: int = 60
    depth: int = 5
    learning_rate: float = 0.3
    miss_cost: float = 2.0


def _running_max_end(spans: str) -> str:
    """Build a SQL expression for the inclusive running maximum of span end offsets."""
    return prefix_scan(
        f"transform({spans}, span -> span.end)", "greatest({}, {})".format
    )


@dataclass(frozen=True)
class Detector:
    """A PII detector: boosted trees, Platt scaling coefficients, and a probability threshold for each kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: tuple[float, ...]

    def _spans(self) -> str:
        """Build SQL for all unambiguous spans, plus accepted ambiguous spans not contained in another span."""

        def with_score(candidates: str, score: str) -> str:
            fields = f"hit.start, hit.start - hit.end AS shortness, 1 - {score} AS doubt, hit.kind, hit.end"
            return f"transform({candidates}, hit -> struct({fields}))"

        log_odds = f"{literal(self.slope)} * {self.trees.margin_sql(FEATURE_VECTOR)} + {literal(self.intercept)}"
        threshold = f"array({', '.join(map(literal, self.thresholds))})[span.kind]"
        scored = with_score(
            candidate_spans_expr(AMBIGUOUS_GENERATORS), f"1 / (1 + exp(-({log_odds})))"
        )
        accepted = f"filter({scored}, span -> 1 - span.doubt >= {threshold})"
        selected = f"concat({with_score(candidate_spans_expr(UNAMBIGUOUS_GENERATORS), '1D')}, {accepted})"
        is_unambiguous = f"span.kind < {len(UNAMBIGUOUS_GENERATORS)}"
        filter_expr = f"filter(selected, (span, n) -> {is_unambiguous} OR span.end > coalesce(get(reach, n - 1), 0))"
        output_fields = f"{KIND_NAMES}[span.kind] AS kind, span.start, span.end, 1 - span.doubt AS score, {is_unambiguous} AS certain"
        output_spans = let(
            "selected",
            f"sort_array({selected})",
            let("reach", _running_max_end("selected"), filter_expr),
        )
        return f"transform({output_spans}, span -> struct({output_fields}))"

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``spans`` in its full text, sorted by start and then longest first.

        A span has ``kind``, ``start`` and ``end`` (code points, end-exclusive), a calibrated ``score``, and a
        ``certain`` flag for unambiguous formats. Null and empty texts have no spans. Null ids and duplicate rows
        pass through, and empty input returns no rows.
        """
        return docs.select("doc_id", "text").selectExpr(
            "doc_id", f"{self._spans()} AS spans"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``; overlapping spans share one.

        All rows and other columns are preserved. Null texts and texts without spans are unchanged.
        """
        prev_end = "coalesce(get(reach, n - 1), 0)"
        gap = f"array_join(transform(sequence({prev_end}, span.start), i -> IF(i < span.start, chars[i], '')), '')"
        gap_and_placeholder = f"concat({gap}, '[', upper(span.kind), ']')"
        segments = f"transform(spans, (span, n) -> IF(span.start < {prev_end}, '', {gap_and_placeholder}))"
        concatenated = f"concat(array_join({segments}, ''), substring(text, element_at(reach, -1) + 1))"
        redacted = let(
            "chars",
            "split(text, '')",
            let("reach", _running_max_end("spans"), concatenated),
        )
        return with_columns(
            docs,
            text=let("spans", self._spans(), f"IF(size(spans) > 0, {redacted}, text)"),
        )


def _select_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest held-out cost. Ties go to the one nearest the Bayes-optimal threshold."""
    predictions = probs[:, None] >= _THRESHOLDS
    costs = predictions[~labels].sum(axis=0) + miss_cost * (~predictions[labels]).sum(
        axis=0
    )
    return float(
        _THRESHOLDS[np.lexsort((abs(_THRESHOLDS - 1 / (1 + miss_cost)), costs))[0]]
    )


def fit_detector(examples: DataFrame, config: Learning = Learning()) -> Detector:
    """Train a detector on rows of ``text`` and ground-truth ``spans``, each with ``start``, ``end`` and ``kind``.

    A candidate is positive if it exactly matches a ground-truth span. With no training candidates, the detector
    redacts every candidate.
    """
    label_template = "exists(spans, span -> span.start = hit.start AND span.end = hit.end AND span.kind = {}[hit.kind])"
    candidates_df = examples.selectExpr(
        "xxhash64(text) AS lot",
        "spans",
        f"explode({candidate_spans_expr(AMBIGUOUS_GENERATORS)}) AS hit",
    )
    labeled_df = candidates_df.selectExpr(
        "lot",
        "hit.kind",
        f"{FEATURE_VECTOR} AS features",
        f"{label_template.format(KIND_NAMES)} <=> true AS label",
    )
    sample = labeled_df.orderBy(*labeled_df.columns).take(config.sample_spans)
    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    kinds, labels = np.array([row.kind for row in sample]), np.array(
        [row.label for row in sample], bool
    )
    held_out = np.array([row.lot % _CALIBRATION_MODULUS == 0 for row in sample], bool)

    trees = BoostedTrees.fit(
        features[~held_out],
        labels[~held_out],
        config.trees,
        config.depth,
        config.learning_rate,
    )
    margins, kinds, labels = (
        trees.margins(features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = tuple(
        _select_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], config.miss_cost
        )
        for kind in range(len(PII_KINDS))
    )
    return Detector(trees, slope, intercept, thresholds)
