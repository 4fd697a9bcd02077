"""Train the paragraph classifier on synthetic notices, using corpus prose as negatives and as surrounding context."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.functions.draws import uniform
from turnout.functions.expressions import let, with_columns
from turnout.llm.common.arrays import owners
from turnout.llm.common.texts import SAFE_TEXT
from turnout.llm.licenses.features import NgramVocabulary, PresenceMatrix
from turnout.llm.licenses.scanner import LicenseScanner, Templates, softmax
from turnout.llm.licenses.templates import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    PHRASES,
    UNKNOWN,
    VERSIONS,
    LicenseFamily,
)

_LINE_CHARS = 1000
_NOTICES_PER_FAMILY = 150
_UNKNOWN_SHARE = 0.4
_CALIBRATION_MODULUS = 5
_TRAINING_STEPS = 120
_REGULARIZATION = 1e-5
# Placeholder name that matches no family, used in notices that cite an unknown license.
_OOV_TOKEN = "xxxx"


def _sample_prose(docs: DataFrame, max_rows: int) -> list[str]:
    """Sample at most ``max_rows`` distinct texts by hash and return one line from each."""
    line_expr = let(
        "lines",
        "split(text, '\\n')",
        f"left(lines[int(pmod(lot, size(lines)))], {_LINE_CHARS})",
    )
    texts = docs.selectExpr(f"{SAFE_TEXT} AS text")
    # Downsample first so that each task does not send up to max_rows lines of its own.
    sampled_texts = texts.filter(
        f"{uniform(0, 'prose', 'text')} * {docs.count()} < {max_rows}"
    )
    sampled_lines = (
        with_columns(sampled_texts, lot="xxhash64(text)")
        .selectExpr("lot", f"{line_expr} AS line")
        .distinct()
    )
    return list(
        dict.fromkeys(row.line for row in sampled_lines.orderBy("lot").take(max_rows))
    )


def _generate_notice_variants(family: LicenseFamily) -> list[str]:
    citations = [
        phrase.format(name + version)
        for name in family.names
        for phrase in PHRASES
        for version in VERSIONS
    ]
    return citations + [
        statement
        for statement in family.statements
        for _ in range(len(PHRASES) * len(VERSIONS))
    ]


def _build_templates(
    families: Mapping[str, LicenseFamily], ngrams: NgramVocabulary
) -> Templates:
    texts = [family.names + family.statements for family in families.values()]
    presence = ngrams.presence(
        pa.array([text for family_texts in texts for text in family_texts])
    )
    has_ngram = np.zeros((len(ngrams), len(presence.bounds) - 1))
    has_ngram[presence.columns, owners(presence.bounds)] = 1
    idf_weights = has_ngram * np.log1p(
        has_ngram.shape[1] / has_ngram.sum(axis=1, keepdims=True).clip(1)
    )
    return Templates(
        np.repeat(np.arange(len(texts)) + 1, list(map(len, texts))),
        idf_weights / idf_weights.sum(axis=0),
    )


def _generate_examples(
    variants: Sequence[Sequence[str]], prose: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Sample labeled paragraphs for each class, about half prefixed with prose, and add plain prose as negatives."""
    rng = random.Random(0)
    num_positives = _NOTICES_PER_FAMILY * (len(variants) - 1)
    labels = [0] * int(_UNKNOWN_SHARE * num_positives) + [
        1 + i // _NOTICES_PER_FAMILY for i in range(num_positives)
    ]
    texts = [
        f"{rng.choice(rng.choice([prose, ['']]))} {rng.choice(variants[label])}"
        for label in labels
    ]
    return np.array([*texts, *prose], object), np.array(labels + [0] * len(prose))


def _fit_logistic_regression(
    features: PresenceMatrix, labels: np.ndarray, num_features: int, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression by gradient descent with momentum and return its weights and bias."""
    targets = np.eye(num_classes)[labels]
    transposed = features.transposed(num_features)
    # Rare features get a higher learning rate. The last row is the bias.
    learning_rates = (
        0.5 / (np.append(np.diff(transposed.bounds), len(labels)) + 20)[:, None]
    )
    params, velocity = np.zeros((2, num_features + 1, num_classes))
    for _ in range(_TRAINING_STEPS):
        errors = softmax(features.times(params[:-1]) + params[-1]) - targets
        gradient = np.vstack(
            [
                transposed.times(errors) + _REGULARIZATION * len(labels) * params[:-1],
                errors.sum(axis=0),
            ]
        )
        velocity = 0.9 * velocity - learning_rates * gradient
        params += velocity
    return params[:-1], params[-1]


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimize held-out log loss."""
    is_unknown = np.eye(logits.shape[1])[0]

    def log_loss(candidate: tuple[float, np.ndarray]) -> float:
        label_probs = softmax(candidate[0] * logits + candidate[1])[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs.clip(1e-12)).mean()

    candidates = (
        (scale, shift * is_unknown)
        for scale in np.geomspace(0.5, 2, 9)
        for shift in np.linspace(-3, 3, 13)
    )
    return min(candidates, key=log_loss)


def fit_license_scanner(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    sample_rows: int = 1500,
    min_similarity: float = 0.8,
) -> LicenseScanner:
    """Train a scanner for the given families, using one line each from at most ``sample_rows`` documents as prose.

    Sampled lines that match a template are dropped. The unknown class is also trained on hard negatives and on
    notices that cite other licenses, so an empty corpus still produces a working scanner.
    """
    unknown_family = LicenseFamily(
        (_OOV_TOKEN, f"{_OOV_TOKEN} License", f"{_OOV_TOKEN} Public License"),
        HARD_NEGATIVES,
    )
    variants = [
        _generate_notice_variants(family)
        for family in (unknown_family, *families.values())
    ]
    ngrams = NgramVocabulary.of(
        [variant for family_variants in variants for variant in family_variants]
    )
    templates = _build_templates(families, ngrams)
    lines = ["", *_sample_prose(docs, sample_rows)]
    similarities = ngrams.presence(pa.array(lines)).times(templates.shares).max(axis=1)
    texts, labels = _generate_examples(
        variants,
        [
            line
            for line, similarity in zip(lines, similarities)
            if similarity < min_similarity
        ],
    )

    is_holdout = np.arange(len(texts)) % _CALIBRATION_MODULUS == 0
    train_features, holdout_features = (
        ngrams.presence(pa.array(texts[mask])) for mask in (~is_holdout, is_holdout)
    )
    weights, bias = _fit_logistic_regression(
        train_features, labels[~is_holdout], len(ngrams), len(variants)
    )
    scale, shift = _calibrate(
        holdout_features.times(weights) + bias, labels[is_holdout]
    )
    class_names = (UNKNOWN, *families)
    return LicenseScanner(
        class_names,
        ngrams,
        scale * weights,
        scale * bias + shift,
        templates,
        min_similarity,
    )
