"""Test PII detection against a regex reference implementation. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from statistics import mean

import numpy as np
import pytest

from tests.llm.corpora import make_documents_df
from tests.support import column, frame, collect_records
from turnout.llm import queries
from turnout.llm.pii import fit_detector, made_up_examples
from turnout.llm.pii.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from turnout.llm.pii.generators import AMBIGUOUS_GENERATORS, candidate_spans_expr


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *m.span()) for kind, m, is_valid in matches if is_valid(m[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(made_up_examples(spark))


def test_mailbox_prefilter_preserves_all_candidates(spark):
    at_variants = (" at ", " AT ", "[at]", " (at) ")
    dot_variants = (".", " dot ", "[dot]", " (DOT) ")
    texts = [
        f"john{at}{host}{dot}com"
        for at in at_variants
        for host in ("example", "my-host_2")
        for dot in dot_variants
    ]
    [mailbox] = (
        generator for generator in AMBIGUOUS_GENERATORS if generator.kind == "mailbox"
    )
    span_exprs = (
        f"{candidate_spans_expr([mailbox])} AS gated",
        f"{candidate_spans_expr([mailbox._replace(clue='^')])} AS free",
    )
    rows = collect_records(make_documents_df(spark, texts).selectExpr(*span_exprs))
    assert sum(
        len(row["free"]) == 1 and row["gated"] == row["free"] for row in rows
    ) == len(texts)


def test_detects_labeled_mailbox_with_literal_dot(spark, detector):
    [spans] = column(
        detector.find(make_documents_df(spark, ["email: john at example.com"])),
        "spans",
        "doc_id",
    )
    assert [(span["kind"], span["start"], span["end"]) for span in spans] == [
        ("mailbox", 7, 26)
    ]


def test_certain_spans_match_reference_on_random_text(spark, detector):
    rng = random.Random(9)
    fragments = [
        *"..@+ -(0😀\n",
        "a@b.c",
        "25",
        "256",
        "1.2.3",
        "0" * 12,
        "4111 1111 1111 1111",
        "+31 6 1234",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    for text, spans in zip(
        texts,
        column(detector.find(make_documents_df(spark, texts)), "spans", "doc_id"),
        strict=True,
    ):
        certain_spans = [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["certain"]
        ]
        assert sorted(certain_spans) == sorted(reference_spans(text))


def test_sample_documents_match_reference(spark, medium_dir, sample):
    rows = collect_records(queries.personal_data(spark, medium_dir))
    assert len(rows) == len(sample)
    for row in rows:
        text = sample[row["doc_id"]]["text"]
        expected_spans = [":".join(map(str, span)) for span in reference_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(entry.startswith(kind) for entry in expected_spans)
            for kind in REFERENCE_RULES
        )
        assert [
            entry for entry in row["spans"].split(",") if entry in expected_spans
        ] == expected_spans
        assert bool(row["spans"]) == bool(
            expected_spans or re.search(r"(?i)\d{16}|token = ", text)
        )


def test_held_out_accuracy(spark, detector):
    examples = collect_records(made_up_examples(spark, 1500, seed=1))
    predictions = column(
        detector.find(make_documents_df(spark, [row["text"] for row in examples])),
        "spans",
        "doc_id",
    )
    assert (
        mean(bool(spans) for spans, row in zip(predictions, examples) if row["spans"])
        > 0.97
    )
    assert (
        mean(
            bool(spans) for spans, row in zip(predictions, examples) if not row["spans"]
        )
        < 0.03
    )


def test_redaction_uses_context_and_merges_overlapping_spans(spark, detector):
    key = "3f9a0c1d5e7b2a4c6d8e0f1a3b5c7d9e1f2a4b6c"
    redactions = {
        "😀 a.b@example.org, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "Born 1984-03-12, updated 1984-03-12.": "Born [BIRTHDATE], updated 1984-03-12.",
        f'token = "{key}" in commit {key}': f'token = "[SECRET]" in commit {key}',
        "pay with 4111111111111112 for order 4111111111111113": "pay with [ACCOUNT] for order 4111111111111113",
        "+1 (555) 555-0100 4111111111111112": "[TELEPHONE] [ACCOUNT]",
        "ann at example dot com or 10.0.0.1@example.org": "[MAILBOX] or [EMAIL]",
        "Version 2.0 of 1999-2004 has 3.141592653589 at 12:30:45": None,
    }
    redacted = column(
        detector.redact(make_documents_df(spark, redactions)), "text", "doc_id"
    )
    assert redacted == [
        expected or original for original, expected in redactions.items()
    ]


def test_sql_tree_margins_match_numpy(spark):
    features = np.random.default_rng(2).integers(0, 100, (500, 3))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 40)
    trees = BoostedTrees.fit(features, labels, 10, 3, 0.5)
    vectors_df = frame(
        spark, enumerate(features.tolist()), "id long, vector array<int>"
    )
    margins = column(
        vectors_df.selectExpr("id", f"{trees.margin_sql('vector')} AS margin"),
        "margin",
        "id",
    )
    assert margins == pytest.approx(trees.margins(features)) and np.array_equal(
        np.array(margins) > 0, labels
    )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(20_000) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    texts = [
        "7" * 200_000,
        "1-" * 20_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é a@b.c" * 20_000,
    ]
    redacted = column(
        detector.redact(make_documents_df(spark, texts)), "text", "doc_id"
    )
    assert redacted == [*texts[:3], "[EMAIL]", "é [EMAIL]" * 20_000]


def test_edge_case_rows(odd, detector):
    assert [row["spans"] for row in collect_records(detector.find(odd))] == [[]] * 10
    assert detector.redact(odd).exceptAll(odd).isEmpty()
    assert collect_records(detector.find(odd.limit(0))) == []


def test_redacts_all_candidates_without_training_examples(spark):
    untrained_detector = fit_detector(made_up_examples(spark, 0))
    assert column(
        untrained_detector.redact(make_documents_df(spark, ["at 12:30:45"])),
        "text",
        "doc_id",
    ) == ["at [HOST]"]
