"""Tests for language identification, using a brute-force reference kernel and held-out documents."""

import math
import re
import zlib
from statistics import mean

import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents_df, generate_words
from tests.support import column, frame, index_rows_by, collect_records
from turnout.llm import queries
from turnout.llm.language import Landmarks, TrainingConfig, fit_language_identifier

# Synthetic languages, each with its own alphabet.
ALPHABETS = {"aa": "abcdeo", "bb": "efghio", "cc": "äöüßeo"}
SMALL_TRAINING_CONFIG = TrainingConfig(sample_rows=90, landmarks=40)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 400 + ["bb"] * 40 + ["cc"] * 15
    rows = [
        (" ".join(generate_words(seed, 60, ALPHABETS[lang])), lang)
        for seed, lang in enumerate(languages)
    ]
    return frame(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled, SMALL_TRAINING_CONFIG)


def grams(text):
    data = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return {
        data[start : start + length]
        for length in (1, 2, 3, 4)
        for start in range(len(data) - length + 1)
    }


def test_kernel_matches_ngram_cosine_similarity():
    landmarks = ["The cat sat.", "Über Straßen", "a"]
    texts = ["the  HAT, the cat", "", "straße 12", "a", "猫"]
    expected = [
        len(grams(s) & grams(t)) / math.sqrt(len(grams(s)) * len(grams(t)))
        for s in texts
        for t in landmarks
    ]
    assert Landmarks.of(pa.array(landmarks)).kernel(
        pa.array(texts)
    ).ravel() == pytest.approx(expected)


def test_held_out_accuracy(spark, medium_dir, sample):
    rows = collect_records(queries.document_languages(spark, medium_dir))
    assert index_rows_by(rows, "doc_id").keys() == sample.keys()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        mean(
            row["lang_pred"] == sample[row["doc_id"]]["lang"]
            for row in rows
            if row["held_out"]
        )
        > 0.98
    )


def test_identifies_rare_languages_and_uses_full_text(spark, identifier):
    texts = [generate_words(900, 5, alphabet) for alphabet in ALPHABETS.values()]
    texts.append(
        generate_words(901, 2, ALPHABETS["aa"]) * 5000
        + generate_words(902, 200, ALPHABETS["cc"])
    )
    assert column(
        identifier.identify(make_documents_df(spark, texts)), "lang_pred", "doc_id"
    ) == ["aa", "bb", "cc", "cc"]


def test_drops_unknown_languages_and_texts_without_letters(spark, identifier):
    docs = make_documents_df(
        spark,
        [
            generate_words(903, 30, ALPHABETS["bb"]),
            generate_words(904, 30, "水火木金土日月"),
            "1 + 1",
            None,
        ],
    )
    assert column(identifier.keep_identified(docs), "doc_id", "doc_id") == [0]


def test_noisy_labels_do_not_dominate_training_sample(spark, labelled):
    noisy_df = spark.range(200).selectExpr("'zzz' AS text", "string(id) AS lang")
    identifier = fit_language_identifier(
        labelled.union(noisy_df), TrainingConfig(sample_rows=400, landmarks=300)
    )
    assert len(identifier.grams) > 2000


def test_fit_is_independent_of_partitioning(labelled, identifier):
    assert fit_language_identifier(
        labelled.repartition(5), SMALL_TRAINING_CONFIG
    ).weights == pytest.approx(identifier.weights)


def test_handles_edge_case_documents(odd):
    identifier = fit_language_identifier(odd)
    rows = collect_records(identifier.identify(odd))
    assert len(rows) == 10
    assert {
        row["doc_id"]: row["score"] for row in rows if row["lang_pred"] == "und"
    } == dict.fromkeys((1, 2, 3, 4), 0)
    identified_df = identifier.keep_identified(odd, min_score=0)
    assert (identified_df.columns, identified_df.count()) == (odd.columns, 6)


def test_handles_empty_input(odd):
    identifier = fit_language_identifier(odd.limit(0))
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_records(identifier.identify(odd))
    } == {("und", 0)}
    assert collect_records(identifier.identify(odd.limit(0))) == []
