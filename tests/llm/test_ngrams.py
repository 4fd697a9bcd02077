"""Tests for the trigram model, checked against a dictionary-based Kneser-Ney reference implementation."""

import math
import random
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_ID,
    REPEATED_ID,
    make_documents_df,
    plain_words,
    generate_words,
)
from tests.support import assert_same_rows, column, index_rows_by, collect_records
from turnout.llm import queries
from turnout.llm.ngrams import NgramModel, Smoothing, fit_ngram_model, lexicon, shards
from turnout.llm.ngrams.elias_fano import EliasFano
from turnout.llm.ngrams.trie import (
    ID_BITS,
    Trie,
    arrow_uri,
    build_trie,
    mmap_arrays,
    write_arrays,
)

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**45))


def generate_markov_texts(seed, num_texts):
    """Generate synthetic texts, as word lists, from a second-order Markov chain."""
    rng = random.Random(seed)
    vocabulary = generate_words(0, 30)
    texts = []
    for _ in range(num_texts):
        word_ids = [0, 0]
        for _ in range(rng.randrange(40)):
            word_ids.append(
                (word_ids[-2] * 3 + word_ids[-1] + int(rng.expovariate(0.7)))
                % 30
                * (rng.random() < 0.8)
            )
        texts.append([vocabulary[word_id] for word_id in word_ids[2:]])
    return texts


def reference_scores(train_texts, texts, discount):
    def trigrams(words):
        return zip(["<s>", "<s>", *words], ["<s>", *words], [*words, "</s>"])

    trigram_counts = Counter(
        trigram for words in train_texts for trigram in trigrams(words)
    )
    unigrams = Counter()
    counts_by_context = defaultdict(Counter)
    for (first, second, word), count in trigram_counts.items():
        unigrams[word] += count
        counts_by_context[first, second][word] = count
        counts_by_context[second][word] += count if second == "<s>" else 1

    def probability(first, second, word):
        prob = (unigrams[word] + 0.5) / (unigrams.total() + 0.5 * (len(unigrams) + 1))
        for counts in filter(
            None, (counts_by_context[second], counts_by_context[first, second])
        ):
            backoff_mass = sum(min(count, discount) for count in counts.values())
            prob = (
                max(counts[word] - discount, 0) + backoff_mass * prob
            ) / counts.total()
        return prob

    return [
        sum(math.log10(probability(*trigram)) for trigram in trigrams(words))
        for words in texts
    ]


@settings(deadline=None, database=None)
@given(NUMBERS.map(sorted), NUMBERS)
def test_elias_fano_round_trip_and_successors(values, targets):
    encoded, targets = (
        EliasFano(iter(EliasFano.encode(np.array(values, np.int64)))),
        targets + values,
    )
    assert encoded[np.arange(len(values))].tolist() == values
    successors = zip(*encoded.successor(np.array(targets, np.int64)))
    assert list(successors) == [
        (bisect_left(values, target), target in values) for target in targets
    ]


def test_memory_mapped_trie_is_compact_and_normalized(tmp_path):
    first, second, third = np.random.default_rng(1).zipf(1.4, (3, 300_000)) % 500 + 1
    trigrams, counts = np.unique(
        (first << ID_BITS | second) << ID_BITS | third, return_counts=True
    )
    unigrams = np.full(501, 1 / 500)
    path = tmp_path / "trie"
    write_arrays(str(path), build_trie(trigrams, counts, unigrams, 0.75))
    arrays = mmap_arrays(f"file:{path}")
    assert path.stat().st_size < 4 * len(trigrams) and not any(
        array.flags.owndata for array in arrays
    )
    for context in (2 << ID_BITS | 2, 400 << ID_BITS | 3, 600 << ID_BITS | 601):
        log_lifts = Trie(arrays).lifts(context << ID_BITS | np.arange(1, 501), unigrams)
        assert (10**log_lifts).mean() == pytest.approx(1, abs=0.03)


def test_word_hash_collisions_do_not_merge_counts(monkeypatch):
    monkeypatch.setattr(
        lexicon,
        "hash_words",
        lambda words: np.array(list(map(len, words.to_pylist())), np.uint64),
    )
    vocabulary = lexicon.Lexicon(
        pa.array(["ab", "cd", "e"]), np.array([9, 8, 7]), shards=1, context_tokens=100
    )
    assert vocabulary.ranks(pa.array(["e", "ab", "xy", "cd", "long"])).tolist() == [
        3,
        1,
        0,
        0,
        0,
    ]


def test_common_word_hashes_are_cached_across_chunks(monkeypatch):
    batch_sizes, hash_words = [], lexicon.hash_words
    monkeypatch.setattr(
        lexicon,
        "hash_words",
        lambda words: batch_sizes.append(len(words)) or hash_words(words),
    )
    vocabulary = lexicon.Lexicon(
        pa.array(["ab", "cd", "e"]), np.array([9, 8, 7]), shards=1, context_tokens=100
    )
    assert [vocabulary.keys(pa.array([word])).item() for word in ("e", "ab")] == [3, 1]
    assert sorted(batch_sizes) == [1, 1, 3]


@pytest.mark.parametrize("mixer", [1, 0x2545F4914F6CDD1D])
def test_trigram_hash_collisions_do_not_merge_counts(monkeypatch, mixer):
    monkeypatch.setattr(shards, "_MIXER", mixer)
    trigrams = np.random.default_rng(0).integers(1, 30, (3, 60_000))
    vocabulary = lexicon.Lexicon(
        pa.array([], pa.string()), np.array([], int), shards=300, context_tokens=100
    )
    keys, counts = shards.unpack_trigram_blocks(
        shards.count_by_suffix(trigrams, vocabulary), 1
    )
    assert dict(zip(zip(*keys.tolist()), counts.tolist())) == Counter(
        zip(*trigrams.tolist())
    )


def test_arrow_uri_rewrites_only_s3a_scheme():
    paths = ["s3a://bucket/s3a:", "hdfs://host/models", "/models"]
    assert list(map(arrow_uri, paths)) == ["s3://bucket/s3a:", *paths[1:]]


@pytest.mark.parametrize(
    "smoothing", [Smoothing(discount=0.75), Smoothing(common_words=4)]
)
def test_scores_match_reference_within_quantization_error(spark, smoothing):
    train_texts = generate_markov_texts(1, 300)
    texts = [*generate_markov_texts(2, 50), ["never", "seen"]]
    scored_df = fit_ngram_model(
        make_documents_df(spark, train_texts), smoothing=smoothing
    ).score(make_documents_df(spark, texts))
    expected_scores = reference_scores(train_texts, texts, smoothing.discount)
    for score, expected, words in zip(
        column(scored_df, "score", "doc_id"), expected_scores, texts, strict=True
    ):
        assert score == pytest.approx(expected, abs=0.01 * (len(words) + 1))


def test_sharded_model_matches_reference_and_can_be_reloaded(
    spark, tmp_path, many_tasks
):
    train_texts = generate_markov_texts(1, 600)
    texts = generate_markov_texts(2, 50)
    model_dir = str(tmp_path / "a model")
    model = fit_ngram_model(
        make_documents_df(spark, train_texts), model_dir, Smoothing(shard_tokens=2000)
    )
    rows = collect_records(model.score(make_documents_df(spark, texts)))
    assert (
        model.lexicon.shards > 5
        and model.lexicon.counts[0] > 3 * model.lexicon.context_tokens
    )
    assert sum(row["score"] for row in rows) == pytest.approx(
        sum(reference_scores(train_texts, texts, 1.5)), rel=0.02
    )
    assert_same_rows(
        collect_records(
            NgramModel.load(model_dir).score(make_documents_df(spark, texts, 1))
        ),
        rows,
    )


@pytest.mark.parametrize("shard_tokens", [300, 2000])
def test_scores_are_independent_of_shard_size(spark, shard_tokens):
    train_texts = generate_markov_texts(1, 600)
    texts = [*generate_markov_texts(2, 50), [generate_words(0, 1)[0], "unseen"]]
    model = fit_ngram_model(
        make_documents_df(spark, train_texts),
        smoothing=Smoothing(shard_tokens=shard_tokens),
    )
    scores = column(model.score(make_documents_df(spark, texts)), "score", "doc_id")
    for score, expected, words in zip(
        scores, reference_scores(train_texts, texts, 1.5), texts, strict=True
    ):
        assert score == pytest.approx(expected, abs=0.01 * (len(words) + 1))


def test_rare_words_have_distinct_contexts(spark):
    train_texts = [[f"left{n}", f"right{n}"] for n in range(30_000)] * 2
    texts = train_texts[:500] + [[f"unseen{n}", "right0"] for n in range(500)]
    model = fit_ngram_model(
        make_documents_df(spark, train_texts), smoothing=Smoothing(common_words=4)
    )
    scores = column(model.score(make_documents_df(spark, texts)), "score", "doc_id")
    seen_score, unseen_score = reference_scores(train_texts, [texts[0], texts[-1]], 1.5)
    assert scores == pytest.approx([seen_score] * 500 + [unseen_score] * 500, abs=0.03)


def test_scores_sample_documents(spark, medium_dir, sample):
    tokens = {
        doc_id: [*plain_words(row["text"]), None] for doc_id, row in sample.items()
    }
    held_out = {doc_id for doc_id in sample if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    counts = Counter(
        token for doc_id in sample.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    rows = collect_records(queries.document_likelihoods(spark, medium_dir))
    assert len(rows) == len(sample)
    for row in rows:
        freqs = [counts[token] for token in tokens[row["doc_id"]]]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in freqs
        )
        expected = (
            row["doc_id"] in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            total,
            pytest.approx(base_score, rel=1e-10),
        )
        assert tuple(row.values())[1:6] == expected
    assert (
        mean(row["score"] > row["base_score"] for row in rows if row["held_out"]) > 0.9
    )


def test_handles_edge_case_documents(odd):
    rows = index_rows_by(collect_records(fit_ngram_model(odd).score(odd)), "doc_id")
    assert None not in rows and all(
        row["score"] < 0 and row["n_known"] == row["n_tokens"] for row in rows.values()
    )
    assert [rows[doc_id]["n_tokens"] for doc_id in (1, 2, 3, LONG_ID, REPEATED_ID)] == [
        1,
        1,
        1,
        200_001,
        162,
    ]


def test_handles_empty_input(odd):
    model = fit_ngram_model(odd.limit(0))
    assert {
        (row["n_known"], row["base_score"], row["score"])
        for row in collect_records(model.score(odd))
    } == {(0, 0, 0)}
    assert collect_records(model.score(odd.limit(0))) == []
