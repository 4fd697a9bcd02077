"""Tests for benchmark decontamination, checked against a brute-force comparison of all windows and items."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_ID,
    REPEATED_ID,
    make_documents_df,
    replace_words,
    generate_words,
)
from tests.support import frame, index_rows_by, collect_records
from turnout.llm import queries
from turnout.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    build_multi_index,
    join_within_radius,
)


def make_benchmark_df(spark, *items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def shingles(words):
    return list(zip(*(words[offset:] for offset in range(5))))


def reference_similarities(texts, items):
    item_freqs = Counter(shingle for item in items for shingle in set(shingles(item)))

    def idf_weight(bag):
        return sum(
            count * (8 - max(item_freqs[shingle], 1).bit_length())
            for shingle, count in bag.items()
        )

    scores = {}
    for item_id, item in enumerate(items):
        target, span = Counter(shingles(item)), len(item) - 4
        for doc_id, text in enumerate(texts):
            padded = shingles(text) + [None] * span
            windows = (
                Counter(padded[start : start + span])
                for start in range(len(padded) - span + 1)
            )
            scores[doc_id, item_id] = max(
                idf_weight(window & target) / idf_weight(window | target)
                for window in windows
            )
    return {
        pair: similarity for pair, similarity in scores.items() if similarity >= 0.8
    }


def test_multi_index_join_matches_brute_force_hamming_search(spark):
    rng = random.Random(6)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        rng.choice(items) ^ sum(1 << bit for bit in rng.sample(range(64), n % 18))
        for n in range(2000)
    ]

    def make_df(fingerprints, key_col):
        signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
        return frame(
            spark, enumerate(signed), f"{key_col} long, fingerprint long"
        ).selectExpr("*", "9 AS span")

    matches_df = join_within_radius(
        make_df(windows, "window"),
        build_multi_index(make_df(items, "item_key"), 14),
        14,
    ).drop("span")
    distances = [
        (w, i, (window ^ item).bit_count())
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
    ]
    assert sorted(tuple(row.values()) for row in collect_records(matches_df)) == [
        row for row in distances if row[2] <= 14
    ]


def test_similarity_matches_reference_for_edited_and_partial_items(spark):
    items = [
        generate_words(1, 14),
        generate_words(2, 60),
        generate_words(2, 20) + generate_words(3, 100),
        generate_words(4, 4) * 8,
        generate_words(5, 300),
    ]
    variants = [
        variant
        for item in items
        for variant in (
            item,
            replace_words(item, 9),
            replace_words(item, 3, 11, 25),
            item[2:],
            item[:8] + item[9:],
            item[::2],
        )
    ]
    texts = [
        generate_words(100 + n, 17 * n) + variant + generate_words(200 + n, n % 3 * 20)
        for n, variant in enumerate(variants)
    ]
    matches = collect_records(
        find_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, *items)
        )
    )
    expected = reference_similarities(texts, items)
    assert {
        (row["doc_id"], row["item_id"]): row["similarity"] for row in matches
    } == pytest.approx(expected)
    assert len(items) < len(expected) < len(texts)


def test_finds_contamination_in_sample_documents(spark, medium_dir, sample):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.upper()), ""])

    items = {
        row["item_id"]: normalize(row["text"])
        for row in collect_records(queries.read_table(spark, medium_dir, "benchmark"))
    }
    texts = {doc_id: normalize(row["text"]) for doc_id, row in sample.items()}
    matches = index_rows_by(
        collect_records(queries.benchmark_leaks(spark, medium_dir)), "doc_id", "item_id"
    )
    assert matches and matches.keys() == {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    for (doc_id, item_id), row in matches.items():
        assert (
            texts[doc_id].split()[row["start_word"] : row["end_word"]]
            == items[item_id].split()
        )


def test_handles_case_punctuation_short_items_and_ties(spark):
    benchmark_df = make_benchmark_df(
        spark, "Wie lang ist die Straße nach Köln?", "two words"
    )
    texts = [
        "WIE!! LANG | IST,DIE STRASSE\nNACH KÖLN",
        "so: Two words, two words",
        "two more words",
    ]
    matches = sorted(
        tuple(row.values())
        for row in collect_records(
            find_contamination(make_documents_df(spark, texts), benchmark_df)
        )
    )
    assert matches == [(0, 0, 0, 7, 1, 0), (1, 1, 1, 3, 1, 0)]


def test_handles_edge_case_documents(spark, odd):
    benchmark_df = make_benchmark_df(
        spark,
        generate_words(1, 200_000)[-30:],
        generate_words(2, 40),
        generate_words(3, 60),
        None,
        "",
        "?!",
    )
    matches = collect_records(find_contamination(odd, benchmark_df.union(benchmark_df)))
    assert sorted(
        (row["item_id"], row["doc_id"], row["end_word"]) for row in matches
    ) == [
        (0, LONG_ID, 200_000),
        (1, REPEATED_ID, 40),
        (2, None, 60),
    ]
    clean_df = drop_contaminated(odd, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (odd.columns, 6)


def test_handles_empty_input(spark, odd):
    benchmark_df = make_benchmark_df(spark, generate_words(2, 40))
    assert (
        collect_records(find_contamination(odd.limit(0), benchmark_df))
        == collect_records(find_contamination(odd, benchmark_df.limit(0)))
        == []
    )
