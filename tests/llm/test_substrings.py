"""Test repeated passage detection against recursive Cartesian tree and set-based reference implementations."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_ID,
    REPEATED_ID,
    make_documents_df,
    replace_words,
    plain_words,
    generate_words,
)
from tests.support import (
    assert_same_rows,
    column,
    frame,
    group_rows_by,
    index_rows_by,
    collect_records,
    track_materialized_dataframes,
)
from turnout.llm import queries
from turnout.llm.common.arrays import argsort_rows
from turnout.llm.common.texts import hash_words, split_and_hash_words, split_words
from turnout.llm.substrings import find_repeated_passages, remove_passages
from turnout.llm.substrings.candidates import find_ranges_with_min_depth
from turnout.llm.substrings.holders import find_candidate_sources
from turnout.llm.substrings.prospects import find_previous_occurrences, within_reach
from turnout.llm.substrings.verification import Verifier, find_most_similar_window
from turnout.llm.substrings.windows import Repeats, compact_windows, shingle_hashes

relaxed_settings = settings(deadline=None, database=None)


def jaccard(left, right):
    return len(set(left) & set(right)) / len(set(left) | set(right))


def grams(words, length):
    return list(zip(*(words[offset:] for offset in range(length))))


def get_candidate_and_verified_masks(copy, original):
    """Return masks of the copy's shingles that are candidate matches and verified matches for the original."""
    copy_hashes, source_hashes = (
        shingle_hashes(pa.array([" ".join(words)]), 5)[0][:-4]
        for words in (copy, original)
    )
    verifier = Verifier(copy_hashes, Repeats())
    hits = np.isin(copy_hashes, source_hashes)
    list(verifier.check(0, len(copy_hashes), source_hashes))
    return (
        within_reach(
            hits,
            hits,
            np.array(copy),
            find_previous_occurrences(copy_hashes) >= 0,
            Repeats(),
        ),
        verifier.covered,
    )


def assert_sound_and_complete(passages, texts):
    """Assert that every passage has its reported similarity and every exact 50-word repeat is covered."""
    for row in passages:
        passage = texts[row["doc_id"]][row["start_word"] : row["end_word"]]
        source = texts[row["source_doc_id"]][
            row["source_start_word"] : row["source_end_word"]
        ]
        assert row["source_doc_id"] < row["doc_id"] and len(passage) >= 50
        assert (
            row["similarity"]
            == pytest.approx(jaccard(grams(passage, 5), grams(source, 5)))
            and row["similarity"] >= 0.8
        )
    seen = set()
    passages_by_doc = group_rows_by(passages, "doc_id")
    for doc_id in sorted(texts):
        ngram_hashes = list(map(hash, grams(texts[doc_id], 50)))
        covered = {
            position
            for row in passages_by_doc[doc_id]
            for position in range(row["start_word"], row["end_word"])
        }
        assert all(
            covered.issuperset(range(start, start + 50))
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen
        )
        seen.update(ngram_hashes)


@relaxed_settings
@given(st.lists(st.integers(0, 9), max_size=60), st.integers(1, 8))
def test_compact_windows_match_cartesian_tree_nodes(values, min_width):
    def build_nodes(left, right):
        if right - left + 1 < min_width:
            return []
        root = min(range(left, right + 1), key=values.__getitem__)
        return (
            build_nodes(left, root - 1)
            + [[left, root, right]] * (values[root] > 0)
            + build_nodes(root + 1, right)
        )

    assert compact_windows(
        np.array(values, np.uint64) << np.uint64(32), min_width
    ).T.tolist() == build_nodes(0, len(values) - 1)


@relaxed_settings
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))), st.integers(1, 4))
def test_ranges_with_min_depth_match_brute_force(intervals, min_depth):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    actual = [
        point
        for bounds in zip(
            *find_ranges_with_min_depth(starts, starts + lengths, min_depth)
        )
        for point in range(*bounds)
    ]
    assert actual == [
        x
        for x in range(30)
        if sum(start <= x < start + length for start, length in intervals) >= min_depth
    ]


@relaxed_settings
@given(*[st.lists(st.integers(0, 6), min_size=1)] * 2)
def test_most_similar_window_maximizes_jaccard(passage, source):
    length = min(len(passage), len(source))
    start, stop, similarity = find_most_similar_window(
        np.array(passage), np.array(source)
    )
    assert (
        similarity
        == jaccard(passage, source[start:stop])
        == max(jaccard(passage, w) for w in grams(source, length))
    )


def test_sample_document_passages_are_sound_and_complete(spark, medium_dir, sample):
    texts = {doc_id: plain_words(row["text"]) for doc_id, row in sample.items()}
    assert_sound_and_complete(
        collect_records(queries.repeated_passages(spark, medium_dir)), texts
    )


def test_recall_near_similarity_threshold(spark):
    originals = [generate_words(seed, 56) for seed in range(200)]
    copies = [
        generate_words(1000 + n, 30)
        + replace_words(words, 28)
        + generate_words(2000 + n, 30)
        for n, words in enumerate(originals)
    ]
    passages = collect_records(
        find_repeated_passages(make_documents_df(spark, originals + copies))
    )
    assert all(row["doc_id"] == row["source_doc_id"] + 200 for row in passages)
    assert len(group_rows_by(passages, "doc_id")) >= 195


def test_recall_with_adjacent_words_replaced_inserted_or_deleted(spark):
    edits = [
        (60, 2, 2),
        (80, 2, 2),
        (80, 4, 4),
        (100, 2, 2),
        (100, 5, 5),
        (60, 0, 3),
        (80, 0, 5),
        (80, 5, 0),
    ] * 25
    originals = [
        generate_words(seed, length) for seed, (length, _, _) in enumerate(edits)
    ]
    copies = []
    for n, (words, (length, num_deleted, num_inserted)) in enumerate(
        zip(originals, edits)
    ):
        copy = (
            words[: length // 2 - 1]
            + generate_words(3000 + n, num_inserted)
            + words[length // 2 - 1 + num_deleted :]
        )
        assert jaccard(grams(words, 5), grams(copy, 5)) >= 0.8
        copies.append(
            generate_words(1000 + n, 30) + copy + generate_words(2000 + n, 30)
        )
    texts = dict(enumerate(originals + copies))
    passages = collect_records(
        find_repeated_passages(make_documents_df(spark, texts.values()))
    )
    assert_sound_and_complete(passages, texts)
    num_full_matches = sum(
        (row["start_word"], row["end_word"]) == (30, len(texts[row["doc_id"]]) - 30)
        for row in passages
    )
    assert num_full_matches >= 195


def test_recall_when_earlier_documents_partially_overlap_source(spark):
    sources = [generate_words(seed, 56) for seed in range(200)]
    fragments = [
        fragment for words in sources[:100] for fragment in (words[:28], words[28:])
    ]
    earlier_docs = [
        generate_words(1000 + n, 20) + fragment + generate_words(2000 + n, 20)
        for n, fragment in enumerate(fragments)
    ]
    earlier_docs += [replace_words(words, 12) for words in sources[100:]]
    texts = dict(
        enumerate(
            earlier_docs + sources + [replace_words(words, 28) for words in sources]
        )
    )
    shingle_sets = [set(grams(words, 5)) for words in texts.values()]
    expected = {
        (copy_id, source_id)
        for copy_id in range(500, 700)
        for source_id in range(copy_id)
        if jaccard(shingle_sets[copy_id], shingle_sets[source_id]) >= 0.8
    }
    passages = collect_records(
        find_repeated_passages(make_documents_df(spark, texts.values()))
    )
    assert_sound_and_complete(passages, texts)
    true_positives = len(
        expected & {(row["doc_id"], row["source_doc_id"]) for row in passages}
    )
    assert len(expected) == 200 and true_positives >= 195


def test_detects_spliced_passages_and_boilerplate_regardless_of_partitioning(
    spark, many_tasks
):
    rng = random.Random(8)
    fragments = [generate_words(seed, 26) for seed in range(8)]
    boilerplate = generate_words(99, 50)
    texts = [
        generate_words(100 + n, 20)
        + sum(rng.sample(fragments, 2), [])
        + generate_words(500 + n, 20)
        + boilerplate
        for n in range(150)
    ]
    single_partition_rows, multi_partition_rows = (
        collect_records(
            find_repeated_passages(make_documents_df(spark, texts, num_partitions))
        )
        for num_partitions in (1, 7)
    )
    assert_sound_and_complete(single_partition_rows, dict(enumerate(texts)))
    assert_same_rows(single_partition_rows, multi_partition_rows)


def test_repeated_word_runs_do_not_generate_all_candidate_pairs(spark, monkeypatch):
    repetitive_texts = [
        generate_words(100 + n, 10)
        + ["la"] * (44 + n % 4)
        + generate_words(400 + n, 1)
        + ["la"] * 12
        for n in range(100)
    ]
    texts = dict(enumerate([*repetitive_texts, repetitive_texts[90]]))
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    passages = collect_records(
        find_repeated_passages(make_documents_df(spark, texts.values()))
    )
    assert_sound_and_complete(passages, texts)
    assert (100, 90) in {(row["doc_id"], row["source_doc_id"]) for row in passages}
    *_, candidates_df = (df for df in materialized_dfs if "source_id" in df.columns)
    assert candidates_df.filter("source_id IS NOT NULL").count() < 5 * len(texts)


def test_edited_copies_are_paired_only_when_they_share_an_edit(spark):
    rng = random.Random(5)
    copies = [list(range(1, 121)) for _ in range(201)]
    for n, copy in enumerate(copies[1:], start=1):
        position = rng.randrange(20, 100)
        copy[position : position + 5] = range(1000 * n, 1000 * n + 5)
    copies[150][110:115] = copies[200][110:115] = range(500, 505)
    postings = [
        {"shingle": s, "doc_id": n, "place": n + position}
        for n, shingles in enumerate(copies)
        for position, s in enumerate(shingles)
    ]
    posting_lists = [
        rows for rows in group_rows_by(postings, "shingle").values() if len(rows) > 1
    ]
    postings_with_stats = [
        row | {"holders": len(rows), "first_doc": rows[0]["doc_id"]}
        for rows in posting_lists
        for row in rows
    ]
    postings_df = frame(
        spark,
        postings_with_stats,
        "shingle long, doc_id long, place long, holders long, first_doc long",
    )
    probes_df = postings_df.filter("shingle IN (3, 9)").selectExpr("*", "0L AS stretch")
    candidates = index_rows_by(
        collect_records(find_candidate_sources(probes_df, postings_df, Repeats())),
        "doc_id",
        "source_id",
    )
    assert set(candidates) == {(n, 0) for n in range(1, 201)} | {(200, 150)}
    assert list(candidates[200, 150].values())[2:] == [157, 209, 107, 159]


def test_edits_are_materialized_only_for_probe_documents(spark, monkeypatch):
    """Each pair among 40 copies shares a unique edit, but only the last copy still needs a source match."""
    copies = [list(range(1, 121)) for _ in range(41)]
    for left_id, right_id in combinations(range(1, 41), 2):
        copies[left_id][20 + right_id] = copies[right_id][20 + left_id] = -(
            100 * left_id + right_id
        )
    postings = [
        {"shingle": s, "doc_id": n, "place": position}
        for n, shingles in enumerate(copies)
        for position, s in enumerate(shingles)
    ]
    posting_lists = group_rows_by(postings, "shingle").values()
    postings_with_stats = [
        row | {"holders": len(rows), "first_doc": rows[0]["doc_id"]}
        for rows in posting_lists
        for row in rows
    ]
    postings_df = frame(
        spark,
        postings_with_stats,
        "shingle long, doc_id long, place long, holders long, first_doc long",
    )
    probes_df = postings_df.filter("shingle = 3 AND doc_id = 40").selectExpr(
        "*", "0L AS stretch"
    )
    materialized_dfs = track_materialized_dataframes(spark, monkeypatch)
    assert column(
        find_candidate_sources(probes_df, postings_df, Repeats()),
        "source_id",
        "source_id",
    ) == list(range(40))
    rows = [
        row
        for df in materialized_dfs
        if "source_id" in df.columns
        for row in collect_records(df)
    ]
    values = np.hstack([value or 0 for row in rows for value in row.values()])
    assert sorted(values[values < 0]) == sorted(
        shingle for shingle in copies[40] if shingle < 0
    )


@relaxed_settings
@given(
    st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1) | st.integers(-1, 1)] * 3))
)
def test_argsort_rows_matches_python_sort(rows):
    order = argsort_rows(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


@relaxed_settings
@given(st.lists(st.text("aé\0\x08\t\n\x0b\x0c\r\x0e\x1c\xa0 ") | st.text(min_size=17)))
def test_split_and_hash_words_matches_separate_steps(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    (words, expected_bounds), (hashes, actual_bounds) = split_words(
        array
    ), split_and_hash_words(array)
    assert (
        hashes.tolist() == hash_words(words).tolist()
        and actual_bounds.tolist() == expected_bounds.tolist()
    )


@relaxed_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 119), st.integers(0, 3), st.integers(0, 3)), max_size=6
    )
)
def test_candidates_cover_all_verified_shingles(edits):
    original = generate_words(0, 120)
    copy = list(original)
    for n, (position, num_deleted, num_inserted) in enumerate(edits):
        copy[position : position + num_deleted] = [
            f"new{n}.{offset}" for offset in range(num_inserted)
        ]
    candidate_mask, verified_mask = get_candidate_and_verified_masks(copy, original)
    assert candidate_mask[verified_mask].all()


def test_too_many_edits_yield_no_candidates():
    original = generate_words(0, 70)
    candidate_mask, verified_mask = get_candidate_and_verified_masks(
        replace_words(replace_words(original, 23), 46), original
    )
    assert not candidate_mask.any() and not verified_mask.any()


def test_later_search_passes_do_not_duplicate_passages(spark):
    first = generate_words(1, 60)
    second = generate_words(2, 30)
    texts = [
        first,
        first[-4:] + second + generate_words(3, 40),
        *[second + generate_words(3, 40)] * 2,
        first + second,
    ]
    texts += [
        generate_words(4, 56),
        generate_words(5, 60),
        generate_words(4, 56)[-4:] + generate_words(5, 60),
        generate_words(4, 56) + generate_words(5, 60)[:40],
    ]
    passages = [
        tuple(row.values())
        for row in collect_records(
            find_repeated_passages(make_documents_df(spark, texts))
        )
    ]
    assert (4, 0, 60, 0, 0, 60, 1.0) in passages and len(set(passages)) == len(passages)


def test_very_long_copy_with_edits_throughout(spark):
    rng = random.Random(4)
    phrase = generate_words(0, 6)
    original = [
        word for seed in range(1, 1000) for word in generate_words(seed, 94) + phrase
    ]
    texts = {0: original, 1: [word for word in original if rng.random() > 0.025]}
    assert_sound_and_complete(
        collect_records(
            find_repeated_passages(make_documents_df(spark, texts.values()))
        ),
        texts,
    )


def test_only_long_repeats_across_documents_are_removed(spark):
    passage = generate_words(1, 50)
    texts = [
        passage,
        ["Keep\n", *map(str.upper, passage), " this."],
        [*passage[1:], "short"],
        generate_words(2, 60) * 3,
        None,
    ]
    docs_df = make_documents_df(spark, texts).selectExpr("*", "1 AS spans")
    original_texts = column(docs_df, "text", "doc_id")
    cleaned_df = remove_passages(docs_df, find_repeated_passages(docs_df))
    assert column(cleaned_df, "text", "doc_id") == [
        original_texts[0],
        "Keep\n this.",
        *original_texts[2:],
    ]
    assert cleaned_df.columns == docs_df.columns


def test_edge_case_rows(spark, odd):
    texts = [
        generate_words(1, 200_000)[-70:],
        generate_words(2, 80),
        generate_words(3, 60),
        ["la"] * 3000,
        ["la"] * 2000,
    ]
    later_docs_df = frame(
        spark, enumerate(map(" ".join, texts), start=10), "doc_id long, text string"
    )
    passages = collect_records(
        find_repeated_passages(
            odd.unionByName(
                later_docs_df.union(later_docs_df), allowMissingColumns=True
            )
        )
    )
    expected = [(10, 0, 70, LONG_ID), (11, 0, 80, REPEATED_ID), (14, 0, 2000, 13)]
    assert sorted(tuple(row.values())[:4] for row in passages) == expected


def test_empty_table_and_blank_texts(spark, odd):
    assert collect_records(find_repeated_passages(odd.limit(0))) == []
    assert (
        collect_records(
            find_repeated_passages(make_documents_df(spark, ["", None, "few words"]))
        )
        == []
    )
