"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import LONG_ID, REPEATED_ID, make_documents_df, plain_words
from tests.support import column, frame, index_rows_by, collect_records
from turnout.llm import queries, simhash


def plain_fingerprint(text):
    words = plain_words(text)
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    component_by_doc = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_by_doc else [root]
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in component_by_doc
                and (fingerprints[doc_id] ^ current).bit_count() <= radius
            ]
            component_by_doc |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return component_by_doc


@pytest.mark.parametrize("radius", [0, 2, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    uncovered = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    for mask in simhash.covering_masks(radius):
        uncovered = uncovered[uncovered & np.uint64(mask) != 0]
    assert uncovered.size == 0


def test_refined_masks_leave_at_most_16_bits_unset():
    refined_masks = [
        refined
        for mask in simhash.covering_masks(4)
        for refined in simhash.covering_masks(4, mask)
    ]
    assert max(64 - mask.bit_count() for mask in refined_masks) <= 16


def test_sample_documents_match_reference(spark, medium_dir, sample):
    fingerprints = {
        doc_id: plain_fingerprint(row["text"]) for doc_id, row in sample.items()
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in reference_components(fingerprints).items()
    )
    assert (
        sorted(
            tuple(row.values())
            for row in collect_records(queries.near_duplicates(spark, medium_dir))
        )
        == expected
    )


def test_fingerprints_match_reference_for_short_and_unusual_texts(spark):
    texts = [
        "one",
        "One\tTWO\r\n three ",
        "a b c d",
        "a b c d e",
        "É\xa0é x",
        "a a a a a a b",
        "",
        None,
    ]
    fingerprints = column(
        simhash.add_fingerprints(make_documents_df(spark, texts), 4),
        "fingerprint",
        "doc_id",
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("bucket_size", [3, 4096])
def test_skewed_buckets_preserve_connected_components(spark, many_tasks, bucket_size):
    rng = random.Random(3)
    centroids = [rng.getrandbits(64) for _ in range(3)]
    perturbed = [
        rng.choice(centroids) ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 6))
        for _ in range(400)
    ]
    fingerprints = dict(enumerate(perturbed + perturbed[-1:] * 200))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = frame(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    rows = collect_records(
        simhash.group_fingerprints(
            fingerprints_df, simhash.SimHash(bucket_size=bucket_size)
        )
    )
    expected = reference_components(fingerprints)
    assert {row["doc_id"]: row["component_id"] for row in rows} == expected
    assert 3 < len(set(expected.values())) < 300


def test_edge_case_rows(odd):
    rows = collect_records(simhash.near_duplicate_groups(odd))
    assert len(rows) == 9
    assert [
        tuple(index_rows_by(rows, "doc_id")[doc_id].values())[1:]
        for doc_id in (1, 2, 3)
    ] == [(0, 1)] * 3
    deduplicated_df = simhash.drop_near_duplicates(odd)
    doc_ids = [
        row["doc_id"] for row in collect_records(deduplicated_df.select("doc_id"))
    ]
    assert deduplicated_df.columns == odd.columns
    assert sorted(doc_ids, key=str) == [-(2**63), 1, 4, LONG_ID, REPEATED_ID, 7, None]


def test_empty_table(odd):
    assert collect_records(simhash.near_duplicate_groups(odd.limit(0))) == []
