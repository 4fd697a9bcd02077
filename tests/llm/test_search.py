"""Test top-k inner product search against a brute-force reference implementation."""

import math
import random

import pytest

from tests.support import frame, collect_records
from turnout.llm import queries
from turnout.llm.search import BlockSizes, quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(query_vectors, candidate_vectors, k):
    hits = []
    for query_id, query in query_vectors.items():
        neg_scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_vectors.items()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return sorted(hits)


def collect_hits(result_df):
    return sorted(tuple(row.values()) for row in collect_records(result_df))


def test_sample_embeddings_match_reference(spark, medium_dir):
    rows = collect_records(queries.read_table(spark, medium_dir, "embeddings"))
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0
    }
    assert collect_hits(
        queries.nearest_embeddings(spark, medium_dir)
    ) == brute_force_search(query_vectors, vectors, 5)


@pytest.mark.parametrize(
    "sizes", [BlockSizes(), BlockSizes(queries=25, candidates=150, energy=0.4)]
)
def test_handles_varied_lengths_ties_and_heavily_duplicated_vector(
    spark, many_tasks, sizes
):
    rng = random.Random(4)

    def generate_vector():
        scale = rng.choice([0, 1, 2, 30, 10**7])
        return [
            rng.randint(-scale, scale) * weight
            for weight in (9, 5, 1, 1, 1, 1)[: rng.choice([3, 6, 6])]
        ]

    candidate_vectors = {
        vec_id: [9 * 10**7, 0, 0, 1, 0, 0] if vec_id % 3 == 0 else generate_vector()
        for vec_id in range(-100, 1400)
    }
    query_vectors = {
        vec_id: vector
        for vec_id, vector in candidate_vectors.items()
        if vec_id % 20 == 0
    }
    result_df = top_inner_products(
        *(
            frame(spark, vectors.items(), VECTORS_SCHEMA)
            for vectors in (query_vectors, candidate_vectors)
        ),
        7,
        sizes=sizes
    )
    assert collect_hits(result_df) == brute_force_search(
        query_vectors, candidate_vectors, 7
    )


def test_edge_case_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    rows = [
        (0, [0.5, -0.001]),
        (1, [-1.0, 2.0, 3.0]),
        (1, [-1.0, 2.0, 3.0]),
        (2, []),
        *invalid_rows,
    ]
    embeddings_df = frame(
        spark, rows, "vec_id long, embedding array<float>"
    ).selectExpr("*", "'x' AS vector", "1 AS x")
    vectors_df = quantize(embeddings_df, 256).selectExpr("*", "1 AS norm", "1 AS block")
    valid_vectors = {0: [128, -1], 1: [-256, 512, 768], 2: []}
    result_df = top_inner_products(
        vectors_df, vectors_df, 5, sizes=BlockSizes(candidates=1)
    )
    assert collect_hits(result_df) == brute_force_search(
        valid_vectors, valid_vectors, 5
    )


def test_scores_beyond_64_bits_are_clipped(spark):
    vectors_df = frame(spark, [(0, [2**40]), (1, [-(2**40)]), (2, [3])], VECTORS_SCHEMA)
    hits = collect_hits(
        top_inner_products(
            vectors_df.filter("vec_id = 0"), vectors_df, 3, skip_own=False
        )
    )
    assert hits == [(0, 1, 0, 2**63 - 1), (0, 2, 2, 3 * 2**40), (0, 3, 1, 1 - 2**63)]


def test_empty_tables(spark):
    vectors_df = frame(spark, [(0, [1]), (1, [2])], VECTORS_SCHEMA)
    assert collect_records(
        top_inner_products(vectors_df.limit(0), vectors_df, 5)
    ) == collect_records(top_inner_products(vectors_df, vectors_df.limit(0), 5))
    assert (
        collect_records(top_inner_products(vectors_df.limit(0), vectors_df.limit(0), 5))
        == []
    )
