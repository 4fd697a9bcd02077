"""Exact top-k inner-product search over integer vectors, pruned by norms and partial inner products.

Candidates are scanned in descending norm order, and a query stops once the product of norms falls below its k-th
best score. Vectors are first rotated onto the singular vectors of the candidates, which concentrates their energy
in the leading dimensions. The partial inner product over those, plus the product of the residual norms, bounds the
score by Cauchy-Schwarz (Li et al., "FEXIPRO", 2017). Exact integer scores are computed only for unpruned pairs.

All queries first search the block with the largest norms. Those scores determine which other blocks they search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions.expressions import aggregate, with_columns
from turnout.llm.common.arrays import ranges, get_run_bounds
from turnout.llm.common.prefix_sums import add_prefix_sums
from turnout.runtime import materialize, get_shuffle_partitions

_TILE_SIZE = 512
_EXACT_PAIRS = 16_384
_LENGTH_STEPS = 4096
# Bounds are widened by this fraction of the product of norms, well above any rounding error.
_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1
_HITS_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class BlockSizes:
    """Search tuning parameters; none of them affect the result.

    A task compares about ``queries`` queries with up to ``candidates`` candidates. Partial inner products cover the
    leading dimensions that account for the fraction ``energy`` of the candidates' squared norms.
    """

    queries: int = 8192
    candidates: int = 8192
    energy: float = 0.8


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` of floor(scale * x) for each ``embedding``.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    valid_df = embeddings.filter(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def _with_norms(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    typed_df = valid_df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    deduplicated_df = aggregate(typed_df.groupBy("vec_id"), vector="max(vector)")
    return materialize(
        with_columns(
            deduplicated_df,
            norm="sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))",
        )
    )


def _stack_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, truncated or zero-padded to ``dim``, the largest candidate dimension."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class Rotation:
    """The candidates' right singular vectors, by descending singular value. Sketches keep the first ``head``."""

    axes: np.ndarray
    head: int

    @classmethod
    def fit(cls, candidates: DataFrame, dim: int, energy: float) -> Rotation:
        """Compute the SVD of the candidates' Gram matrix, aggregated from per-partition partial sums."""

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((dim, dim))
            for batch in batches:
                matrix = _stack_vectors(batch["vector"], dim).astype(np.float64)
                gram += matrix.T @ matrix
            flat_idx = np.flatnonzero(gram)
            yield pa.record_batch({"cell": flat_idx, "value": gram.ravel()[flat_idx]})

        partials_df = candidates.select("vector").mapInArrow(
            compute_partial_gram, "cell long, value double"
        )
        flat_idx, values = (
            column.to_numpy()
            for column in partials_df.groupBy("cell").sum("value").toArrow().columns
        )
        axes, singular_values, _ = np.linalg.svd(
            np.bincount(flat_idx, values, dim * dim).reshape(dim, dim)
        )
        return cls(
            axes,
            1
            + int(
                np.searchsorted(
                    np.cumsum(singular_values), energy * singular_values.sum()
                )
            ),
        )

    def sketch(self, matrix: np.ndarray) -> np.ndarray:
        """Reduce vectors to sketches whose inner product is an upper bound on that of the original vectors."""
        rotated = matrix @ self.axes
        residual = np.linalg.norm(rotated[:, self.head :], axis=1)
        slack = math.sqrt(_TOLERANCE) * np.linalg.norm(rotated, axis=1)
        return np.column_stack([rotated[:, : self.head], residual, slack])


def _exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise integer inner products, saturating on overflow.

    An overflowed score differs from its floating-point estimate by 2**64 or more.
    """
    scores = np.einsum("ij,ij->i", left, right)
    estimates = np.einsum("ij,ij->i", left, right, dtype=np.float64)
    return np.where(
        abs(estimates - scores) > _INT64_MAX,
        np.where(estimates > 0, _INT64_MAX, -_INT64_MAX),
        scores.clip(-_INT64_MAX),
    )


def _keep_top_k(hits: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Keep the top k (query, id, score) columns per query, and raise ``thresholds`` in place to the k-th scores."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    counts = np.diff(get_run_bounds(hits[0]))
    rank = ranges(np.zeros_like(counts), counts)
    query_idx, _, score = hits[:, (rank == k - 1) & (hits[2] > -_INT64_MAX)]
    thresholds[query_idx] = score
    return hits[:, rank < k]


def _search_block(
    queries: pa.Table, candidates: pa.Table, rotation: Rotation, k: int, skip_own: bool
) -> pa.Table:
    candidates = candidates.sort_by([("norm", "descending")])
    query_ids, query_norms, thresholds = (
        queries[name].to_numpy().copy() for name in ("query_id", "query_norm", "floor")
    )
    ids = candidates["vec_id"].to_numpy()
    norms = candidates["norm"].to_numpy()
    query_matrix = _stack_vectors(queries["query"], len(rotation.axes))
    candidate_matrix = _stack_vectors(candidates["vector"], len(rotation.axes))
    query_sketches = rotation.sketch(query_matrix)
    candidate_sketches = rotation.sketch(candidate_matrix)
    top_hits = np.empty((3, 0), np.int64)
    for start in range(0, len(ids), _TILE_SIZE):
        active = np.flatnonzero(
            query_norms * norms[start] * (1 + _TOLERANCE) >= thresholds
        )
        if not active.size:
            break
        upper_bounds = (
            query_sketches[active] @ candidate_sketches[start : start + _TILE_SIZE].T
        )
        pairs = np.argwhere(upper_bounds >= thresholds[active, None])
        for batch in np.array_split(pairs, len(pairs) // _EXACT_PAIRS + 1):
            query_idx = active[batch[:, 0]]
            candidate_idx = start + batch[:, 1]
            scores = _exact_scores(
                query_matrix[query_idx], candidate_matrix[candidate_idx]
            )
            keep_mask = (scores >= thresholds[query_idx]) & ~(
                skip_own & (query_ids[query_idx] == ids[candidate_idx])
            )
            top_hits = _keep_top_k(
                np.hstack(
                    [
                        top_hits,
                        np.stack([query_idx, ids[candidate_idx], scores])[:, keep_mask],
                    ]
                ),
                thresholds,
                k,
            )
    return pa.table(
        {
            "query_id": query_ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank, "vec_id", "score").filter(f"rank <= {k}")


def _route_to_remaining_blocks(
    queries: DataFrame, candidates: DataFrame, num_blocks: int
) -> DataFrame:
    """Route each query to the blocks after the first whose largest norm allows a score of at least its ``floor``."""
    stride = math.ceil(num_blocks / _LENGTH_STEPS)
    max_norms_df = (
        candidates.filter(f"block > 0 AND (block - 1) % {stride} = 0")
        .groupBy("block")
        .max("norm")
    )
    norm_bounds = np.sort(max_norms_df.toArrow().column(1).to_numpy()) * (
        1 + _TOLERANCE
    )

    @F.arrow_udf("long")
    def find_last_block(required_norms: pa.Array) -> pa.Array:
        return pa.array(
            np.minimum(
                (len(norm_bounds) - np.searchsorted(norm_bounds, required_norms))
                * stride,
                num_blocks - 1,
            )
        )

    bounded_df = queries.withColumn(
        "last", find_last_block(F.expr("IF(floor > 0, floor / query_norm, 0D)"))
    )
    return with_columns(
        bounded_df, block="explode(IF(last > 0, sequence(1, last), array()))"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own: bool = True,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the top k candidates of each query.

    Both inputs have ``vec_id`` and an integer ``vector``. ``skip_own`` excludes the candidate with the query's id.
    Ties go to the smaller id, and a query with fewer than k candidates returns them all. Rows with a null id, vector
    or component are dropped. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded, and scores beyond 64 bits are clipped. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates = _with_norms(candidates)
    queries = _with_norms(queries).toDF("query_id", "query", "query_norm")
    num_candidates, dim = candidates.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    search = partial(
        _search_block,
        rotation=Rotation.fit(candidates, dim, sizes.energy),
        k=k,
        skip_own=skip_own,
    )
    ordered_df = add_prefix_sums(
        with_columns(candidates, shortness="-norm"), ["shortness", "vec_id"], "1"
    )
    block_rows = min(
        sizes.candidates,
        max(
            _TILE_SIZE,
            num_candidates // get_shuffle_partitions(candidates.sparkSession) + 1,
        ),
    )
    blocks_df = materialize(
        ordered_df.selectExpr(
            "vec_id", "vector", "norm", f"rows_before DIV {block_rows} AS block"
        )
    )
    num_query_buckets = max(1, math.ceil(queries.count() / sizes.queries))
    queries = with_columns(
        queries, team=f"pmod(xxhash64(query_id), {num_query_buckets})"
    )

    def search_assigned_blocks(routed_queries: DataFrame) -> DataFrame:
        routed_queries = materialize(routed_queries)
        buckets_by_block = aggregate(
            routed_queries.groupBy("block"), teams="collect_set(team)"
        )
        replicated_candidates = blocks_df.join(buckets_by_block, "block").selectExpr(
            "vec_id",
            "vector",
            "norm",
            "block AS own_block",
            "explode(teams) AS visitor",
        )
        cogrouped = routed_queries.groupBy("team", "block").cogroup(
            replicated_candidates.groupBy("visitor", "own_block")
        )
        return cogrouped.applyInArrow(
            lambda query_table, candidate_table: search(query_table, candidate_table),
            _HITS_SCHEMA,
        )

    initial_hits = _rank_hits(
        search_assigned_blocks(
            with_columns(queries, floor="double('-Infinity')", block="0L")
        ),
        k,
    )
    if num_candidates <= block_rows:
        return initial_hits
    initial_hits = materialize(initial_hits)
    kth_scores = initial_hits.filter(f"rank = {k} AND score > {-_INT64_MAX}").select(
        "query_id", "score"
    )
    queries_with_thresholds = with_columns(
        queries.join(kth_scores, "query_id", "left"),
        floor="coalesce(score, double('-Infinity'))",
    )
    remaining_hits = search_assigned_blocks(
        _route_to_remaining_blocks(
            queries_with_thresholds, blocks_df, math.ceil(num_candidates / block_rows)
        )
    )
    return _rank_hits(initial_hits.drop("rank").unionByName(remaining_hits), k)
