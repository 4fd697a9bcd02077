"""Connected components, computed by alternating union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnout.functions.expressions import aggregate
from turnout.llm.common.joins import salted_join
from turnout.runtime import materialize

EDGES_SCHEMA = "node long, parent long"
_MAX_PENDING_EDGES = 1_000_000


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def contract_edges(edge_chunks: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Contract edge arrays of shape (2, n) to one edge from each node to the smallest node in its component.

    Memory usage scales with the number of nodes, regardless of the number of edges.
    """
    buffer = [np.empty((2, 0), np.int64)]
    pending_count = 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        pending_count += chunk.shape[1]
        if pending_count > max(_MAX_PENDING_EDGES, buffer[0].shape[1]):
            buffer = [_to_star_edges(np.concatenate(buffer, axis=1))]
            pending_count = 0
    return pa.record_batch(
        list(_to_star_edges(np.concatenate(buffer, axis=1))), names=["node", "parent"]
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_edges(
        np.array([batch["node"], batch["parent"]]) for batch in batches
    )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = forest.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    counts = aggregate(
        endpoints.groupBy("node"), parents="sum(is_child)", links="count(*)"
    )
    return counts.filter("parents > 0 AND links > 1").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` to the smallest node in its component as ``parent``; that root has no row.

    The number of iterations is logarithmic in component size, and no component has to fit in a single task.
    """
    while True:
        forest = materialize(
            edges.repartition("node").mapInArrow(_contract_partition, EDGES_SCHEMA)
        )
        if _has_converged(forest):
            return forest
        grandparents = (
            forest.groupBy("node").min("parent").toDF("parent", "grandparent")
        )
        joined = salted_join(
            forest, grandparents, "parent", spread_by="node", how="left"
        )
        edges = joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")
