"""Connected components of a graph given as a table of edges.

Each iteration first runs union-find within partitions, which resolves most components at once.
The rest are contracted with the large-star and small-star steps of Kiveris et al. (2014), which
converge quickly even on long chains and never collect a node's adjacency list. Iteration stops
on convergence or when the remaining edges fit in a single final merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storeatlas.functions.sql import exprs
from storeatlas.operators.skew import lookup
from storeatlas.session import materialize_as_parquet

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each `node` of a two-column edge table with the smallest node in its `component`."""
    links = edges.toDF("node", "parent")
    links = links.to(links.schema.toNullable())
    while True:
        links = materialize_as_parquet(
            _merge_within_partitions(links.hint("rebalance", "node"), edges_per_merge)
        )
        if links.count() <= edges_per_merge:
            merged = _merge_within_partitions(links.coalesce(1), edges_per_merge)
            return materialize_as_parquet(merged.toDF("node", "component"))
        labels = (
            links.selectExpr("explode(array(node, parent)) AS node", "parent")
            .groupBy("node")
            .agg(*exprs("min(parent) AS component", "max(parent) AS rival"))
        )
        if labels.filter("component != rival").isEmpty():
            return labels.drop("rival")
        links = _small_star(_large_star(links))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*exprs("least(node, min(parent)) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("parent", "node"))
    return lookup(
        edges.selectExpr("parent AS node", "node AS greater"),
        _min_neighbours(symmetric_edges),
        ["node"],
    ).selectExpr("greater AS node", "smallest AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(edges, _min_neighbours(edges), ["node"])
        .selectExpr("explode(array(node, parent)) AS node", "smallest AS parent")
        .distinct()
    )


def _merge_within_partitions(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_merge):
                buffer.append(batch.slice(start, edges_per_merge))
                num_edges += buffer[-1].num_rows
                if num_edges >= edges_per_merge:
                    yield _to_star_edges(pa.Table.from_batches(buffer))
                    buffer, num_edges = [], 0
        if buffer:
            yield _to_star_edges(pa.Table.from_batches(buffer))

    return edges.mapInArrow(merge_partition, edges.schema)


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Return one edge from each node to the smallest node of its component within `edges`."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = union_find(np.arange(len(nodes)), left, right)
    return pa.record_batch([nodes, nodes.take(root)], names=["node", "parent"])


def union_find(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges and return each node's smallest connected node. May mutate the initial `root`."""
    while (root[left] != root[right]).any():
        low, high = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root
