"""Connected components of a graph given as an edge table.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Paths shorten geometrically and the number of edges never grows.
Each step is a partially aggregated minimum and a lookup join, so a node may have any degree.
Between steps, each task also contracts the edges in its own partition, so small components
converge early.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderhouse.operators.joins import lookup_join
from tenderhouse.runtime.scratch import materialize
from tenderhouse.runtime.session import expose_package_to_workers


def build_edges_by_key(node_keys: DataFrame) -> DataFrame:
    """Build edges that connect all ``node`` values sharing a non-null ``key``.

    Each node is linked to the smallest node with the same key, so a key with n nodes produces
    n - 1 edges rather than all pairs.
    """
    node_keys = node_keys.select("node", "key").dropna()
    min_nodes = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("other"), F.max("node").alias("greatest"))
        .filter(F.col("other") < F.col("greatest"))
        .drop("greatest")
    )
    return lookup_join(node_keys, min_nodes, ["key"], "inner").select("node", "other")


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Map each ``node`` of the ``(node, other)`` edges to its ``component``.

    A component is identified by its smallest node. These root nodes and isolated nodes are omitted
    from the output. Each task holds about ``chunk_edges`` edges in memory at a time.
    """
    edges = edges.filter(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = _contract_local_components(edges, chunk_edges)
    while not _is_star_forest(edges):
        edges = _contract_local_components(
            _small_star(materialize(_large_star(edges))), chunk_edges
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a task-local union-find and return each node's smallest connected index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_star_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.Table.from_batches(edges).columns
    nodes = pc.unique(
        pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
    ).sort()
    high, low = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)
    roots = merge_roots(np.arange(len(nodes)), high, low)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )


def _contract_local_components(edges: DataFrame, chunk_edges: int) -> DataFrame:
    """Replace each chunk of a shuffle partition's edges with equivalent star graphs."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                if sum(map(len, chunk)) >= chunk_edges:
                    yield _build_star_edges(chunk)
                    chunk = []
        if chunk:
            yield _build_star_edges(chunk)

    expose_package_to_workers(edges.sparkSession)
    # The shuffle partitions on both endpoints, so a high-degree node does not cause skew.
    return materialize(edges.distinct().mapInArrow(contract_partition, edges.schema))


def _min_lower_neighbour(edges: DataFrame, key_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", key_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_lower_neighbour(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_lower_neighbour(edges, "high"), ["high"], "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
