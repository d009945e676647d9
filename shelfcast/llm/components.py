"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration first contracts the components within each partition, which removes most edges before the star
operations shuffle them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.folders import materialize

EDGES_PER_TASK = 1_000_000


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_batches = [
        np.stack([batch["high"].to_numpy(), batch["low"].to_numpy()])
        for batch in batches
    ]
    if not edge_batches:
        return
    nodes, edges = np.unique(np.hstack(edge_batches).ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := parent[edges[:, parent[edges[0]] != parent[edges[1]]]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    is_child = nodes != nodes[parent]
    yield pa.record_batch({"high": nodes[is_child], "low": nodes[parent[is_child]]})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    min_neighbours = materialize(
        edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("smallest"))
    )
    return (
        edges.join(min_neighbours, "low", "left")
        .select("high", F.coalesce("smallest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.join(min_neighbours, "high").select(
        node.alias("high"), F.col("smallest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("side") == "high").alias("hangs"), F.count("*").alias("links")
    )
    return degrees.filter("hangs AND links > 1").isEmpty()


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the smallest node in its component. ``edges`` has two long columns.

    Edge direction, duplicates, self-loops and edges with a null endpoint are ignored. Each task holds about
    ``links_per_task`` edges at a time.
    """
    canonical_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    edges = materialize(canonical_edges.filter("high > low"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_task))
        edges = materialize(
            edges.repartition(num_partitions).mapInArrow(
                _contract_edges, "high long, low long"
            )
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = materialize(_small_star(materialize(_large_star(edges))))
