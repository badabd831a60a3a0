"""Local and distributed connected components for graphs with 64-bit node IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tickloom.sources.folders import PersistFn


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]


def connected_components(edges: DataFrame, persist: PersistFn) -> DataFrame:
    """Return each `node` in the edges (`left`, `right`) with its component's representative node as `label`.

    Each iteration contracts every node into its lowest-hash neighbor and rewires the edges. Rehashing on each
    iteration removes a constant expected fraction of the nodes, regardless of graph topology (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). A high-degree node's edges are never collected in one task.
    """
    mappings, edges = [], persist(edges)
    while not edges.isEmpty():
        node_edges = edges.select(
            explode(array("left", "right")).alias("node"), "left", "right"
        )
        hashes = {
            side: xxhash64(lit(len(mappings)), side) for side in ("left", "right")
        }
        parent = when(hashes["left"] < hashes["right"], col("left")).otherwise(
            col("right")
        )
        mapping = persist(
            node_edges.groupBy("node").agg(
                min_by(parent, least(*hashes.values())).alias("label")
            )
        )
        mappings.append(mapping)
        for side in ("left", "right"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", side), side)
                .drop(side)
                .withColumnRenamed("label", side)
            )
        ordered = edges.select(
            least("left", "right").alias("left"),
            greatest("left", "right").alias("right"),
        )
        edges = persist(ordered.filter(col("left") != col("right")).distinct())

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return persist(labels)
