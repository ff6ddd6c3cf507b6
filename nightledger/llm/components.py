"""Connected components of an edge list, each labelled with its smallest node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookup import lookup
from nightledger.runtime import Stage


def find_connected_components(
    input_edges_df: DataFrame, materialise: Stage
) -> DataFrame:
    """Return the ``component`` of each non-root ``node`` in the graph with edges ``a``-``b``.

    Edges are directed from the larger node to the smaller. Each iteration contracts the edges of
    every partition into stars, leaving a node one outgoing edge per partition regardless of its
    degree, and then applies pointer jumping. Iteration stops once the graph is a star forest.
    """
    edges_df = input_edges_df.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    while True:
        edges_df = materialise(
            _contract_edges(_contract_edges(edges_df).repartition("node"))
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = (
            edges_df.groupBy("node").agg(F.min("component")).toDF("component", "onward")
        )
        grandparent = F.coalesce("onward", "component").alias("component")
        edges_df = lookup(edges_df, parents_df, "component").select("node", grandparent)


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to its component's smallest, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = node_indices[: len(src)], node_indices[len(src) :]
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(batches).columns
            )
            yield pa.record_batch(
                list(to_star_edges(*endpoints)), names=["node", "component"]
            )

    return edges_df.mapInArrow(contract_partition, "node BIGINT, component BIGINT")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "component")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("times")
    )
    return degrees_df.where("end = 0 AND times > 1").count() == 0
