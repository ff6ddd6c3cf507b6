"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node maps to the node with the smallest hash among itself and its neighbours. The graph shrinks by
a constant factor per iteration, so even a long chain needs a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookup import lookup
from nightledger.runtime import stage


def connected_components(
    edges: DataFrame, block_key: Callable[[Column], Column]
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to its ``component``'s representative node.

    ``block_key`` assigns nodes to blocks with a bounded number of edges. Components within each
    block are found in one union-find step, leaving only cross-block edges for the iterations.
    """
    edges = stage(edges)
    mappings = [stage(_find_block_components(edges, block_key))]
    edges = edges.where(block_key(F.col("a")) != block_key(F.col("b")))
    while not (edges := stage(_contract_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(stage(_assign_leaders(edges, seed=len(mappings))))

    labels_df = mappings.pop()
    while mappings:
        previous_df = mappings.pop()
        later_only_df = labels_df.join(previous_df, "node", "left_anti")
        labels_df = stage(
            _relabel_nodes(previous_df, "component", labels_df).unionByName(
                later_only_df
            )
        )
    return labels_df


def _find_block_components(
    edges: DataFrame, block_key: Callable[[Column], Column]
) -> DataFrame:
    def union_find(block_pdf: pd.DataFrame) -> pd.DataFrame:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(block_pdf["a"].tolist(), block_pdf["b"].tolist()):
            parent[find_root(a)] = find_root(b)
        return pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )

    intra_block_df = edges.withColumn("block", block_key(F.col("a")))
    intra_block_df = intra_block_df.where(F.col("block") == block_key(F.col("b")))
    return intra_block_df.groupBy("block").applyInPandas(
        union_find, "node BIGINT, component BIGINT"
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), column), F.col(column).alias("id"))
        for column in "ab"
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined_df = lookup(df, labels_df, column)
    return joined_df.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    relabelled_df = _relabel_nodes(
        _relabel_nodes(edges, "a", mapping_df), "b", mapping_df
    ).where("a <> b")
    return relabelled_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
