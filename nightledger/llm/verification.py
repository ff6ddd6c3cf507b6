"""Exact Jaccard verification of sets that share a signature, without a row per candidate pair.

Likely similar sets are assigned to the same cell, which is split into blocks of bounded size. A
tile is a pair of blocks, or one block paired with itself. A set is replicated to a tile only if it
shares a signature with the other block's cell, and each candidate pair is compared in exactly one
tile.

The input has one row per set:

- ``id`` and ``size``;
- ``members``, the set's elements, excluding those that occur in no other set;
- ``signatures``, at least one;
- ``home`` and ``typicality``, estimates of the set's cluster and its centrality in that cluster.
  They affect only partitioning, never which pairs are found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import lengths_to_run_ids, unpack_list_array
from nightledger.llm.components import find_connected_components, to_star_edges
from nightledger.operators.lookup import lookup
from nightledger.runtime import Stage

BLOCK_SETS = 512

_VALUES_PER_SET = 512
_WORDS_PER_STEP = 2**20


def find_similar_pairs(
    sets: DataFrame, threshold_pct: int, store: Stage, block_sets: int
) -> DataFrame:
    """Return candidate pairs ``a`` < ``b`` with Jaccard similarity >= ``threshold_pct`` percent."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.table(_verify_tile_pairs(tile, threshold_pct))

    sets_with_cell = sets.withColumns({"cell": F.col("home"), "settled": F.lit(False)})
    schema = "a BIGINT, b BIGINT, n_shared BIGINT, n_united BIGINT"
    return (
        _tiles(sets_with_cell, store, block_sets)
        .groupBy("tile")
        .applyInArrow(verify_tile, schema)
    )


def find_similar_groups(
    sets: DataFrame, threshold_pct: int, store: Stage, block_sets: int
) -> DataFrame:
    """Return the result of ``find_connected_components`` over the ``find_similar_pairs`` edges.

    When a ``home`` cluster exceeds one block, its most central set acts as a hub that connects all
    sets similar to it. These form a ``settled`` cell whose internal pairs need no verification, so
    the cost of a large group of near-duplicates is linear in its size.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = _verify_tile_pairs(tile, threshold_pct)
        return pa.table(list(to_star_edges(pairs["a"], pairs["b"])), names=["a", "b"])

    hub_edges = store(_find_hub_pairs(sets, threshold_pct, store, block_sets))
    has_hub = F.col("hub").isNotNull()
    sets_with_cell = sets.join(hub_edges, "id", "left").withColumns(
        {"cell": F.xxhash64("home", has_hub), "settled": has_hub}
    )
    tiles = _tiles(sets_with_cell, store, block_sets).groupBy("tile")
    edges = tiles.applyInArrow(build_tile_edges, "a BIGINT, b BIGINT").union(hub_edges)
    return find_connected_components(store(edges), store)


def _block_fill_fraction(block_sets: int) -> Column:
    """Return the fraction of a block a set occupies, by row count or size, whichever is larger."""
    relative_size = (F.size("members") + F.size("signatures")) / _VALUES_PER_SET
    return F.least(F.greatest(relative_size, F.lit(1.0)) / block_sets, F.lit(1.0))


def _find_hub_pairs(
    sets: DataFrame, threshold_pct: int, store: Stage, block_sets: int
) -> DataFrame:
    oversized_clusters = (
        sets.groupBy("home")
        .agg(
            F.sum(_block_fill_fraction(block_sets)).alias("load"),
            F.max_by("id", "typicality").alias("id"),
        )
        .where("load > 1")
    )
    hub = F.struct("id", "size", "members", "signatures").alias("hub")
    hubs = store(sets.join(oversized_clusters, "id", "left_semi").select("home", hub))
    overlap = F.size(F.array_intersect("members", "hub.members")).cast("long")
    is_similar = (100 + threshold_pct) * overlap >= threshold_pct * (
        F.col("size") + F.col("hub.size")
    )
    return (
        lookup(sets, hubs, "home", "inner")
        .where(
            is_similar & (F.size(F.array_intersect("signatures", "hub.signatures")) > 0)
        )
        .select("id", F.col("hub.id").alias("hub"))
    )


def _tiles(sets: DataFrame, store: Stage, block_sets: int) -> DataFrame:
    """Replicate each set to every ``tile`` it is compared in, with a ``side`` of -1, 0 or 1."""
    cell_stats = sets.groupBy("cell").agg(
        F.ceil(F.sum(_block_fill_fraction(block_sets))).cast("int").alias("blocks"),
        ((F.count("*") > 1) & ~F.bool_or("settled")).alias("open"),
    )
    assigned_sets = lookup(sets, store(cell_stats), "cell", "inner")
    assigned_sets = store(
        assigned_sets.withColumn("block", F.pmod(F.hash("id"), "blocks"))
    )

    postings = assigned_sets.select(
        "id", "cell", "blocks", F.explode("signatures").alias("signature")
    )
    signature_cells = postings.select("signature", "cell", "blocks").distinct()
    cross_cell_targets = (
        postings.join(
            signature_cells.toDF("signature", "host", "host_blocks"), "signature"
        )
        .where("host <> cell")
        .select("id", "host", "host_blocks")
        .distinct()
    )
    targets = cross_cell_targets.union(
        assigned_sets.where("open").select("id", "cell", "blocks")
    )

    target_block = F.explode(F.sequence(F.lit(0), F.col("host_blocks") - 1))
    source_key = F.struct("cell", "block")
    target_key = F.struct(
        F.col("host").alias("cell"), F.col("host_block").alias("block")
    )
    return (
        assigned_sets.join(targets, "id")
        .withColumn("host_block", target_block)
        .select(
            F.xxhash64(
                F.least(source_key, target_key), F.greatest(source_key, target_key)
            ).alias("tile"),
            F.when(source_key < target_key, -1)
            .when(source_key > target_key, 1)
            .otherwise(0)
            .alias("side"),
            *("id", "size", "members", "signatures"),
        )
    )


def _verify_tile_pairs(tile: pa.Table, threshold_pct: int) -> dict[str, np.ndarray]:
    tile = tile.sort_by("id")
    ids, sizes, sides = (tile[name].to_numpy() for name in ("id", "size", "side"))
    a, b = _generate_candidate_pairs(tile["signatures"])
    smaller = np.minimum(sizes[a], sizes[b])
    larger = np.maximum(sizes[a], sizes[b])
    is_eligible = (sides[a] + sides[b] == 0) & (100 * smaller >= threshold_pct * larger)
    a, b = a[is_eligible], b[is_eligible]
    overlaps = _intersection_sizes(tile["members"], a, b)
    union_sizes = sizes[a] + sizes[b] - overlaps
    columns = {"a": ids[a], "b": ids[b], "n_shared": overlaps, "n_united": union_sizes}
    return {
        name: values[100 * overlaps >= threshold_pct * union_sizes]
        for name, values in columns.items()
    }


def _generate_candidate_pairs(signatures: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return the row pairs ``a`` < ``b`` that share a signature, using an inverted index."""
    offsets, rows, codes = _factorize_lists(signatures)
    inverted_lists = _build_bitsets(codes, rows)
    candidates = np.bitwise_or.reduceat(inverted_lists[codes], offsets[:-1])
    return np.nonzero(
        np.triu(np.unpackbits(candidates.view(np.uint8), axis=1, bitorder="little"), 1)
    )


def _intersection_sizes(
    members: pa.ChunkedArray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    _, rows, codes = _factorize_lists(members)
    bitsets = _build_bitsets(rows, codes)
    sizes = np.zeros(len(a), np.int64)
    chunk_size = 1 + _WORDS_PER_STEP // bitsets.shape[1]
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        sizes[chunk] = np.bitwise_count(bitsets[a[chunk]] & bitsets[b[chunk]]).sum(
            axis=1
        )
    return sizes


def _factorize_lists(
    lists: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the list offsets, and each element's row index and dictionary code."""
    offsets, values = unpack_list_array(lists)
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return offsets, lengths_to_run_ids(np.diff(offsets)), codes.astype(np.int64)


def _build_bitsets(sets: np.ndarray, elements: np.ndarray) -> np.ndarray:
    num_words = elements.max() // 64 + 1
    bitsets = np.zeros((sets.max() + 1) * num_words, "<u8")
    masks = np.uint64(1) << (elements % 64).astype(np.uint64)
    np.bitwise_or.at(bitsets, sets * num_words + elements // 64, masks)
    return bitsets.reshape(-1, num_words)
