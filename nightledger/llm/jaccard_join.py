"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
shingles sorted by ascending frequency, two similar sets must share one shingle in a short prefix,
and two shingles in a prefix that is one longer. Large sets scan the inverted lists of their
prefixes. Small sets often consist of common shingles with long inverted lists, so they enumerate
the 2-subsets of their prefixes instead. A cost model picks the boundary between small and large.

A document's set contains its distinct ``width``-word shingles, ASCII-lowercased, as 64-bit hashes.
A shorter text is a single shingle. Null texts and texts without words never match, and the
``percent`` threshold is inclusive. Rows with a null ``doc_id`` are excluded. Rows with the same id
are treated as one document, which matches nothing if their sets differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.shingle_index import ShingleIndex
from nightledger.llm.verification import (
    BLOCK_SETS,
    find_similar_pairs,
    find_similar_groups,
)
from nightledger.operators.lookup import hashable_columns, lookup
from nightledger.runtime import Stage, scratch_tables, stage

# Shuffling one signature costs about as much as scanning this many inverted list entries.
_SIGNATURE_COST = 100
_MAX_SMALL_SET_SIZE = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Find near-duplicate documents with an exact Jaccard similarity self-join.

    ``boundary`` (chosen by cost if None) and ``block_sets`` affect performance only, not results.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input returns no rows.
    """

    percent: int = 80
    width: int = 5
    boundary: int | None = None
    block_sets: int = BLOCK_SETS

    def __post_init__(self) -> None:
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be above 50, so that similar sets share two shingles"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Assign each ``doc_id`` to a connected component of similar documents.

        ``component_id`` is the smallest id in the component, including transitive matches.
        ``representative_id`` is the smallest id with an identical shingle set, ``n_shingles`` is
        the size of that set, and ``n_rows`` is the number of input rows with the ``doc_id``.
        """
        with scratch_tables(docs.sparkSession) as store:
            members, sets = self._prepared(docs, store)
            groups = find_similar_groups(sets, self.percent, store, self.block_sets)
            joined = lookup(
                members, groups.toDF("representative_id", "first"), "representative_id"
            )
            component = F.coalesce("first", "representative_id").alias("component_id")
            return stage(
                joined.select("doc_id", "n_shingles", component, *members.columns[2:])
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return similar representative pairs (``a`` < ``b``) and each document's representative."""
        with scratch_tables(docs.sparkSession) as store:
            members, sets = self._prepared(docs, store)
            return stage(
                find_similar_pairs(sets, self.percent, store, self.block_sets)
            ), stage(members)

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the lowest-id document of each group and all null-id rows, preserving all columns.

        Rows with the same id and text are deduplicated deterministically, based on their values.
        """
        groups = self.groups(docs)
        duplicate_ids = stage(groups.where("doc_id <> component_id").select("doc_id"))
        with_id = docs.where("doc_id IS NOT NULL")
        without_id = docs.where("doc_id IS NULL")
        if not groups.where("n_rows > 1").isEmpty():
            with_id = _deduplicate_documents(with_id)
        packed = with_id.select("doc_id", F.struct("*").alias("row"))
        deduplicated = packed.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
        return deduplicated if without_id.isEmpty() else deduplicated.union(without_id)

    def _prepared(self, docs: DataFrame, store: Stage) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-representative mapping and the candidate sets with signatures."""
        index = ShingleIndex.of(docs, self.width, store)
        min_ids = index.documents.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        members = store(
            lookup(index.documents, min_ids, "fingerprint").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("first", "doc_id").alias("representative_id"),
                F.col("rows").alias("n_rows"),
                (F.col("first") == F.col("doc_id")).alias("represents"),
            )
        )
        # A single-shingle set can only match an identical set.
        representatives = members.where("represents AND n_shingles > 1")
        representatives = representatives.withColumnRenamed("n_shingles", "size")
        sets = store(index.mostly_shared(representatives, self.percent))
        boundary = self.boundary
        if boundary is None:
            boundary = choose_size_boundary(self._costs_by_size(sets), self.percent)
        candidates = sets.withColumn("signatures", self._signatures(boundary)).drop(
            "list_lengths"
        )
        return members.drop("represents"), candidates

    def _prefix(self, column: str, overlap: int) -> Column:
        """Slice ``column`` to the prefix in which any similar set shares ``overlap`` shingles."""
        min_overlap = F.expr(f"(size * {self.percent} + 99) DIV 100")
        return F.slice(column, 1, (F.size(column) - min_overlap + overlap).cast("int"))

    def _signatures(self, boundary: int) -> Column:
        """Build signatures: prefix 2-subsets for small sets, single prefix shingles for large sets.

        A small set is also added to the inverted lists if it could be similar to a large set.
        """
        prefix = self._prefix("members", 2)

        def hash_pairs(first: Column, index: Column) -> Column:
            remaining = F.slice(prefix, index + 2, F.size(prefix))
            return F.transform(remaining, lambda second: F.xxhash64(first, second))

        size = F.col("size")
        empty_array = F.array().cast("ARRAY<BIGINT>")
        subsets = F.when(size <= boundary, F.flatten(F.transform(prefix, hash_pairs)))
        singles = F.when(
            100 * size >= self.percent * (boundary + 1), self._prefix("members", 1)
        )
        return F.concat(subsets.otherwise(empty_array), singles.otherwise(empty_array))

    def _costs_by_size(self, sets: DataFrame) -> dict[int, tuple[float, float]]:
        """Estimate the cost of subset enumeration and of inverted list scans for each set size."""
        prefix_size = F.size(self._prefix("members", 2))
        lengths = self._prefix("list_lengths", 1)
        enumeration_cost = prefix_size * (prefix_size - 1) / 2 * _SIGNATURE_COST
        scan_cost = F.aggregate(
            lengths, F.lit(0.0), lambda acc, n: acc + _SIGNATURE_COST + n
        )
        by_size = sets.where(F.col("size") <= _MAX_SMALL_SET_SIZE).groupBy("size")
        costs = by_size.agg(F.sum(enumeration_cost), F.sum(scan_cost)).collect()
        return {
            size: (small_cost, large_cost) for size, small_cost, large_cost in costs
        }


def choose_size_boundary(costs: Mapping[int, tuple[float, float]], percent: int) -> int:
    """Return the largest set size to treat as small, given each size's (small, large) costs."""

    def total_cost(boundary: int) -> float:
        return sum(
            small_cost * (size <= boundary)
            + large_cost * (100 * size >= percent * (boundary + 1))
            for size, (small_cost, large_cost) in costs.items()
        )

    return min(range(max(costs, default=0) * 100 // percent + 1), key=total_cost)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one row per id and text. Each task drops its local duplicates before the shuffle."""
    tie_break = F.xxhash64(*hashable_columns(docs)).alias("tie_break")
    digest = F.md5("text").alias("digest")
    packed = docs.select("doc_id", digest, tie_break, F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("tie_break")
    )
    return packed.withColumn("copy", row_number).where("copy = 1").select("row.*")
