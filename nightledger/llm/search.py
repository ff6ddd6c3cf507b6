"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes the documents it reads, so no text is shuffled. Every shard is scored with
corpus-wide statistics, so merging the per-shard top hits gives the exact result. A term is a run of
ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    count_unique,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    to_struct_array,
    unpack_list_array,
)
from nightledger.llm.columns import (
    broadcast_per_worker,
    to_utf8_bytes,
    with_computed_columns,
)
from nightledger.llm.wand import TermBags, BlockMaxIndex, Bm25, QueryBlock, Shard
from nightledger.llm.words import TERM_BYTES, Spans, lowercase_ascii, iter_text_chunks
from nightledger.runtime import scratch_tables, stage, union_all

SHARD_DOCS = 12_000
BLOCK_DOCS = 256
QUERY_BLOCK_TERMS = 2**21

_SHARD_POSTINGS = 2**21
_MERGE_FAN_IN = 1024
_LIST_COLUMNS = ("doc_ids", "doc_lengths", "terms", "list_lengths")
_POSTING_COLUMNS = ("slots", "counts")


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index with corpus-wide BM25 statistics.

    ``shards`` has one row per shard, ``frequencies`` has the document frequency (``holders``) of
    each ``term``, and ``bm25`` holds the document count and average document length.
    """

    shards: DataFrame
    frequencies: DataFrame
    bm25: Bm25

    @classmethod
    def build(cls, docs: DataFrame, shard_docs: int = SHARD_DOCS) -> SearchIndex:
        """Index the full ``text`` of each document and stage the index in shared storage.

        Rows with a null ``doc_id``, null text or no terms are excluded from the index and its
        statistics. Duplicate rows are indexed separately, and other columns are ignored. An empty
        input produces an index that returns no hits.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for term_bags in _iter_shard_documents(batches, shard_docs):
                yield _serialize_shard(Shard.of(term_bags))

        texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes()).where(
            "doc_id IS NOT NULL"
        )
        fields = [f"{name} ARRAY<BIGINT>" for name in _LIST_COLUMNS] + [
            f"{name} BINARY" for name in _POSTING_COLUMNS
        ]
        shards = stage(texts.mapInArrow(build_shards, ", ".join(fields)))
        shard_frequencies = shards.select(
            F.inline(F.arrays_zip("terms", "list_lengths"))
        ).toDF("term", "docs")
        frequencies = stage(
            shard_frequencies.groupBy("term").agg(F.sum("docs").alias("holders"))
        )
        doc_lengths = shards.select(F.explode("doc_lengths").alias("length"))
        num_docs, total_terms = doc_lengths.agg(F.count("*"), F.sum("length")).first()
        return cls(
            shards,
            frequencies,
            Bm25(num_docs, total_terms / num_docs if num_docs else 1.0),
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        block_docs: int = BLOCK_DOCS,
        query_block_terms: int = QUERY_BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` hits (``rank``, ``doc_id``, ``score``) for each query row.

        ``queries`` must have ``query_id`` and ``text`` columns. Every query term is weighted by its
        frequency in the query, and ties are broken by ``doc_id``. A hit must share a term with the
        query, so null or empty queries return no hits. Queries are broadcast in blocks of about
        ``query_block_terms`` terms, and each block requires one scan of the shards.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        with scratch_tables(queries.sparkSession) as store:
            query_terms = _with_terms(queries.select("query_id", "text")).drop("text")
            query_terms = store(
                query_terms.withColumn("query", F.monotonically_increasing_id())
            )
            total_size = query_terms.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
            num_blocks = math.ceil(total_size / query_block_terms)
            block_col = F.pmod(F.xxhash64("query"), num_blocks)
            hits = union_all(
                store(
                    self._best_hits(
                        query_terms.where(block_col == block_id), k, block_docs
                    )
                )
                for block_id in range(num_blocks)
            )
            exploded = hits.join(query_terms, "query").select(
                "query_id", F.posexplode("hits")
            )
            rank = (F.col("pos") + 1).alias("rank")
            score = (-F.col("col.cost")).alias("score")
            return stage(exploded.select("query_id", rank, "col.doc_id", score))

    def _best_hits(self, query_terms: DataFrame, k: int, block_docs: int) -> DataFrame:
        """Return the top ``hits`` per ``query``, sorted by ascending ``cost`` (negated score)."""
        distinct_terms = query_terms.select(F.explode("terms").alias("term")).distinct()
        frequencies = self.frequencies.join(
            distinct_terms, "term", "left_semi"
        ).toArrow()
        bm25 = self.bm25
        query_table = query_terms.select("query", "terms", "counts").toArrow()
        get_query_block = broadcast_per_worker(
            query_terms.sparkSession,
            _build_query_block,
            query_table,
            frequencies,
            astuple(bm25),
        )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_scores_by_batch: dict[int, np.ndarray] = {}
            for shard in _deserialize_shards(batches):
                index = BlockMaxIndex(shard, get_query_block(), bm25, block_docs)
                for batch_index, (batch, terms) in enumerate(get_query_block().batches):
                    top_scores = top_scores_by_batch.setdefault(
                        batch_index, np.zeros((len(batch.ids), k))
                    )
                    query_indices, doc_ids, scores = index.top(batch, terms, top_scores)
                    offsets = find_run_offsets(query_indices)
                    hits = to_list_array(
                        offsets, to_struct_array(cost=-scores, doc_id=doc_ids)
                    )
                    yield pa.record_batch(
                        {"query": batch.ids[query_indices[offsets[:-1]]], "hits": hits}
                    )

        schema = "query BIGINT, hits ARRAY<STRUCT<cost: DOUBLE, doc_id: BIGINT>>"
        hits = self.shards.mapInArrow(search_shards, schema)
        top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
            "hits"
        )
        # Aggregate in two stages so that no single array holds the hits from every shard.
        hits = hits.withColumn("tasks", F.floor(F.spark_partition_id() / _MERGE_FAN_IN))
        return hits.groupBy("query", "tasks").agg(top_k).groupBy("query").agg(top_k)


def _count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term count per text, plus the flattened term hashes and frequencies."""
    spans = Spans(lowercase_ascii(texts), TERM_BYTES)
    terms, counts = zip(
        *(
            count_unique(spans.hashes[start:end])
            for start, end in pairwise(spans.offsets.tolist())
        )
    )
    sizes = np.array([len(distinct_terms) for distinct_terms in terms])
    return sizes, np.concatenate(terms), np.concatenate(counts, dtype=np.int32)


def _with_terms(queries: DataFrame) -> DataFrame:
    def compute_term_columns(chunk: pa.RecordBatch) -> dict[str, pa.Array]:
        sizes, terms, counts = _count_terms(chunk["text"])
        offsets = lengths_to_offsets(sizes)
        return {
            "terms": to_list_array(offsets, terms),
            "counts": to_list_array(offsets, counts),
        }

    return with_computed_columns(
        queries,
        compute_term_columns,
        "terms ARRAY<BIGINT>, counts ARRAY<INT>",
        to_utf8_bytes(),
    )


def _build_query_block(
    texts: pa.Table, frequencies: pa.Table, bm25: tuple
) -> QueryBlock:
    term_bags = TermBags(
        texts["query"].to_numpy(),
        *unpack_list_array(texts["terms"]),
        unpack_list_array(texts["counts"])[1],
    )
    return QueryBlock(term_bags, frequencies, Bm25(*bm25))


def _iter_shard_documents(
    batches: Iterator[pa.RecordBatch], shard_docs: int
) -> Iterator[TermBags]:
    """Yield the term counts of consecutive documents in shard-sized groups."""
    buffer: list[tuple[np.ndarray, ...]] = []

    def flush() -> TermBags:
        doc_ids, sizes, terms, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return TermBags(doc_ids, lengths_to_offsets(sizes), terms, counts)

    for batch in batches:
        for chunk in iter_text_chunks(batch):
            buffer.append(
                (chunk["doc_id"].to_numpy().copy(), *_count_terms(chunk["text"]))
            )
            num_docs, _, num_postings, _ = (
                sum(map(len, arrays)) for arrays in zip(*buffer)
            )
            if num_docs >= shard_docs or num_postings >= _SHARD_POSTINGS:
                yield flush()
    if buffer:
        yield flush()


def _serialize_shard(shard: Shard) -> pa.RecordBatch:
    fields = vars(shard)
    list_columns = {
        name: to_list_array([0, len(fields[name])], fields[name])
        for name in _LIST_COLUMNS
    }
    posting_columns = {
        name: [fields[name].astype("<i4").tobytes()] for name in _POSTING_COLUMNS
    }
    return pa.record_batch(list_columns | posting_columns)


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for row in range(len(batch)):
            list_columns = (
                batch[name][row].values.to_numpy() for name in _LIST_COLUMNS
            )
            posting_columns = (
                np.frombuffer(batch[name][row].as_buffer(), "<i4")
                for name in _POSTING_COLUMNS
            )
            yield Shard(*list_columns, *posting_columns)
