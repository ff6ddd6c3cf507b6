"""Inverted index of the shingles each document shares with others, and their document frequencies.

All (shingle, document) postings in the corpus are shuffled once, packed into one row per text chunk
and shingle bucket. Most shingles occur only once and are dropped after that shuffle. The rest are
regrouped by document along with their posting list lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    count_unique,
    find_matches,
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    sum_runs,
    to_struct_array,
    unpack_list_array,
)
from nightledger.llm.columns import to_utf8_bytes
from nightledger.llm.words import Spans, lowercase_ascii, iter_text_chunks
from nightledger.runtime import Stage

_BUCKET_POSTINGS = 2**20
_HOT_SHINGLES = 2**18
_MIN_HOT_COUNT_PER_CHUNK = 3
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class ShingleIndex:
    """Shingle set sizes and hot shingles, computed in a single pass over a corpus.

    ``documents`` has one row per ``doc_id``, with its input row count (``rows``) and the ``size``
    and ``fingerprint`` of its shingle set. The fingerprint is null if the set is empty or if rows
    with the same ID have different sets.
    """

    documents: DataFrame
    _texts: DataFrame
    _width: int
    _buckets: int
    _hot: Broadcast

    @classmethod
    def of(cls, docs: DataFrame, width: int, store: Stage) -> ShingleIndex:
        sc = docs.sparkSession.sparkContext
        texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes()).where(
            "doc_id IS NOT NULL"
        )
        chunk_stats = store(_collect_shingle_stats(texts, width))
        set_stats = chunk_stats.select(F.inline("sets"))
        num_postings = set_stats.agg(F.sum("size")).first()[0] or 0

        # Requiring a minimum fraction of all postings bounds the number of hot shingles.
        hot_shingles = (
            chunk_stats.select(F.inline("frequent"))
            .groupBy("shingle")
            .agg(F.sum("holders").alias("holders"), F.min("leader").alias("leader"))
            .where(F.col("holders") >= num_postings / _HOT_SHINGLES)
            .toArrow()
        )
        has_valid_set = (F.min("fingerprint") == F.max("fingerprint")) & (
            F.max("size") > 0
        )
        documents = set_stats.groupBy("doc_id").agg(
            F.count("*").alias("rows"),
            F.max("size").alias("size"),
            F.when(has_valid_set, F.min("fingerprint")).alias("fingerprint"),
        )
        num_buckets = _next_prime(
            max(sc.defaultParallelism, num_postings // _BUCKET_POSTINGS)
        )
        return cls(
            store(documents), texts, width, num_buckets, sc.broadcast(hot_shingles)
        )

    def mostly_shared(self, candidates: DataFrame, percent: int) -> DataFrame:
        """Return the ``candidates`` that share at least ``percent`` of their shingles with others.

        Each row has the document's ``id`` and ``size``, its shared shingles (``members``) in a
        global rarest-first order, and their posting list lengths (``list_lengths``). ``home`` is
        the document that most often has the lowest ID in those lists, and ``typicality`` is the sum
        of the list lengths divided by ``size``.
        """
        bucket = F.pmod("doc_id", self._buckets).cast("int").alias("bucket")
        grouped_candidates = candidates.select(bucket, "doc_id", "size").groupBy(
            "bucket"
        )

        def filter_bucket(packed: pa.Table, documents: pa.Table) -> pa.Table:
            return _filter_candidate_sets(_opened(packed), documents, percent)

        schema = (
            "id BIGINT, size BIGINT, members ARRAY<BIGINT>, list_lengths ARRAY<BIGINT>, "
            "home BIGINT, typicality DOUBLE"
        )
        grouped_postings = self._shared_postings().groupBy("bucket")
        return grouped_postings.cogroup(grouped_candidates).applyInArrow(
            filter_bucket, schema
        )

    def _shared_postings(self) -> DataFrame:
        width = self._width
        num_buckets = self._buckets
        hot_shingles = self._hot

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, offsets, shingles in _iter_shingle_sets(batches, width):
                posting_doc_ids = np.repeat(doc_ids, np.diff(offsets))
                # Hot shingle statistics are broadcast, so their postings can be salted by doc_id.
                is_hot, _ = find_matches(hot_shingles.value["shingle"], shingles)
                bucket = (
                    np.where(is_hot, posting_doc_ids + shingles, shingles) % num_buckets
                )
                yield _pack_by_bucket(bucket, doc_id=posting_doc_ids, shingle=shingles)

        def emit_shared_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                shared = _filter_shared_postings(
                    _opened(pa.Table.from_batches(batches)), hot_shingles.value
                )
                yield _pack_by_bucket(shared["doc_id"] % num_buckets, **shared)

        postings = self._texts.mapInArrow(
            emit_postings, _packed_schema("doc_id", "shingle")
        )
        return postings.repartitionById(num_buckets, "bucket").mapInArrow(
            emit_shared_postings,
            _packed_schema("doc_id", "shingle", "holders", "leader"),
        )


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the document IDs, set offsets and flattened shingles of each text chunk."""
    for batch in batches:
        for chunk in iter_text_chunks(batch, _CHUNK_BYTES):
            words = Spans(lowercase_ascii(chunk["text"]))
            shingle_sets = words.shingle_sets(width, words.offsets[:-1], words.counts)
            yield chunk["doc_id"].to_numpy(), *shingle_sets


def _collect_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per chunk with per-document stats (``sets``) and its ``frequent`` shingles."""

    def compute_chunk_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, offsets, shingles in _iter_shingle_sets(batches, width):
            sizes = np.diff(offsets)
            fingerprints = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ]
            set_stats = to_struct_array(
                doc_id=doc_ids, size=sizes, fingerprint=pa.array(fingerprints)
            )

            unique_shingles, doc_freqs = count_unique(shingles)
            is_frequent = doc_freqs >= _MIN_HOT_COUNT_PER_CHUNK
            is_match, match_indices = find_matches(
                unique_shingles[is_frequent], shingles
            )
            min_doc_ids = np.full(is_frequent.sum(), doc_ids.max())
            np.minimum.at(
                min_doc_ids, match_indices, np.repeat(doc_ids, sizes)[is_match]
            )
            frequent = to_struct_array(
                shingle=unique_shingles[is_frequent],
                holders=doc_freqs[is_frequent],
                leader=min_doc_ids,
            )

            list_columns = [
                to_list_array([0, len(rows)], rows) for rows in (set_stats, frequent)
            ]
            yield pa.record_batch(list_columns, names=["sets", "frequent"])

    return texts.mapInArrow(
        compute_chunk_stats,
        "sets ARRAY<STRUCT<doc_id: BIGINT, size: BIGINT, fingerprint: BINARY>>, "
        "frequent ARRAY<STRUCT<shingle: BIGINT, holders: BIGINT, leader: BIGINT>>",
    )


def _filter_shared_postings(
    postings: dict[str, np.ndarray], hot_shingles: pa.Table
) -> dict[str, np.ndarray]:
    """Keep the postings of shingles that occur in more than one document.

    Adds each shingle's document frequency (``holders``) and lowest document ID (``leader``).
    """
    encoded = pa.array(postings["shingle"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_freqs = np.bincount(codes)
    min_doc_ids = np.full(len(doc_freqs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, postings["doc_id"])
    is_hot, hot_indices = find_matches(hot_shingles["shingle"], encoded.dictionary)
    doc_freqs[is_hot] = hot_shingles["holders"].to_numpy()[hot_indices]
    min_doc_ids[is_hot] = hot_shingles["leader"].to_numpy()[hot_indices]

    shared_indices = np.flatnonzero(doc_freqs[codes] > 1)
    shingle_stats = {
        "holders": doc_freqs[codes[shared_indices]],
        "leader": min_doc_ids[codes[shared_indices]],
    }
    return {
        name: values[shared_indices] for name, values in postings.items()
    } | shingle_stats


def _filter_candidate_sets(
    postings: dict[str, np.ndarray], documents: pa.Table, percent: int
) -> pa.Table:
    is_candidate, doc_indices = find_matches(documents["doc_id"], postings["doc_id"])
    shingles, doc_freqs, min_doc_ids = (
        postings[name][is_candidate] for name in ("shingle", "holders", "leader")
    )
    order = np.lexsort((shingles, doc_freqs, doc_indices))
    order = order[find_run_offsets(doc_indices[order], shingles[order])[:-1]]

    sizes = documents["size"].to_numpy()
    shared_counts = np.bincount(doc_indices[order], minlength=len(documents))
    meets_threshold = 100 * shared_counts >= percent * sizes
    order, offsets = order[meets_threshold[doc_indices[order]]], lengths_to_offsets(
        shared_counts[meets_threshold]
    )
    min_doc_id_counts = (
        count_unique(min_doc_ids[order[start:end]]) for start, end in pairwise(offsets)
    )
    return pa.table(
        {
            "id": documents["doc_id"].filter(meets_threshold),
            "size": sizes[meets_threshold],
            "members": to_list_array(offsets, shingles[order]),
            "list_lengths": to_list_array(offsets, doc_freqs[order]),
            "home": np.array(
                [ids[counts.argmax()] for ids, counts in min_doc_id_counts], np.int64
            ),
            "typicality": sum_runs(doc_freqs[order], offsets) / sizes[meets_threshold],
        }
    )


def _pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into a list."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(bucket[order])
    list_columns = {
        name: to_list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def _packed_schema(*names: str) -> str:
    return ", ".join(["bucket INT", *(f"{name} ARRAY<BIGINT>" for name in names)])


def _opened(packed: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: unpack_list_array(packed[name])[1]
        for name in packed.column_names
        if name != "bucket"
    }


def _next_prime(minimum: int) -> int:
    """Return the smallest prime greater than or equal to ``minimum``.

    A prime bucket count avoids skew when IDs increase with a fixed stride.
    """
    return next(
        candidate
        for candidate in count(max(minimum, 2))
        if all(candidate % divisor for divisor in range(2, math.isqrt(candidate) + 1))
    )
