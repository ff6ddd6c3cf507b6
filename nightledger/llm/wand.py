"""An inverted index shard, and block-max WAND retrieval over it for a batch of queries.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
posting lists share the same block boundaries, and a batch of queries is processed block by block:

1. A query skips the shard if the maximum scores of its posting lists sum to less than its
   threshold, the k-th best score so far.
2. The query reads the sparse segments of its posting lists; a segment is the part of a list in one
   block. A document is a pivot if its score from these, plus the maximum scores of the query's
   dense segments in its block, reaches the threshold, which rises as blocks are processed.
3. Dense segments are read, and full scores computed, only for blocks that contain a pivot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    find_matches,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_run_offsets,
    sum_runs,
)

# Term scores are rounded up to a multiple of this unit. Their sums are then exact in any order, so
# identical documents tie exactly, regardless of their shard.
SCORE_UNIT = 2.0**-24

_BATCH_QUERIES = 512
_BATCH_TERMS = 2**19
_CHUNK_POSTINGS, _MOST_PADDING = 16, 2**22
# A segment is dense if at least this fraction of the query-document pairs in its block share its
# term. Dense segments that do not fit in the score matrix are treated as sparse.
_DENSE_SHARE, _DENSE_SCORES = 1 / 64, 2**22


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, holders: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - holders + 0.5) / (holders + 0.5))

    def term_scores(
        self, idf: np.ndarray, counts: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return (
            np.ceil(idf * counts * (self.k1 + 1) / (counts + length_norm) / SCORE_UNIT)
            * SCORE_UNIT
        )


@dataclass(frozen=True)
class TermBags:
    """Bags of words: distinct ``terms`` with ``counts``; text ``t`` starts at ``offsets[t]``."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> TermBags:
        sizes = np.diff(self.offsets)[indices]
        positions = concat_ranges(self.offsets[indices], sizes)
        return TermBags(
            self.ids[indices],
            lengths_to_offsets(sizes),
            self.terms[positions],
            self.counts[positions],
        )

    def alike_together(self) -> tuple[TermBags, np.ndarray]:
        """Return the non-empty texts with dictionary-encoded terms, and the dictionary.

        Texts are sorted by their most frequent term, which separates languages and so keeps block
        maxima low, and then by descending number of distinct terms.
        """
        encoded = pa.array(self.terms).dictionary_encode()
        codes = encoded.indices.to_numpy()
        sizes = np.diff(self.offsets)
        non_empty = np.flatnonzero(sizes)
        # A term is represented by its document frequency, which also breaks ties between terms.
        packed_freqs = self.counts.astype(np.int64) << 32
        packed_freqs |= np.bincount(codes)[codes]
        top_term_keys = (
            np.maximum.reduceat(packed_freqs, self.offsets[non_empty]) % 2**32
        )
        order = non_empty[np.lexsort((-sizes[non_empty], -top_term_keys))]
        return replace(self, terms=codes).take(order), encoded.dictionary.to_numpy()


@dataclass(frozen=True)
class Shard:
    """An index shard. Term ``terms[t]`` has ``list_lengths[t]`` postings, sorted by ``slots``."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, bags: TermBags) -> Shard:
        bags, terms = bags.alike_together()
        slots = np.repeat(
            np.arange(len(bags.ids), dtype=np.int32), np.diff(bags.offsets)
        )
        order = np.argsort(bags.terms.astype(np.int64) * len(bags.ids) + slots)
        doc_lengths = sum_runs(bags.counts, bags.offsets)
        doc_freqs = np.bincount(bags.terms)
        return cls(
            bags.ids, doc_lengths, terms, doc_freqs, slots[order], bags.counts[order]
        )


class QueryBlock:
    """A block of queries split into batches, with the ``idf`` of each ``vocabulary`` term.

    ``shares`` holds, per term, the fraction of a batch's queries that contain it, averaged over
    batches and weighted by how often the term occurs in each.
    """

    def __init__(self, bags: TermBags, frequencies: pa.Table, bm25: Bm25):
        bags, self.vocabulary = bags.alike_together()
        doc_freqs = np.zeros(len(self.vocabulary))
        is_known, positions = find_matches(frequencies["term"], self.vocabulary)
        doc_freqs[is_known] = frequencies["holders"].to_numpy()[positions]
        self.idf = bm25.idf(doc_freqs)
        query_costs = np.maximum(np.diff(bags.offsets), _BATCH_TERMS // _BATCH_QUERIES)
        batch_offsets = find_run_offsets(
            lengths_to_offsets(query_costs)[:-1] // _BATCH_TERMS
        )
        self.batches = [
            bags.take(np.arange(start, end)).alike_together()
            for start, end in pairwise(batch_offsets)
        ]
        self.shares = np.zeros(len(self.vocabulary))
        total_query_freqs = np.bincount(bags.terms)
        for batch, terms in self.batches:
            query_freqs = np.bincount(batch.terms)
            self.shares[terms] += (
                query_freqs / len(batch.ids) * query_freqs / total_query_freqs[terms]
            )


@dataclass(frozen=True)
class _PostingLists:
    """Scored posting lists. List ``n`` has ``lengths[n]`` postings, sorted by ``slots``."""

    lengths: np.ndarray
    slots: np.ndarray
    scores: np.ndarray

    def split(
        self, query_shares: np.ndarray, block_docs: int
    ) -> tuple[_DenseSegments, _PostingLists]:
        """Split into dense segments and sparse lists, given the share of queries using each list."""
        min_pairs = _DENSE_SHARE * block_docs
        lengths = np.where(self.lengths * query_shares >= min_pairs, self.lengths, 0)
        postings = concat_ranges(lengths_to_offsets(self.lengths)[:-1], lengths)
        list_ids = lengths_to_run_ids(lengths)
        offsets = find_run_offsets(list_ids, self.slots[postings] // block_docs)
        starts = postings[offsets[:-1]]
        sizes = np.diff(offsets)
        list_ids = list_ids[offsets[:-1]]

        expected_pairs = sizes * query_shares[list_ids]
        dense = np.flatnonzero(expected_pairs >= min_pairs)
        dense = dense[np.argsort(-expected_pairs[dense])[: _DENSE_SCORES // block_docs]]
        dense = dense[np.argsort(self.slots[starts[dense]])]
        starts = starts[dense]
        sizes = sizes[dense]
        list_ids = list_ids[dense]
        postings = concat_ranges(starts, sizes)
        score_matrix = np.zeros((len(dense), block_docs))
        score_matrix[lengths_to_run_ids(sizes), self.slots[postings] % block_docs] = (
            self.scores[postings]
        )

        is_sparse = np.ones(len(self.slots), bool)
        lengths = self.lengths.copy()
        is_sparse[postings] = False
        np.subtract.at(lengths, list_ids, sizes)
        segments = _DenseSegments(
            list_ids,
            self.slots[starts] // block_docs,
            score_matrix,
            score_matrix.max(axis=1),
        )
        return segments, _PostingLists(
            lengths, self.slots[is_sparse], self.scores[is_sparse]
        )


@dataclass(frozen=True)
class _DenseSegments:
    """Segments sorted by ``blocks``, with a score for each document in the block (0 if absent)."""

    lists: np.ndarray
    blocks: np.ndarray
    scores: np.ndarray
    maxima: np.ndarray

    def asked_by(self, batch: TermBags) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segments a batch uses, their rows, and a row-by-query term count matrix."""
        positions = np.flatnonzero(np.isin(batch.terms, self.lists, kind="table"))
        encoded = pa.array(batch.terms[positions]).dictionary_encode()
        weights = np.zeros((len(encoded.dictionary), len(batch.ids)))
        query_indices = lengths_to_run_ids(
            np.diff(np.searchsorted(positions, batch.offsets))
        )
        weights[encoded.indices.to_numpy(), query_indices] = batch.counts[positions]
        is_queried, rows = find_matches(encoded.dictionary.to_numpy(), self.lists)
        return np.flatnonzero(is_queried), rows, weights


class _ChunkedPostingLists:
    """Posting lists in padded fixed-size chunks; a chunk loads nearly as fast as one posting."""

    def __init__(self, posting_lists: _PostingLists, width: int):
        chunk_size = min(
            _CHUNK_POSTINGS, _MOST_PADDING // len(posting_lists.lengths) + 1
        )
        self._first_chunk = lengths_to_offsets(-(-posting_lists.lengths // chunk_size))
        self._width = width
        self._scores = np.zeros((self._first_chunk[-1], chunk_size))
        # Padding adds 0 to different documents to avoid a data dependency between additions.
        padding = np.arange(chunk_size) % width
        self._slots = np.full(self._scores.shape, padding, np.min_scalar_type(width))
        positions = concat_ranges(
            self._first_chunk[:-1] * chunk_size, posting_lists.lengths
        )
        self._slots.ravel()[positions], self._scores.ravel()[positions] = (
            posting_lists.slots,
            posting_lists.scores,
        )

    def scores(self, batch: TermBags) -> Iterator[np.ndarray]:
        """Yield the document scores one query at a time, so that they stay in the CPU cache."""
        first_chunks = self._first_chunk[batch.terms]
        chunk_counts = self._first_chunk[batch.terms + 1] - first_chunks
        offsets = lengths_to_offsets(chunk_counts)
        weights = batch.counts.astype(float)
        shifts = first_chunks - offsets[:-1]
        for start, end in pairwise(batch.offsets.tolist()):
            chunks = shifts[start:end].repeat(chunk_counts[start:end]) + np.arange(
                offsets[start], offsets[end]
            )
            term_scores = self._scores.take(chunks, axis=0)
            slots = self._slots.take(chunks, axis=0)
            term_scores *= weights[start:end].repeat(chunk_counts[start:end])[:, None]
            yield np.bincount(slots.ravel(), term_scores.ravel(), self._width)


class BlockMaxIndex:
    """A shard's posting lists for the query terms, scored and split into blocks with max scores."""

    def __init__(self, shard: Shard, queries: QueryBlock, bm25: Bm25, block_docs: int):
        is_queried, terms = find_matches(queries.vocabulary, shard.terms)
        posting_mask = np.repeat(is_queried, shard.list_lengths)
        lengths = shard.list_lengths[is_queried]
        slots = shard.slots[posting_mask]
        idf = np.repeat(queries.idf[terms], lengths)
        scores = bm25.term_scores(
            idf, shard.counts[posting_mask], shard.doc_lengths[slots]
        )
        self._doc_ids = shard.doc_ids
        self.completed_scores = 0

        # Terms missing from the shard all map to one extra, empty posting list.
        self._list_of = np.full(len(queries.vocabulary), len(terms))
        self._list_of[terms] = np.arange(len(terms))
        self._list_maxima = np.append(
            np.maximum.reduceat(scores, lengths_to_offsets(lengths)[:-1]), 0
        )
        posting_lists = _PostingLists(np.append(lengths, 0), slots, scores)
        self._dense, sparse = posting_lists.split(
            np.append(queries.shares[terms], 0), block_docs
        )

        num_blocks = len(shard.doc_ids) // block_docs + 1
        self._sparse = _ChunkedPostingLists(sparse, num_blocks * block_docs)
        max_batch_size = max(
            (len(batch.ids) for batch, _ in queries.batches), default=0
        )
        self._from_sparse = np.empty((max_batch_size, num_blocks, block_docs))

    def top(
        self, batch: TermBags, terms: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query, document id and score of hits entering each query's top k, best first.

        ``best`` holds each query's k best scores so far, lowest first, and is updated in place.
        """
        empty_result = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        candidates = zip(empty_result, *self._contenders(batch, terms, best))
        queries, doc_ids, scores = map(np.concatenate, candidates)
        order = np.lexsort((doc_ids, -scores, queries))
        offsets = find_run_offsets(queries[order])
        order = order[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), best.shape[1]))
        ]
        return queries[order], doc_ids[order], scores[order]

    def _contenders(
        self, batch: TermBags, terms: np.ndarray, best: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        (_, num_blocks, block_size), k, dense = (
            self._from_sparse.shape,
            best.shape[1],
            self._dense,
        )
        # From here on, terms are identified by their posting list index.
        batch = replace(batch, terms=self._list_of[terms][batch.terms])
        shard_bounds = sum_runs(
            batch.counts * self._list_maxima[batch.terms], batch.offsets
        )
        active_queries = np.flatnonzero(shard_bounds >= best[:, 0])
        if len(active_queries) < len(best):
            batch = batch.take(active_queries)

        segments, rows, weights = dense.asked_by(batch)
        block_maxima = np.zeros((len(weights), num_blocks))
        block_maxima[rows, dense.blocks[segments]] = dense.maxima[segments]
        block_bounds = weights.T @ block_maxima
        block_starts = np.arange(num_blocks) * block_size
        for query, scores in enumerate(self._sparse.scores(batch)):
            self._from_sparse[query] = scores.reshape(num_blocks, block_size)
            block_bounds[query] += np.maximum.reduceat(scores, block_starts)

        # Process the blocks with the highest upper bounds first, to raise the thresholds early.
        segment_offsets = np.searchsorted(
            dense.blocks[segments], np.arange(num_blocks + 1)
        )
        for block in np.argsort(-block_bounds.sum(axis=0)):
            thresholds = np.maximum(best[active_queries, 0], SCORE_UNIT)
            pivot_queries = np.flatnonzero(block_bounds[:, block] >= thresholds)
            if not len(pivot_queries):
                continue
            block_slice = slice(segment_offsets[block], segment_offsets[block + 1])
            scores = (
                weights[rows[block_slice]].take(pivot_queries, axis=1).T
                @ dense.scores[segments[block_slice]]
            )
            scores += self._from_sparse[pivot_queries, block]
            self.completed_scores += scores.size

            has_hits = scores.max(axis=1) >= thresholds[pivot_queries]
            queries = active_queries[pivot_queries[has_hits]]
            scores = scores[has_hits]
            best[queries] = np.partition(
                np.hstack([best[queries], scores]), -k, axis=1
            )[:, -k:]
            hit_rows, hit_cols = np.nonzero(
                scores >= np.maximum(best[queries, :1], SCORE_UNIT)
            )
            yield queries[hit_rows], self._doc_ids[
                block * block_size + hit_cols
            ], scores[hit_rows, hit_cols]
