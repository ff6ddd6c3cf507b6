import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm import queries, wand
from nightledger.llm.search import SearchIndex
from nightledger.llm.wand import TermBags, BlockMaxIndex, Bm25, QueryBlock, Shard
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    bags = [
        (doc_id, bag)
        for doc_id, text in docs
        if doc_id is not None and (bag := count_terms(text))
    ]
    mean_length = sum(bag.total() for _, bag in bags) / len(bags)
    postings = defaultdict(list)
    for doc_index, (_, bag) in enumerate(bags):
        length_norm = 1.2 * (0.25 + 0.75 * bag.total() / mean_length)
        for term, tf in bag.items():
            postings[term].append((doc_index, tf * 2.2 / (tf + length_norm)))
    hits = []
    for query_id, text in query_rows:
        scores = Counter()
        for term, query_tf in count_terms(text).items():
            idf = math.log(
                1
                + (len(bags) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for doc_index, weight in postings[term]:
                scores[doc_index] += query_tf * idf * weight
        top_k = sorted(
            (-round(score, 9), bags[doc_index][0])
            for doc_index, score in scores.items()
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
        ]
    return sorted(hits)


def assert_same_hits(actual, expected: list[tuple]) -> None:
    actual = collect_sorted_tuples(actual)
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-6
    )


def create_queries_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


@pytest.mark.parametrize(
    "k, block_docs, query_block_terms", [(1, 4, 10**6), (7, 16, 5000)]
)
def test_search_matches_brute_force_with_small_shards_and_blocks(
    spark, k, block_docs, query_block_terms
):
    texts = [
        f"{generate_text(n, 3 + n % 40, 12)} {generate_text(-n, n % 9, 400)}"
        for n in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text("long", 50_000, 9000),
        *["a tie, A TIE"] * 40,
    ]
    docs = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    query_rows = [
        *docs[:300:11],
        *docs[300:314],
        docs[7],
        docs[7],
        (-1, "w3"),
        (-2, "unheard"),
    ]
    index = SearchIndex.build(
        add_conflicting_columns(documents(spark, docs, partitions=5))
    )
    hits_df = index.search(
        add_conflicting_columns(create_queries_df(spark, query_rows), "terms"),
        k,
        block_docs,
        query_block_terms,
    )
    assert_same_hits(hits_df, brute_force_search(docs, query_rows, k))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    docs = list(sample_texts.items())
    query_rows = [(doc_id, text) for doc_id, text in docs if doc_id % 20 == 0]
    assert_same_hits(
        queries.similar_documents(spark, sample_dir),
        brute_force_search(docs, query_rows, 10),
    )


@pytest.mark.parametrize(
    "docs, asked", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, docs, asked):
    assert (
        SearchIndex.build(documents(spark, docs))
        .search(create_queries_df(spark, asked))
        .count()
        == 0
    )


def test_skips_blocks_with_upper_bound_below_threshold():
    common_term, rare_term, n_docs = 1, 2, 1000
    terms = np.array([rare_term, *[common_term] * n_docs])
    offsets = np.append(0, np.arange(2, n_docs + 2))
    shard = Shard.of(TermBags(np.arange(n_docs), offsets, terms, np.ones_like(terms)))
    bm25 = Bm25(n_docs, mean_length=1.0)
    query = TermBags(
        np.array([0]),
        np.array([0, 2]),
        np.array([common_term, rare_term]),
        np.array([1, 1]),
    )
    query_block = QueryBlock(
        query,
        pa.table({"term": [common_term, rare_term], "holders": [n_docs, 1]}),
        bm25,
    )
    index = BlockMaxIndex(shard, query_block, bm25, block_docs=10)
    _, doc_ids, _ = index.top(*query_block.batches[0], best=np.zeros((1, 1)))
    assert doc_ids.tolist() == [0]
    assert index.completed_scores == 10


def test_reusing_thresholds_across_shards_preserves_top_k():
    rng, k = np.random.default_rng(0), 5
    counts = rng.poisson(3 / np.arange(1, 81), (600, 80))
    counts[::7] = counts[0]
    doc_indices, terms = np.nonzero(counts)
    offsets = np.searchsorted(doc_indices, np.arange(len(counts) + 1))
    bags = TermBags(np.arange(len(counts)), offsets, terms, counts[doc_indices, terms])
    lengths = counts.sum(axis=1, keepdims=True)
    doc_freqs = np.bincount(terms)
    bm25 = Bm25(len(counts), lengths.mean())
    doc_freq_table = pa.table({"term": np.arange(len(doc_freqs)), "holders": doc_freqs})
    query_block = QueryBlock(bags.take(np.arange(40)), doc_freq_table, bm25)

    ((batch, batch_terms),) = query_block.batches
    top_scores = np.zeros((40, k))
    hits = defaultdict(list)
    for shard_indices in np.split(rng.permutation(len(counts)), 4):
        index = BlockMaxIndex(
            Shard.of(bags.take(shard_indices)), query_block, bm25, block_docs=8
        )
        for query_index, doc_id, score in zip(
            *index.top(batch, batch_terms, top_scores)
        ):
            hits[batch.ids[query_index]].append((-score, doc_id))
    expected_scores = (
        counts[:40] @ bm25.term_scores(bm25.idf(doc_freqs), counts, lengths).T
    )
    for query_index, doc_scores in enumerate(expected_scores):
        assert (
            sorted(hits[query_index])[:k]
            == sorted(zip(-doc_scores, range(len(doc_scores))))[:k]
        )


def search_and_verify(
    counts: np.ndarray, query: np.ndarray, k: int, block_docs: int
) -> BlockMaxIndex:
    """Search a document-term matrix, keeping its row order, and verify the hits by brute force."""
    terms, doc_indices = np.nonzero(counts.T)
    ids, vocabulary = map(np.arange, counts.shape)
    lengths = counts.sum(axis=1)
    doc_freqs = np.count_nonzero(counts, axis=0)
    bm25 = Bm25(len(ids), lengths.mean())
    query_bag = TermBags(
        ids[:1], np.array([0, len(query)]), vocabulary[: len(query)], query
    )
    query_block = QueryBlock(
        query_bag, pa.table({"term": vocabulary, "holders": doc_freqs}), bm25
    )
    shard = Shard(
        ids, lengths, vocabulary, doc_freqs, doc_indices, counts[doc_indices, terms]
    )
    index = BlockMaxIndex(shard, query_block, bm25, block_docs)
    _, doc_ids, scores = index.top(*query_block.batches[0], best=np.zeros((1, k)))
    expected_scores = (
        bm25.term_scores(bm25.idf(doc_freqs), counts, lengths[:, None])[:, : len(query)]
        @ query
    )
    assert list(zip(-scores, doc_ids)) == sorted(zip(-expected_scores, ids))[:k]
    return index


def test_terms_concentrated_in_one_block_do_not_prevent_skipping_other_blocks():
    counts = np.tile(np.eye(100, dtype=np.int64), (10, 1))
    counts[:100, :20] = np.tile(np.eye(4), (25, 5))
    index = search_and_verify(counts, np.ones(20, np.int64), k=3, block_docs=100)
    assert index.completed_scores == 100


@pytest.mark.parametrize("room", [0, 5, 10_000])
def test_dense_segments_exceeding_table_capacity_preserve_top_k(monkeypatch, room):
    monkeypatch.setattr(wand, "_DENSE_SCORES", room * 200)
    rng = np.random.default_rng(1)
    counts = rng.poisson(1 / np.arange(1, 81), (900, 80))
    search_and_verify(counts, rng.integers(1, 4, 70), k=10, block_docs=200)
