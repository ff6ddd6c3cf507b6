"""Score documents by their marginal probability under a subword unigram model.

The pieces and their initial weights come from an existing SentencePiece model. Pieces never cross
word boundaries, so a document's lattice is the concatenation of its word lattices, and each
distinct word in the corpus is scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import to_list_array, lengths_to_offsets, sum_runs
from nightledger.llm.columns import (
    broadcast_per_worker,
    to_utf8_bytes,
    with_computed_columns,
)
from nightledger.llm.lattice import Lattice, PieceTrie
from nightledger.llm.vocabularies import load_piece_scores, read_tokenizer_file
from nightledger.llm.words import Spans, lowercase_ascii, iter_text_chunks
from nightledger.runtime import Stage, scratch_tables, stage

MAX_FREQUENT_WORDS = 2**21

_MAX_FREQUENT_WORD_LENGTH = 48
_CHUNK_BYTES = 2**23
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """A subword unigram model: pieces as bytes and their normalized natural log probabilities."""

    pieces: list[bytes]
    log_weights: np.ndarray

    @classmethod
    def from_file(cls, model_path: str) -> PieceModel:
        """Load the model's pieces plus all single bytes, keeping those valid in a lowercased word.

        Unigram model scores are log probabilities and are used directly. BPE model scores are
        integer ranks, which are converted to probabilities using Zipf's law.
        """
        piece_scores = load_piece_scores(read_tokenizer_file(model_path))
        scores = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(piece_scores.values())
        )
        scores |= {piece.encode(): score for piece, score in piece_scores.items()}
        pieces = [piece for piece in scores if _is_word_piece(piece)]
        weights = np.array([scores[piece] for piece in pieces])
        if (weights % 1 == 0).all():
            weights = -np.log(
                np.searchsorted(np.sort(-weights), -weights, side="right")
            )
        return cls(pieces, weights - np.logaddexp.reduce(weights))

    def reweighted(self, words: DataFrame) -> PieceModel:
        """Run one EM step on ``words`` (``text``, ``count``), with the current weights as prior."""
        get_trie = broadcast_per_worker(words.sparkSession, PieceTrie, self.pieces)
        log_weights = self.log_weights

        def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(len(log_weights))
            for batch in batches:
                for chunk in iter_text_chunks(batch):
                    lattice = Lattice(
                        chunk["text"].to_pylist(), get_trie(), log_weights
                    )
                    counts += lattice.expected_counts(chunk["count"].to_numpy())
            yield pa.record_batch(
                {"piece": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

        train_words = words.where(F.col("count") > 0).select("text", "count")
        partial_counts = train_words.mapInArrow(
            run_e_step, "piece BIGINT, count DOUBLE"
        )
        counts = len(self.pieces) * np.exp(log_weights)
        for piece, count in partial_counts.groupBy("piece").sum("count").collect():
            counts[piece] += count
        return replace(self, log_weights=np.log(counts / counts.sum()))

    def with_scores(self, words: DataFrame, end_probability: float) -> DataFrame:
        """Add each word's log10 ``score``, reserving ``end_probability`` for the end token."""
        get_trie = broadcast_per_worker(words.sparkSession, PieceTrie, self.pieces)
        log_weights = self.log_weights + math.log1p(-end_probability)

        def score_chunk(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
            lattice = Lattice(chunk["text"].to_pylist(), get_trie(), log_weights)
            return {"score": lattice.log_marginals() / math.log(10)}

        return with_computed_columns(words, score_chunk, "score DOUBLE", F.col("text"))


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    em_steps: int = 2,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Score each full ``text``, ASCII-lowercased, as its words followed by one end token.

    Documents where ``held_out`` is false or null form the training set. It is used to estimate the
    end token probability and to update ``model`` for ``em_steps`` (0 keeps the existing scores).

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (baseline log10 probability under a word unigram model with
    add-0.5 smoothing) and ``score`` (log10 marginal probability).

    A null or empty text consists of just the end token. Rows are scored and counted independently,
    even with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    ``max_frequent_words`` limits the broadcast size and does not affect results.
    """
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), to_utf8_bytes()
    )
    with scratch_tables(docs.sparkSession) as store:
        words = store(_count_words(texts))
        count = F.col("count")
        n_train_docs = texts.where("NOT held_out").count()
        totals = words.agg(
            F.sum("occurrences"), F.sum(count), F.count_if(count > 0)
        ).first()
        n_total_words, n_train_words, n_train_types = (total or 0 for total in totals)
        train_tokens = n_train_words + n_train_docs
        vocab_size = n_train_types + (n_train_docs > 0)
        end_probability = (n_train_docs + 0.5) / (train_tokens + 1)

        def base_score(token_count: Column) -> Column:
            return F.log10(
                (token_count + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
            )

        for _ in range(em_steps):
            model = model.reweighted(words)
        baseline_columns = {
            "n_known": (count > 0).cast("long"),
            "base_score": base_score(count),
        }
        word_scores = store(
            model.with_scores(words, end_probability).withColumns(baseline_columns)
        )
        is_frequent = F.col("occurrences") >= n_total_words / max_frequent_words
        return stage(
            _sum_scores_by_document(texts, word_scores, is_frequent, store).select(
                "doc_id",
                "held_out",
                (F.col("n_words") + 1).alias("n_tokens"),
                (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
                F.lit(train_tokens).cast("long").alias("train_tokens"),
                (F.col("base_score") + base_score(F.lit(n_train_docs))).alias(
                    "base_score"
                ),
                (F.col("score") + math.log10(end_probability)).alias("score"),
            )
        )


def _is_word_piece(piece: bytes) -> bool:
    body = piece.removeprefix(b" ")
    return not body or body.lower().split() == [body]


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each distinct word's ``text``, total ``occurrences`` and training set ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, _CHUNK_BYTES):
                words = Spans(lowercase_ascii(chunk["text"]))
                encoded = words.values().dictionary_encode()
                codes = encoded.indices.to_numpy()
                vocab_size = len(encoded.dictionary)
                is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
                counts = np.bincount(
                    codes[np.repeat(is_train, words.counts)], minlength=vocab_size
                )
                yield pa.record_batch(
                    {
                        "text": encoded.dictionary,
                        "occurrences": np.bincount(codes),
                        "count": counts,
                    }
                )

    partial = texts.mapInArrow(
        count_partition, "text BINARY, occurrences BIGINT, count BIGINT"
    )
    return partial.groupBy("text").agg(
        *(F.sum(n).alias(n) for n in ("occurrences", "count"))
    )


def _sum_scores_by_document(
    texts: DataFrame, word_scores: DataFrame, is_frequent: Column, store: Stage
) -> DataFrame:
    """Return ``n_words`` and the sums of the word-level metrics for each row.

    Frequent words are broadcast; the relative frequency threshold bounds how many there are. Only
    rare words are shuffled, so that join has no hot keys.
    """
    is_frequent &= F.length("text") <= _MAX_FREQUENT_WORD_LENGTH
    frequent_scores = texts.sparkSession.sparkContext.broadcast(
        word_scores.where(is_frequent)
        .select("text", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )

    def sum_frequent_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch, _CHUNK_BYTES):
                words = Spans(lowercase_ascii(chunk["text"]))
                values = words.values()
                indices = (
                    pc.index_in(values, frequent_scores.value["text"])
                    .fill_null(-1)
                    .to_numpy()
                )
                is_rare = indices < 0
                sums = {
                    name: sum_runs(
                        np.append(frequent_scores.value[name], 0)[indices],
                        words.offsets,
                    )
                    for name in _SUM_COLUMNS
                }
                rare = to_list_array(
                    lengths_to_offsets(sum_runs(is_rare, words.offsets)),
                    values.filter(is_rare),
                )
                passthrough = {name: chunk[name] for name in ("doc_id", "held_out")}
                yield pa.record_batch(
                    {**passthrough, "n_words": words.counts, **sums, "rare": rare}
                )

    schema = (
        f"{texts.select('doc_id', 'held_out').schema.toDDL()}, n_words BIGINT, n_known BIGINT, "
        "base_score DOUBLE, score DOUBLE, rare ARRAY<BINARY>"
    )
    partial_sums = texts.mapInArrow(sum_frequent_scores, schema)
    partial_sums = store(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", F.explode("rare").alias("text"))
        .join(word_scores.where(~is_frequent), "text")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in _SUM_COLUMNS
    }
    return partial_sums.drop("rare").join(rare_sums, "row", "left").withColumns(totals)
