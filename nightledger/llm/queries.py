"""Queries that run each corpus operator with production parameters on a directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import (
    byte_bpe,
    chat,
    chat_template,
    lm_scoring,
    mixing,
    quality,
    sharding,
    token_counts,
)
from nightledger.llm.columns import left_join_null_safe
from nightledger.llm.jaccard_join import JaccardJoin
from nightledger.llm.search import SearchIndex
from nightledger.llm.substring_dedup import SubstringDedup
from nightledger.runtime import generate_run_path, stage

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
QUERY_EVERY, HITS = 20, 10
CONTEXT_TOKENS = 4096
CHAT_BUDGET, CHAT_HISTORY = 512, 128


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its sampled size, in words."""
    docs = read_documents(spark, data_dir)
    doc_sizes = stage(
        mixing.with_document_size(docs).select("doc_id", "source", "size")
    )
    targets = mixing.compute_source_targets(
        doc_sizes, mixing.cycled_weights(SOURCE_WEIGHTS)
    )
    copy_counts = (
        mixing.repeat(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(F.count("*").alias("copies"))
    )
    joined = left_join_null_safe(doc_sizes, targets, {"source": F.col("source")}).join(
        copy_counts, "doc_id", "left"
    )
    copies = F.coalesce("copies", F.lit(0))
    sampled_words = (F.col("size") * copies).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and the first document in its group.

    Groups are the connected components of document pairs with at least 80% Jaccard similarity.
    """
    return JaccardJoin().groups(read_documents(spark, data_dir)).drop("n_rows")


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as 40 shuffled shards and return each document's shard and position."""
    output_dir = output or generate_run_path(spark, "shards")
    return sharding.write_shards(
        read_documents(spark, data_dir), output_dir, NUM_SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(_text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.jump_consistent_hash(F.col("doc_id"), NUM_SHARDS + 1).alias(
            "grown_shard"
        ),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 hits for the full text of every 20th document ID."""
    docs = read_documents(spark, data_dir)
    query_docs = docs.where(F.col("doc_id") % QUERY_EVERY == 0)
    queries = query_docs.select(F.col("doc_id").alias("query_id"), "text")
    return SearchIndex.build(docs).search(queries, HITS)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, flagging those over a 4,096-token context."""
    return token_counts.count_tokens(
        read_documents(spark, data_dir), SENTENCEPIECE_MODEL_FILE
    ).select(
        "doc_id",
        F.octet_length(_text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    evaluated = quality.apply_quality_rules(
        stage(quality.measure(docs).drop("text")), F.col("source")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_phrases"])
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    reason_cols = ("failed_rules", "host_failure_rate", "host_blocked")
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept", *reason_cols
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model fit on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = lm_scoring.PieceModel.from_file(SENTENCEPIECE_MODEL_FILE)
    return lm_scoring.score_documents(read_documents(spark, data_dir), model, held_out)


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed back from the windows.

    Hashing requires collecting each conversation into a single row, which windowing alone does not.
    """
    windows = chat.format_conversations(turns, CHAT_BUDGET, CHAT_HISTORY)
    formatted = F.col("formatted")
    new_turns = F.filter(
        chat_template.parse_turns(formatted),
        lambda _, i: i >= F.col("n_repeated_turns"),
    )
    turn_texts = F.transform(
        new_turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    targets = chat_template.extract_span_texts(formatted, F.col("loss_spans"))
    parsed_window = F.struct(
        "first_turn", turn_texts.alias("turns"), targets.alias("targets")
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_window)).alias("windows"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
    )
    all_turns = F.flatten("windows.turns")
    loss_text = F.array_join(F.flatten("windows.targets"), "")
    return conversations.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").alias("n_windows"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = SubstringDedup().remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed_spans")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    encoded = byte_bpe.encode(read_documents(spark, data_dir), BPE_RANKS_FILE)
    joined_ids = F.array_join(F.col("token_ids").cast("ARRAY<STRING>"), " ")
    return byte_bpe.decode(encoded, BPE_RANKS_FILE).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))
