"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import byte_bpe, mixing, quality
from nightledger.llm.jaccard_join import JaccardJoin
from nightledger.llm.queries import BPE_RANKS_FILE, SOURCE_WEIGHTS, read_documents
from nightledger.llm.substring_dedup import SubstringDedup
from nightledger.runtime import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that come from blocked sources or fail a quality rule (null text fails)."""
    return quality.drop_low_quality(docs, F.col("source"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop exact duplicate rows."""
    return JaccardJoin().drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``."""
    deduplicated = SubstringDedup().drop_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source by its weight; copies of a document share its id."""
    return mixing.mix(docs, mixing.cycled_weights(SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (no tokens for null text) and verify the round trip."""
    encoded = byte_bpe.encode(docs, BPE_RANKS_FILE, verify=True).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents, writing each result to Parquet in the shared folder."""
    docs = read_documents(spark, data_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs
