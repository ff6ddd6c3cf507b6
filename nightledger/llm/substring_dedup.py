"""Deduplicate long passages across documents, keeping the copy in the first document.

Paragraphs are matched approximately: candidates that collide in a MinHash band are verified by
exact Jaccard similarity, and each connected component is kept only in its first document.

That misses passages that begin or end mid-paragraph, so runs of words are also matched exactly.
Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects anchors such that identical runs share at
least one, and only the runs around a shared anchor are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.columns import (
    to_utf8_bytes,
    with_computed_columns,
    left_join_null_safe,
)
from nightledger.llm.minhash import LshBanding
from nightledger.llm.passages import (
    TRIMMED_TEXT_SCHEMA,
    PASSAGE_DETAILS_SCHEMA,
    FINGERPRINT_SCHEMA,
    PassageHasher,
    cut_texts,
)
from nightledger.llm.verification import BLOCK_SETS, find_similar_groups
from nightledger.operators.lookup import lookup, apply_bloom_filter
from nightledger.runtime import Stage, scratch_tables, stage


@dataclass(frozen=True)
class SubstringDedup:
    """Removes passages that also appear in a document with a lower ``doc_id``.

    A duplicate is any run of ``min_words`` words found in the earlier document, or any paragraph
    (line) of at least ``min_words`` words that is transitively similar to one of its paragraphs.
    Paragraphs are similar if the Jaccard similarity of their ``width``-word shingles is at least
    ``percent``, and such a pair is detected with probability at least ``recall``. Words are
    compared by 64-bit hash, with A-Z lowercased.

    Repeats within a single document, null or empty texts, and rows with a null ID are unchanged.
    Rows with the same ID count as one document, but each is trimmed based on its own text. An empty
    input produces an empty result.
    """

    min_words: int = 50
    percent: int = 80
    width: int = 5
    recall: float = 0.999
    block_sets: int = BLOCK_SETS

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return all rows with deduplicated ``text``, ``n_removed_words`` and ``removed_spans``.

        Each span has a zero-based ``start`` and a ``length``, in code points of the original text.
        """
        texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes()).where(
            "doc_id IS NOT NULL"
        )
        banding = LshBanding.tuned(self.percent / 100, self.recall)
        hasher = PassageHasher(self.min_words, self.width, banding)
        with scratch_tables(docs.sparkSession) as store:

            def run_step(step: Callable[[DataFrame, Stage], DataFrame], df: DataFrame):
                """Materialize a step's output and drop its scratch tables before the next step."""
                with scratch_tables(docs.sparkSession) as step_store:
                    return store(step(df, step_store))

            shared_positions = run_step(
                _find_shared_positions,
                texts.mapInArrow(hasher.marks, FINGERPRINT_SCHEMA),
            )
            candidates = apply_bloom_filter(texts, shared_positions, ["doc_id"]).join(
                shared_positions, "doc_id"
            )
            candidates = store(_extract_passage_details(candidates, hasher))
            duplicate_spans = stage(
                run_step(self._repeated_runs, candidates)
                .unionByName(run_step(self._repeated_paragraphs, candidates))
                .groupBy("doc_id", "text_hash")
                .agg(F.collect_list(F.struct("word", "n_words")).alias("removed_spans"))
            )
        join_keys = {
            "doc_id": F.col("doc_id").cast("long"),
            "text_hash": F.hash(to_utf8_bytes()),
        }
        input_cols = (
            to_utf8_bytes(),
            F.isnull("text").alias("is_null"),
            F.col("removed_spans").alias("cuts"),
        )
        docs_with_spans = left_join_null_safe(
            docs, duplicate_spans, join_keys, sparse=True
        )
        return with_computed_columns(
            docs_with_spans, cut_texts, TRIMMED_TEXT_SCHEMA, *input_cols
        )

    def drop_repeats(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``text`` without adding columns, dropping rows whose text is all removed."""
        deduplicated = self.remove_repeats(
            docs.select(F.struct("*").alias("row"), "doc_id", "text")
        )
        retained = deduplicated.where(
            (F.col("n_removed_words") == 0) | (F.col("text") != "")
        )
        updated_row = F.col("row").withField("text", F.col("text"))
        return retained.select(updated_row.alias("row")).select("row.*")

    def _repeated_runs(self, candidates: DataFrame, store: Stage) -> DataFrame:
        """Return the spans of word runs that exactly match a run in an earlier document.

        Runs starting in the same ``min_words``-word window overlap, so they merge into one span.
        """
        runs = candidates.select("doc_id", "text_hash", F.inline("runs"))
        duplicate_runs = _with_first_doc_id(runs, store).where("doc_id > first")
        window_id = F.expr(f"word DIV {self.min_words}").alias("near")
        n_words = (F.max("word") - F.min("word") + self.min_words).alias("n_words")
        overlapping_runs = duplicate_runs.groupBy("doc_id", "text_hash", window_id)
        return overlapping_runs.agg(F.min("word").alias("word"), n_words).drop("near")

    def _repeated_paragraphs(self, candidates: DataFrame, store: Stage) -> DataFrame:
        paragraphs = candidates.select("doc_id", "text_hash", F.inline("paragraphs"))
        paragraphs = paragraphs.withColumn("id", F.xxhash64("members"))
        first_values = (F.first(name).alias(name) for name in ("members", "signatures"))
        shingle_sets = store(
            paragraphs.groupBy("id").agg(F.min("doc_id").alias("first"), *first_values)
        )

        groups = find_similar_groups(
            _assign_candidate_groups(shingle_sets, store),
            self.percent,
            store,
            self.block_sets,
        )
        components = shingle_sets.join(groups.toDF("id", "component"), "id", "left")
        components = store(
            components.select(
                "id", "first", F.coalesce("component", "id").alias("component")
            )
        )
        canonical_docs = components.groupBy("component").agg(
            F.min("first").alias("keeper")
        )
        canonical_by_set = store(
            lookup(components, canonical_docs, "component").select("id", "keeper")
        )
        paragraph_spans = paragraphs.drop("members", "signatures")
        return (
            lookup(paragraph_spans, canonical_by_set, "id")
            .where("doc_id > keeper")
            .drop("id", "keeper")
        )


def _find_shared_positions(marks: DataFrame, store: Stage) -> DataFrame:
    """Return, per document, the word positions of anchors and LSH bands shared with another one."""
    is_band = F.col("is_band")
    word_index = F.col("word")
    return (
        _with_first_doc_id(store(marks), store)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~is_band, word_index)).alias("anchors"),
            F.collect_set(F.when(is_band, word_index)).alias("collided"),
        )
    )


def _extract_passage_details(candidates: DataFrame, hasher: PassageHasher) -> DataFrame:
    """Extract the ``runs`` and ``paragraphs`` at each text's shared positions."""
    input_cols = map(F.col, ("text", "anchors", "collided"))
    details = with_computed_columns(
        candidates, hasher.details, PASSAGE_DETAILS_SCHEMA, *input_cols
    )
    return details.select(
        "doc_id", F.hash("text").alias("text_hash"), "runs", "paragraphs"
    )


def _with_first_doc_id(df: DataFrame, store: Stage) -> DataFrame:
    """Keep rows whose ``key`` occurs in multiple documents, adding the lowest ID as ``first``."""
    doc_id_bounds = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    key_stats = df.groupBy("key").agg(*doc_id_bounds, F.count("*").alias("count"))
    shared_keys = store(key_stats.where("first < last").drop("last"))
    return lookup(df, shared_keys.drop("count"), "key", "inner", counts=shared_keys)


def _assign_candidate_groups(shingle_sets: DataFrame, store: Stage) -> DataFrame:
    """Keep the sets that share an LSH bucket with another set, and assign each a group (``home``).

    A set's ``typicality`` is the total size of the buckets it shares with other sets. Its ``home``
    is the ID of the set with the highest ``typicality`` in any of its buckets.
    """
    band = F.explode("signatures").alias("band")
    bucket_sizes = store(
        shingle_sets.select(band).groupBy("band").count().where("count > 1")
    )
    collisions = lookup(
        shingle_sets.select("id", band),
        bucket_sizes,
        "band",
        "inner",
        counts=bucket_sizes,
    )
    shingle_sets = store(
        shingle_sets.join(
            collisions.groupBy("id").agg(F.sum("count").alias("typicality")), "id"
        )
    )

    band_postings = shingle_sets.select("id", "typicality", band)
    representatives = band_postings.groupBy("band").agg(
        F.max(F.struct("typicality", "id")).alias("leader")
    )
    collisions = lookup(band_postings, representatives, "band", counts=bucket_sizes)
    assignments = collisions.groupBy("id").agg(F.max("leader")["id"].alias("home"))
    return store(
        shingle_sets.join(assignments, "id").withColumn(
            "size", F.size("members").cast("long")
        )
    )
