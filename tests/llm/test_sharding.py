import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.sharding import jump_consistent_hash, write_shards
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)


def get_ids_by_shard(shards_df) -> dict[int, list]:
    """Return each shard's document IDs in slot order, asserting that slots are contiguous."""
    ids_by_shard = defaultdict(list)
    for shard, slot, doc_id in collect_sorted_tuples(
        shards_df, "shard", "slot", "doc_id"
    ):
        assert slot == len(ids_by_shard[shard])
        ids_by_shard[shard].append(doc_id)
    return ids_by_shard


def test_files_are_in_slot_order_regardless_of_input_partitioning(spark, tmp_path):
    rows = [(n, "the same text") for n in range(600)]

    def write_and_get_ids(dir_name: str, docs_df, seed: int = 1) -> dict:
        return get_ids_by_shard(
            write_shards(docs_df, str(tmp_path / dir_name), 2, seed, bucket_bytes=3000)
        )

    baseline = write_and_get_ids("first", documents(spark, rows))
    assert sorted(baseline[0] + baseline[1]) == list(range(600))
    for shard, doc_ids in baseline.items():
        files = sorted((tmp_path / "first" / f"shard={shard}").glob("*.parquet"))
        buckets = [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files]
        assert sum(buckets, []) == doc_ids
        assert max(map(len, buckets)) < 150
    assert (
        write_and_get_ids("again", documents(spark, rows[::-1], partitions=7))
        == baseline
    )
    assert write_and_get_ids("reseeded", documents(spark, rows), seed=2) != baseline


def test_adding_shard_rebalances_keys_only_to_new_shard(spark):
    shard_cols = (
        jump_consistent_hash(F.col("id"), n_shards).alias(f"of_{n_shards}")
        for n_shards in (10, 11)
    )
    assignments = collect_sorted_tuples(spark.range(22_000).select(*shard_cols))
    assert all(after in (before, 10) for before, after in assignments)
    assert list(Counter(after for _, after in assignments).values()) == pytest.approx(
        [2000] * 11, 0.1
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 400_000]),
        (None, "a"),
        (None, None),
        (3, "x"),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "shard", "bucket", "slot")
    shards_df = write_shards(docs_df, str(tmp_path / "shards"), 3, bucket_bytes=10**6)
    assert sum(map(len, get_ids_by_shard(shards_df).values())) == len(rows)
    assert Counter(collect_sorted_tuples(shards_df, "doc_id", "text")) == Counter(rows)
    assert_conflicting_columns_preserved(shards_df.collect())


def test_duplicate_rows_do_not_skew_bucket_sizes(spark, tmp_path):
    rows = [(n, "some text") for n in range(200)] + [(7, "again")] * 800
    shards_df = write_shards(
        documents(spark, rows), str(tmp_path / "shards"), 1, bucket_bytes=2000
    )
    assert sorted(get_ids_by_shard(shards_df)[0]) == sorted(
        doc_id for doc_id, _ in rows
    )
    assert max(collect_sorted_tuples(shards_df.groupBy("bucket").count(), "count")) < (
        130,
    )


def test_empty_input_writes_no_shards_and_existing_path_raises(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards"), 3).isEmpty()
    with pytest.raises(AnalysisException):
        write_shards(documents(spark, [(1, "a")]), str(tmp_path / "shards"), 3)


def test_sample_corpus_is_sharded_and_shuffled(spark, sample_dir, sample_texts):
    manifest_df = queries.shuffled_shards(spark, sample_dir)
    assert collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32") == sorted(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    )
    ids_by_shard = get_ids_by_shard(manifest_df)
    assert list(ids_by_shard) == list(range(40))
    is_ascending = [
        a < b for doc_ids in ids_by_shard.values() for a, b in zip(doc_ids, doc_ids[1:])
    ]
    assert sum(is_ascending) / len(is_ascending) == pytest.approx(0.5, abs=0.04)
    assert manifest_df.where("grown_shard NOT IN (shard, 40)").isEmpty()
