"""Write shuffled training shards with a two-pass external shuffle, using only the DataFrame API.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it as one file. Reading a shard's buckets
in order yields a uniformly random permutation of its records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.llm.columns import left_join_null_safe
from nightledger.operators.lookup import hashable_columns, lookup
from nightledger.runtime import stage

RECORD_OVERHEAD = 16
BUCKET_BYTES = 32 * 2**20

# A key needs about ln(num_shards) jumps, so this limit is not reached for up to a million shards.
_MAX_JUMPS = 64


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def jump_consistent_hash(key: Column, num_shards: int, seed: int = 0) -> Column:
    """Map ``key`` uniformly to ``[0, num_shards)``. Adding a shard only moves keys to the new one.

    Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014).
    """

    def jump(shard: Column, _: Column) -> Column:
        uniform_sample = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, shard), 11) + 1
        ) / 2**53
        next_shard = (shard + 1) / uniform_sample
        return F.when(next_shard < num_shards, next_shard.cast("int")).otherwise(shard)

    return F.aggregate(
        F.array_repeat(F.lit(0), min(num_shards - 1, _MAX_JUMPS)), F.lit(0), jump
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` as ``shard=N`` partitions in a new ``output_dir`` and return the written rows.

    Rows are sharded by ``doc_id`` only, so identical texts are distributed like any others and all
    rows with a null ID go to one shard. Every row is written in full, regardless of its text and
    including duplicates. The order is deterministic for the same rows and arguments, unless the
    duplicates of one row exceed the bucket size. An empty input produces no shards.

    Adds ``shard``, ``bucket`` and ``bucket_slot``. The returned DataFrame also has ``slot``, from
    ``with_shard_positions``.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = docs.select(
        jump_consistent_hash(F.col("doc_id"), num_shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed), *hashable_columns(docs)).alias("ticket"),
        record_size().alias("bytes"),
        F.struct("*").alias("row"),
    )
    total_bytes = F.sum("bytes").alias("bytes")
    key_stats = stage(
        records.groupBy("shard", "ticket").agg(total_bytes, F.count("*").alias("rows"))
    )
    max_shard_bytes = (
        key_stats.groupBy("shard").agg(total_bytes).agg(F.max("bytes")).first()[0]
    )
    buckets_per_shard = math.ceil((max_shard_bytes or 1) / bucket_bytes)

    skewed_keys = stage(
        key_stats.where((F.col("rows") > 1) & (F.col("bytes") > bucket_bytes))
    )
    partitioned = (
        _salt_heavy_duplicates(records, skewed_keys)
        .select(
            (F.col("shard") * buckets_per_shard + F.pmod("ticket", buckets_per_shard))
            .cast("int")
            .alias("pile"),
            F.struct("ticket", "row").alias("record"),
        )
        .repartitionById(num_shards * buckets_per_shard, "pile")
    )

    # Arrival order is nondeterministic, so sort the records before F.shuffle, which Spark reseeds
    # per partition. Each bucket is one partition, so a retried task writes the same output.
    sorted_records = F.array_sort(F.collect_list("record"), _compare_shuffle_keys)
    buckets = partitioned.groupBy("pile").agg(sorted_records.alias("records"))
    shuffled = buckets.select("pile", F.shuffle("records", seed).alias("records"))
    exploded = shuffled.select("pile", F.posexplode("records").alias("place", "record"))

    position_cols = {
        "shard": (F.col("pile") / buckets_per_shard).cast("int"),
        "bucket": F.col("pile") % buckets_per_shard,
        "bucket_slot": F.col("place"),
    }
    output_df = exploded.select(
        *(
            F.col("record.row")[name].alias(name)
            for name in docs.drop(*position_cols).columns
        ),
        *(column.alias(name) for name, column in position_cols.items()),
    )
    output_df.sortWithinPartitions(*position_cols).write.partitionBy("shard").parquet(
        output_dir
    )
    return with_shard_positions(
        docs.sparkSession.read.schema(output_df.schema).parquet(output_dir)
    )


def with_shard_positions(records: DataFrame) -> DataFrame:
    """Add ``slot``, the contiguous zero-based position of each stored record within its shard."""
    bucket_sizes = records.groupBy("shard", "bucket").count()
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    bucket_offsets = stage(
        bucket_sizes.select(
            "shard", "bucket", (running_total - F.col("count")).alias("slot")
        )
    )
    joined = left_join_null_safe(
        records, bucket_offsets, {name: F.col(name) for name in ("shard", "bucket")}
    )
    return joined.withColumn("slot", F.col("slot") + F.col("bucket_slot"))


def _salt_heavy_duplicates(records: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt the shuffle key (``ticket``) of rows whose duplicates would overflow a single bucket.

    Duplicates are numbered after sorting, so a retried task generates the same keys.
    """
    if skewed_keys.isEmpty():
        return records
    skewed, non_skewed = (
        lookup(records, skewed_keys, "ticket", how)
        for how in ("left_semi", "left_anti")
    )
    salted_key = F.xxhash64("ticket", F.monotonically_increasing_id())
    return non_skewed.unionByName(
        skewed.sortWithinPartitions("ticket").withColumn("ticket", salted_key)
    )


def _compare_shuffle_keys(a: Column, b: Column) -> Column:
    return (
        F.when(a["ticket"] < b["ticket"], -1)
        .when(a["ticket"] > b["ticket"], 1)
        .otherwise(0)
    )
