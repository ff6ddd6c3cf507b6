"""Skew-tolerant lookup joins and aggregations that minimise shuffling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from nightledger.runtime import (
    materialize,
    estimate_partition_count,
    get_shuffle_partitions,
    union_all,
)

_SAMPLE_FRACTION = 0.01
_SPLITS_PER_PARTITION = 4
_BLOOM_FILTER_WORDS = 2**20


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per join key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. If ``lookup_df`` is within the
    session's broadcast threshold, Spark broadcasts it and ``df`` is not shuffled. Otherwise each
    hot key (including null) is salted in proportion to its row count, and only the lookup rows
    for hot keys are replicated, once per salt value.

    Hot keys come from ``counts`` (the join keys and their ``count``) if provided. Otherwise they
    are estimated from a sample, which affects partitioning but never the result. Pass ``like`` to
    sample a cheaper DataFrame with a similar key distribution instead of ``df``.

    With ``sized``, the join counts the rows to be shuffled and, if necessary, uses more than the
    session's shuffle partitions to keep each task's sort small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)

    if counts is None:
        counts = _sample_key_counts(df if like is None else like, keys)
    default_partitions = get_shuffle_partitions(df.sparkSession)
    num_partitions = (
        max(default_partitions, estimate_partition_count(df))
        if sized
        else default_partitions
    )
    hot_keys_df = F.broadcast(_find_hot_keys(counts, keys, num_partitions))

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = side_df.withColumn("_key_hash", F.xxhash64(*keys)).join(
            hot_keys_df, "_key_hash", "left"
        )
        tagged_df = tagged_df.select(*side_df.columns, salt.alias("_salt"))
        return (
            tagged_df.repartition(num_partitions, *keys, "_salt")
            if num_partitions > default_partitions
            else tagged_df
        )

    num_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = with_salt(df, _deterministic_salt(hashable_columns(df), num_salts))
    replicated_df = with_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``df`` by integer or string ``keys`` that are mostly unique but may be skewed.

    Map-side aggregation would not help most keys and would hold a task's entire input in memory,
    so it is used only for hot keys. The rest are first repartitioned into fixed-size partitions.
    """
    num_partitions = max(
        estimate_partition_count(df), df.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys_df = F.broadcast(
        _find_hot_keys(_sample_key_counts(df, keys), keys, num_partitions)
    )
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    hot_df, cold_df = (
        df.join(hot_keys_df, is_hot, how) for how in ("left_semi", "left_anti")
    )
    subsets = (hot_df, cold_df.repartition(num_partitions, *keys))
    return union_all(subset_df.groupBy(*keys).agg(*aggregates) for subset_df in subsets)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], negate: bool = False
) -> DataFrame:
    """Keep the rows of ``df`` whose keys may be in ``build_df``, without shuffling ``df``.

    The Bloom filter has a fixed size, so the broadcast is bounded. The false positive rate is about
    1% with three million keys in ``build_df`` and rises with the key count. With ``negate``, return
    the complement: rows whose keys are definitely not in ``build_df``.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, _BLOOM_FILTER_WORDS)
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_df = build_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(
        F.broadcast(bloom_df), might_contain, "left_anti" if negate else "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Catalyst's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    query_execution = df._jdf.queryExecution()
    threshold = (
        query_execution.sparkSession()
        .sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(query_execution.optimizedPlan().stats().sizeInBytes()) <= threshold


def hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can hash, excluding any that contain a map or variant type."""

    def is_hashable(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_hashable(field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return is_hashable(data_type.elementType)
        return not isinstance(data_type, MapType | VariantType)

    return [named(field.name) for field in df.schema if is_hashable(field.dataType)]


def named(name: str) -> Column:
    """Return a quoted column reference, so that ``name`` may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _deterministic_salt(columns: Sequence[Column], num_salts: Column) -> Column:
    """Return a salt below ``num_salts`` that also spreads duplicate rows from different partitions.

    The salt is independent of row order, so a retried task sends each row to the same partition.
    """
    return F.pmod(F.hash(*columns) % num_salts + F.spark_partition_id(), num_salts)


def _sample_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.select(*keys)
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
    )


def _find_hot_keys(
    counts: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the hash and salt count of each key that is too large for a single split.

    Key shares sum to one, so there are fewer hot keys than splits in the whole shuffle.
    """
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(share * _SPLITS_PER_PARTITION * num_partitions).cast("int")
    hot_keys_df = counts.withColumn("_pieces", num_salts).where(F.col("_pieces") > 1)
    by_hash = hot_keys_df.groupBy(F.xxhash64(*keys).alias("_key_hash"))
    return materialize(by_hash.agg(F.max("_pieces").alias("_pieces")))
