"""Helpers for adding columns to document DataFrames, regardless of their other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightledger.llm.arrays import to_struct_array
from nightledger.llm.words import iter_text_chunks
from nightledger.operators.lookup import lookup, named, apply_bloom_filter
from nightledger.runtime import union_all

T = TypeVar("T")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Convert text to valid UTF-8 bytes for Python workers; null becomes empty bytes."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).cast("binary").alias("text")


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    *input_cols: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow chunks of ``input_cols``.

    One input must be a ``to_utf8_bytes`` column. Only the inputs are serialised to Python.
    """
    output_type = StructType.fromDDL(schema)

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            for chunk in iter_text_chunks(batch):
                yield to_struct_array(**compute(chunk))

    # Mark the UDF nondeterministic so Spark runs it once rather than at each use of its result.
    result = F.arrow_udf(compute_chunks, output_type).asNondeterministic()(
        F.struct(*input_cols)
    )
    struct_col_name = output_type.names[0]
    output_cols = {name: F.col(struct_col_name)[name] for name in output_type.names}
    return df.withColumn(struct_col_name, result).withColumns(output_cols)


def left_join_null_safe(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    sparse: bool = False,
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must be unique on ``join_keys``.

    Null keys match each other, and skewed keys are split. Use ``sparse`` instead when few rows
    match and there is no hot key: a Bloom filter then lets unmatched rows bypass the shuffle.
    """
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    join_key = F.struct(*(value.alias(name) for name, value in join_keys.items()))
    left_df = df.select(join_key.alias("_key"), F.struct("*").alias("_row"))
    right_df = lookup_df.select(F.struct(*join_keys).alias("_key"), *value_cols)
    if sparse:
        candidates_df, unmatched_df = (
            apply_bloom_filter(left_df, right_df, ["_key"], negate)
            for negate in (False, True)
        )
        joined_df = union_all(
            [candidates_df.join(right_df, "_key", "left"), unmatched_df]
        )
    else:
        joined_df = lookup(left_df, right_df, "_key")
    passthrough_cols = df.drop(*map(named, value_cols)).columns
    return joined_df.select(
        *(F.col("_row")[name].alias(name) for name in passthrough_cols), *value_cols
    )


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast plain, bounded-size ``data``; the returned getter runs ``factory`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["data"])
        return state["built"]

    return get_or_create
