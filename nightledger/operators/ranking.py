"""Row numbers, ranks, exact quantiles and top-N, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.operators.sorted_rows import RangePartitionedRows


def with_surrogate_key(
    df: DataFrame, output_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Add a gapless key starting at ``after + 1``, in ascending ``order_by`` order, nulls last."""
    null_flags = {f"_{column}_missing": F.col(column).isNull() for column in order_by}
    sort_cols = [column for pair in zip(null_flags, order_by) for column in pair]
    partitioned = RangePartitionedRows.of(df.withColumns(null_flags), sort_cols)
    numbered_df = partitioned.with_sum_before(output_col, F.lit(1)).rows
    return numbered_df.select(
        (F.col(output_col) + (after + 1)).cast("int").alias(output_col), *df.columns
    )


def with_min_rank(
    df: DataFrame, output_col: str, within: Sequence[str], value_col: str
) -> DataFrame:
    """Add the ascending rank of ``value_col`` within each group; ties get the minimum rank."""
    counted_df = _with_preceding_counts(df, within, value_col, F.lit(1)).rows
    rank = F.col("_before") - F.col("_tied_before") + 1
    return counted_df.select(*df.columns, rank.cast("int").alias(output_col))


def with_mean_rank(
    df: DataFrame,
    output_col: str,
    within: Sequence[str],
    value_col: str,
    weight: Column,
) -> DataFrame:
    """Add the rank of ``value_col``, averaging ties; ``weight`` is each row's frequency weight."""
    counted = _with_preceding_counts(df, within, value_col, weight)
    counted = counted.with_group_sum("_tied", weight, [*within, value_col]).rows
    rank = F.col("_before") - F.col("_tied_before") + (F.col("_tied") + 1) / 2
    return counted.select(*df.columns, rank.alias(output_col))


def _with_preceding_counts(
    df: DataFrame, within: Sequence[str], value_col: str, weight: Column
) -> RangePartitionedRows:
    return (
        RangePartitionedRows.of(df, [*within, value_col])
        .with_sum_before("_before", weight, within)
        .with_sum_before("_tied_before", weight, [*within, value_col])
    )


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    weight: Column,
    extra_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``extra_aggregates`` and the named, linearly interpolated quantiles per group.

    ``weight`` is each row's frequency weight. ``value_col`` must not contain nulls.
    """
    positions_df = (
        RangePartitionedRows.of(df, [*group_by, value_col])
        .with_sum_before("_before", weight, group_by)
        .with_group_sum("_size", weight, group_by)
        .rows
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("_before") <= position, F.col(value_col).cast("double"))
        )

    def quantile(probability: float) -> Column:
        position = (F.col("_size") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    quantiles = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return positions_df.groupBy(*group_by).agg(*extra_aggregates, *quantiles)


def top_n_per_group(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column],
    n: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark keeps only ``n`` rows per group in each input partition before the shuffle.
    """
    if not within:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order_by``; nulls count as oldest."""
    newest_first = [F.desc_nulls_last(column) for column in order_by]
    return top_n_per_group(df, "_age", newest_first, 1, within=keys).drop("_age")
