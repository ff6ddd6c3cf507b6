"""Share of total, computed with an aggregate and a join instead of a whole-group window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.money import ratio
from nightledger.operators.lookup import lookup
from nightledger.runtime import stage


def with_share(
    df: DataFrame, output_col: str, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's share of its group's ``value_col`` total, or null if the total is 0."""
    df = stage(df)
    totals_df = df.groupBy(*within).agg(F.sum(value_col).alias("_total"))
    if within:
        with_total_df = lookup(df, stage(totals_df), within)
    else:
        with_total_df = df.withColumn("_total", totals_df.scalar())
    return with_total_df.select(
        *df.columns, ratio(F.col(value_col), F.col("_total")).alias(output_col)
    )
