"""Partitioning and sort order for nightly rows, in place of database indexes on date and listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import month_of_date_id
from nightledger.runtime import estimate_partition_count, get_shuffle_partitions

MONTH_COLUMN = "month_id"


def add_month_column(fact_df: DataFrame) -> DataFrame:
    """Add the month partition column, derived from ``date_id``."""
    return fact_df.withColumn(MONTH_COLUMN, month_of_date_id(F.col("date_id")))


def repartition_by_month_and_listing(df: DataFrame, day: str = "date_id") -> DataFrame:
    """Range-partition and sort rows for a write partitioned by month.

    Each file covers its own range of listings, so a date lookup reads one directory and a listing
    lookup skips all but one file per month. To keep ranges balanced, a skewed listing is split by
    day, and a skewed day by source partition ID. The partition count grows beyond the session's
    shuffle partitions when needed, so the data sorted per task stays bounded as the table grows.
    """
    sort_keys = (MONTH_COLUMN, "listing_id", day)
    repartition_args = (*sort_keys, F.spark_partition_id())
    if (num_partitions := estimate_partition_count(df)) > get_shuffle_partitions(
        df.sparkSession
    ):
        repartition_args = (num_partitions, *repartition_args)
    return df.repartitionByRange(*repartition_args).sortWithinPartitions(*sort_keys)
