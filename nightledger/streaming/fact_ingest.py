"""Ingest incoming calendar rows into the fact table and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import sum_cents, to_cents
from nightledger.functions.parsing import readable_amount
from nightledger.operators.lookup import lookup
from nightledger.plans.cleaning import listing_prices
from nightledger.plans.star import fact_rows
from nightledger.schemas import CALENDAR_COLUMNS, FACT_AVAILABILITY, to_ddl
from nightledger.sources.layout import MONTH_COLUMN, add_month_column
from nightledger.sources.versions import ChangeLog
from nightledger.streaming.base import TableStream

ACCEPTED = "accepted"

_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Must exceed the number of outcomes, since Spark falls back to sorting once it hits this limit.
_MAX_FILE_WRITERS = 8

_OUTPUT_COLUMNS = {
    **FACT_AVAILABILITY.spark_types,
    "refused_row": f"STRUCT<{to_ddl(CALENDAR_COLUMNS)}>",
    "outcome": "STRING",
}


class FactIngestStream(TableStream):
    """Appends fact rows and quarantined rows in a single write, partitioned by outcome.

    A stream has no median for imputing prices, so each night needs its own or its listing's price.
    ``listings`` is only required to process new batches, not to read or compact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, listings: DataFrame | None = None
    ):
        super().__init__(folder)
        self._listings = listings
        self.table = ChangeLog(spark, f"{folder}/nights", _OUTPUT_COLUMNS, by="outcome")

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(*CALENDAR_COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prices_df = listing_prices(self._listings).withColumn("known", F.lit(True))
        enriched_df = lookup(batch_df, prices_df, "listing_id", sized=True).withColumns(
            {
                "as_sent": F.struct(*CALENDAR_COLUMNS),
                "price": F.coalesce(readable_amount("price"), "listing_price"),
            }
        )
        rejection_reason = (
            F.when(F.col("date_id").isNull(), "bad_date")
            .when(F.col("known").isNull(), "unknown_listing")
            .when(F.col("available_flag") == F.col("booked_flag"), "bad_flag")
            .when(F.col("price").isNull(), "no_price")
        )
        output_df = fact_rows(enriched_df, "known", "as_sent").withColumns(
            {
                "refused_row": F.when(rejection_reason.isNotNull(), F.col("as_sent")),
                "outcome": F.coalesce(rejection_reason, F.lit(ACCEPTED)),
            }
        )
        with _enable_concurrent_writers(output_df.sparkSession):
            self.table.write(output_df, batch_id)

    def compact(self) -> None:
        """Compact into files range-partitioned by date and listing, splitting skewed keys."""
        sort_columns = ("outcome", "date_id", "listing_id")

        def repartition_and_sort(df: DataFrame) -> DataFrame:
            partitioned_df = df.repartitionByRange(
                *sort_columns, F.spark_partition_id()
            )
            return partitioned_df.sortWithinPartitions(*sort_columns)

        self.table.compact(repartition_and_sort)

    def fact(self) -> DataFrame:
        accepted_df = self.table.read().where(F.col("outcome") == ACCEPTED)
        return accepted_df.select(*FACT_AVAILABILITY.columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected calendar rows as received, each with its ``outcome``."""
        rejected_df = self.table.read().where(F.col("outcome") != ACCEPTED)
        return rejected_df.select("refused_row.*", "outcome")

    def read(self) -> DataFrame:
        """Return row counts by month and outcome, with bookings and revenue for accepted rows."""
        is_accepted = F.col("outcome") == ACCEPTED
        revenue = sum_cents(to_cents(F.col("estimated_revenue")))
        return (
            add_month_column(self.table.read())
            .groupBy(MONTH_COLUMN, "outcome")
            .agg(
                F.count("*").alias("row_count"),
                F.when(is_accepted, F.sum("booked_flag")).alias("booked_nights"),
                F.when(is_accepted, revenue).alias("estimated_revenue"),
            )
        )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file writer open per outcome, avoiding a sort by outcome.

    A running stream has its own session, so the setting doesn't affect other jobs.
    """
    previous_value = spark.conf.get(_MAX_FILE_WRITERS_SETTING)
    spark.conf.set(_MAX_FILE_WRITERS_SETTING, _MAX_FILE_WRITERS)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_SETTING, previous_value)
