"""Entry points that run each stream over a folder of input tables and return its stored result.

Each stream writes to ``output_dir``, which defaults to a new folder in the cluster's shared
storage. Rerunning with the same ``output_dir`` resumes from the checkpoint, reading only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.runtime import generate_run_path
from nightledger.sources.tables import read_table, stream_table
from nightledger.streaming.area_activity import AreaActivityStream
from nightledger.streaming.fact_ingest import FactIngestStream
from nightledger.streaming.night_state import NightStateStream
from nightledger.streaming.review_totals import ReviewTotalsStream


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append calendar rows to the fact table or quarantine; return counts by month and outcome."""
    listings_df = read_table(spark, data_dir, "listings")
    stream = FactIngestStream(
        spark, output_dir or generate_run_path(spark, "ingest"), listings_df
    )
    stream.catch_up(stream_table(spark, data_dir, "calendar"))
    return stream.read()


def stream_night_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each night's current availability, current price and last known price."""
    stream = NightStateStream(spark, output_dir or generate_run_path(spark, "nights"))
    stream.catch_up(stream_table(spark, data_dir, "calendar_updates"))
    return stream.read()


def stream_daily_area_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count timely, booked and late calendar updates by area and scrape date."""
    listings_df = read_table(spark, data_dir, "listings")
    stream = AreaActivityStream(
        spark, output_dir or generate_run_path(spark, "activity"), listings_df
    )
    stream.catch_up(stream_table(spark, data_dir, "calendar_updates"))
    return stream.read()


def stream_review_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each listing's distinct review count and first and last review dates."""
    stream = ReviewTotalsStream(
        spark, output_dir or generate_run_path(spark, "reviews")
    )
    stream.catch_up(stream_table(spark, data_dir, "reviews"))
    return stream.read()
