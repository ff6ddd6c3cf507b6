"""Audits that detect data quality issues in the raw input and measure their impact on results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked
from nightledger.functions.dates import month_id
from nightledger.functions.money import TOTAL_TYPE, ratio, sum_cents, to_cents
from nightledger.functions.parsing import (
    prevent_filter_pushdown,
    readable_amount,
    valid_date,
)
from nightledger.operators.day_runs import build_day_masks, find_marked_runs
from nightledger.plans.cleaning import Cleaner, filter_valid_dates
from nightledger.runtime import union_all
from nightledger.schemas import MARKET_TABLES
from nightledger.sources.raw_csv import split_records

_PARSED_COLUMNS = {
    "listings": ["price"],
    "calendar": ["price", "date"],
    "reviews": ["date"],
}


def audit_files(files: DataFrame) -> DataFrame:
    """Report the record count, ragged records, missing columns and missing values per file."""
    required_columns = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.lit(sorted(columns)))
            for kind, columns in MARKET_TABLES.items()
        ),
        F.array(),
    )
    null_count = F.when(
        F.col("position").isNotNull(), F.size(F.filter("cells", F.isnull))
    )
    missing_columns = F.filter(
        required_columns, lambda _, index: F.col("places")[index] < 0
    )
    return (
        split_records(files, required_columns)
        .groupBy("file_id", "file_path", "kind", "places")
        .agg(
            F.count("position").alias("records"),
            F.count_if("ragged").alias("ragged_records"),
            F.array_join(missing_columns, ",").alias("absent_columns"),
            F.zeroifnull(F.sum(null_count)).alias("missing_values"),
        )
        .drop("places")
    )


def count_unparseable_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each raw price or date string that cleaning converts to null."""
    raw_values = union_all(
        raw_tables[table]
        .unpivot([], columns, "column_name", "raw_value")
        .select(F.lit(table).alias("table_name"), "*")
        for table, columns in _PARSED_COLUMNS.items()
    )
    counts = (
        raw_values.dropna()
        .groupBy(*raw_values.columns)
        .agg(F.count("*").alias("row_count"))
    )
    is_unparseable = F.when(
        F.col("column_name") == "price", readable_amount("raw_value").isNull()
    ).otherwise(valid_date("raw_value").isNull())
    return (
        counts.withColumn("lost", prevent_filter_pushdown(is_unparseable))
        .where("lost")
        .drop("lost")
    )


def measure_calendar_coverage(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Report each listing's calendar date range, duplicate rows, missing days and longest gap."""
    listing_window = Window.partitionBy("listing_id")
    masks = build_day_masks(
        filter_valid_dates(calendar.dropna(subset="listing_id")),
        "listing_id",
        F.lit(True),
    )
    runs = find_marked_runs(
        masks.withColumn("rows", F.sum("block_rows").over(listing_window)), "listing_id"
    )
    previous_end = F.lag("last_date").over(listing_window.orderBy("first_date"))
    coverage = (
        runs.withColumn("gap", F.datediff("first_date", previous_end) - 1)
        .groupBy("listing_id")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("days").alias("covered_days"),
            (F.max("rows") - F.sum("days")).alias("surplus_rows"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").cast("bigint").alias("longest_gap_days"),
        )
    )
    listing_ids = listings.select(F.col("id").alias("listing_id"))
    return listing_ids.join(coverage, "listing_id", "left").fillna(0)


def reconcile_reviews(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare reported and actual review counts for every listing ID in either table."""
    actual_counts = (
        reviews.dropna(subset="listing_id")
        .groupBy("listing_id")
        .agg(
            F.count("id").alias("actual_review_count"),
            F.count_distinct("id").alias("distinct_reviews"),
        )
    )
    reported_counts = listings.select(
        F.col("id").alias("listing_id"),
        F.coalesce("number_of_reviews", F.lit(0)).cast("bigint").alias("shown_reviews"),
    )
    difference = F.col("actual_review_count") - F.col("shown_reviews")
    status = (
        F.when(difference == 0, "match")
        .when(difference < 0, "fewer_delivered")
        .when(difference > 0, "more_delivered")
        .otherwise("unknown_listing")
    )
    return (
        reported_counts.join(actual_counts, "listing_id", "full")
        .fillna(0, ["actual_review_count", "distinct_reviews"])
        .withColumns({"difference": difference, "status": status})
    )


def compute_revenue_by_price_source(cleaner: Cleaner) -> DataFrame:
    """Compute revenue by month and price source, and the portion with null availability."""
    nights = cleaner.priced(cleaner.raw["calendar"]).withColumn(
        "cents", to_cents(F.col("price"))
    )
    cents = F.zeroifnull("cents")
    daily = nights.groupBy("date", "price_source").agg(
        F.count("*").alias("nights"),
        F.count_if(is_booked()).alias("booked_nights"),
        sum_cents(F.when(is_booked(), cents).otherwise(0)).alias("estimated_revenue"),
        sum_cents(F.when(F.col("available").isNull(), cents).otherwise(0)).alias(
            "assumed_revenue"
        ),
    )
    monthly = (
        filter_valid_dates(daily)
        .groupBy(month_id(F.col("date")).alias("month_id"), "price_source")
        .agg(
            *(F.sum(name).alias(name) for name in ("nights", "booked_nights")),
            *(
                F.sum(name).cast(TOTAL_TYPE).alias(name)
                for name in ("estimated_revenue", "assumed_revenue")
            ),
        )
    )
    revenue = F.col("estimated_revenue")
    month_total = F.sum(revenue).over(Window.partitionBy("month_id"))
    return monthly.withColumn("revenue_share", ratio(revenue, month_total))
