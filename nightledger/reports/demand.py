"""Demand over time: revenue growth, unavailable periods, reviews and booking lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked, is_available
from nightledger.functions.dates import month_id
from nightledger.functions.money import ratio
from nightledger.operators.day_runs import build_day_masks, find_marked_runs
from nightledger.operators.shares import with_share
from nightledger.operators.sorted_rows import RangePartitionedRows
from nightledger.plans.cleaning import filter_valid_dates
from nightledger.plans.market import Market
from nightledger.plans.measures import evaluate_measures
from nightledger.schemas import AREA_GROUP, UPDATE_ORDER_COLUMNS


def compute_area_revenue_growth(market: Market) -> DataFrame:
    """Compute each area's month-over-month revenue growth and monthly market share."""
    monthly = evaluate_measures(
        market, ["estimated_revenue"], [AREA_GROUP, "month_start"]
    )
    shares = with_share(monthly, "market_share", "estimated_revenue", ["month_start"])
    area_window = Window.partitionBy(AREA_GROUP).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(area_window) == F.add_months(
        "month_start", -1
    )
    previous_revenue = F.when(
        is_consecutive_month, F.lag("estimated_revenue").over(area_window)
    )
    return shares.select(
        AREA_GROUP,
        month_id(F.col("month_start")).alias("month_id"),
        "estimated_revenue",
        previous_revenue.alias("previous_revenue"),
        ratio(F.col("estimated_revenue"), previous_revenue).alias("growth_ratio"),
        "market_share",
    )


def find_unavailable_periods(calendar: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive unavailable dates for each listing ID.

    ``open_both_ends`` is false if the day before or after a run is missing from the calendar, in
    which case the actual run may be longer than reported.
    """
    masks = build_day_masks(
        filter_valid_dates(calendar.dropna(subset="listing_id")),
        "listing_id",
        is_booked(),
    )
    runs = find_marked_runs(masks, "listing_id")
    return runs.withColumnsRenamed({"days": "nights", "enclosed": "open_both_ends"})


def compute_review_activity(market: Market, reviews: DataFrame) -> DataFrame:
    """Count reviews, reviewed listings and first-time reviewed listings by area and month."""
    first_month = F.min("month_id").over(Window.partitionBy("listing_id"))
    cumulative_listings = F.sum("new_listings").over(
        Window.partitionBy(AREA_GROUP).orderBy("month_id")
    )
    return (
        filter_valid_dates(reviews.dropna(subset=["listing_id", "id"]))
        .groupBy("listing_id", month_id(F.col("date")).alias("month_id"))
        .count()
        .withColumn("is_first", F.col("month_id") == first_month)
        .join(market.listings(AREA_GROUP), "listing_id")
        .groupBy(AREA_GROUP, "month_id")
        .agg(
            F.sum("count").alias("review_count"),
            F.count("*").alias("reviewed_listings"),
            F.count_if("is_first").alias("new_listings"),
        )
        .withColumn("listings_so_far", cumulative_listings)
    )


def detect_availability_changes(updates: DataFrame) -> DataFrame:
    """Return the updates where a night changed from available to ``booked`` or vice versa.

    A redelivered update sorts next to the original and has the same status, so duplicates do not
    produce extra changes.
    """
    night_keys = ["listing_id", "date"]
    valid_updates = filter_valid_dates(
        updates.dropna(subset="listing_id").where(is_available() | is_booked())
    )
    statuses = valid_updates.select(
        *night_keys, *UPDATE_ORDER_COLUMNS, is_booked().alias("booked")
    )
    sorted_statuses = RangePartitionedRows.of(
        statuses, [*night_keys, *UPDATE_ORDER_COLUMNS]
    )
    lagged_df = sorted_statuses.with_previous(
        "before", ["booked"], within=night_keys
    ).rows
    return lagged_df.where(F.col("booked") != F.col("before.booked")).drop("before")


def compute_booking_pickup(updates: DataFrame) -> DataFrame:
    """Count booked and released nights by stay month and lead time in whole weeks."""
    lead_days = F.datediff("date", F.col("scraped_at").cast("date"))
    pickups = F.count_if("booked")
    releases = F.count_if(~F.col("booked"))
    return (
        detect_availability_changes(updates)
        .groupBy(
            month_id(F.col("date")).alias("month_id"),
            F.floor(lead_days / 7).cast("int").alias("lead_weeks"),
        )
        .agg(
            pickups.alias("pickups"),
            releases.alias("releases"),
            (pickups - releases).alias("net_pickups"),
        )
    )
