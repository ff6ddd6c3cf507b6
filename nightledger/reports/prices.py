"""Price reports: distribution, weekend premium and correlations with listing attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked
from nightledger.functions.dates import DATE_ATTRIBUTES
from nightledger.functions.money import mean_amount, sum_cents, to_cents
from nightledger.functions.parsing import (
    known_number,
    prevent_filter_pushdown,
    readable_amount,
)
from nightledger.operators.lookup import lookup
from nightledger.operators.ranking import exact_quantiles, with_mean_rank
from nightledger.plans.cleaning import filter_valid_dates, filter_valid_prices
from nightledger.plans.market import RawMarket
from nightledger.runtime import stage
from nightledger.schemas import AREA_GROUP

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
CORRELATED_ATTRIBUTES = (
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
)
CORRELATED_TARGETS = ("price", "booking_rate")

_SEGMENT_COLUMNS = (AREA_GROUP, "room_type")


def compute_price_distribution(market: RawMarket) -> DataFrame:
    """Compute exact percentiles of nightly prices by area and room type.

    Nights are pre-aggregated by listing and price before any join, and only distinct prices are sorted.
    """
    night_counts = stage(
        market.raw["calendar"]
        .groupBy("listing_id", F.col("price").alias("own"))
        .count()
    )
    enriched_df = lookup(
        night_counts, market.listings(*_SEGMENT_COLUMNS, "price"), "listing_id", "inner"
    )
    priced_df = enriched_df.withColumn(
        "night_price",
        prevent_filter_pushdown(F.coalesce(readable_amount("own"), "price")),
    )
    price_counts = (
        priced_df.groupBy(*_SEGMENT_COLUMNS, "night_price")
        .agg(F.sum("count").alias("count"))
        .dropna()
    )
    total_nights = F.sum("count").alias("nights")
    return exact_quantiles(
        price_counts,
        _SEGMENT_COLUMNS,
        "night_price",
        PERCENTILES,
        F.col("count"),
        [total_nights],
    )


def compute_weekend_premium(market: RawMarket) -> DataFrame:
    """Compare each listing's weekend and weekday prices, then aggregate by area and room type.

    Only positive, host-set calendar prices are used, since imputed prices would mask the premium.
    """
    nightly_prices = filter_valid_dates(
        filter_valid_prices(market.raw["calendar"]).where("price > 0")
    ).select(
        "listing_id",
        DATE_ATTRIBUTES["is_weekend"](F.col("date")).alias("is_weekend"),
        to_cents(F.col("price")).alias("cents"),
    )

    def mean_price(is_weekend: int) -> Column:
        cents = F.when(F.col("is_weekend") == is_weekend, F.col("cents"))
        return mean_amount(sum_cents(cents), F.count(cents))

    ratios = (
        nightly_prices.groupBy("listing_id")
        .agg(mean_price(1).alias("weekend_price"), mean_price(0).alias("weekday_price"))
        .dropna()
        .withColumn("ratio", F.col("weekend_price") / F.col("weekday_price"))
        .join(market.listings(*_SEGMENT_COLUMNS), "listing_id")
    )
    aggregations = [
        F.count("*").alias("listing_count"),
        *(F.avg(name).alias(name) for name in ("weekend_price", "weekday_price")),
    ]
    return exact_quantiles(
        ratios, _SEGMENT_COLUMNS, "ratio", {"median_ratio": 0.5}, F.lit(1), aggregations
    )


def compute_listing_booking_rates(calendar: DataFrame) -> DataFrame:
    """Compute the fraction of unavailable calendar rows for each listing ID."""
    return calendar.groupBy("listing_id").agg(
        (F.count_if(is_booked()) / F.count("*")).alias("booking_rate")
    )


def attribute_correlations(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each raw attribute with price and with booking rate.

    Missing values are not imputed: each pair is ranked over the listings that have both values.
    Identical value pairs are pre-aggregated, so only distinct combinations are sorted.
    """
    listing_values = listings.select(
        F.col("id").alias("listing_id"),
        readable_amount("price").cast("double").alias("price"),
        *(known_number(name).alias(name) for name in CORRELATED_ATTRIBUTES),
    ).join(compute_listing_booking_rates(calendar), "listing_id", "left")
    pairs = [
        (attribute, target)
        for attribute in CORRELATED_ATTRIBUTES
        for target in CORRELATED_TARGETS
    ]
    stack_args = ", ".join(
        f"{pair_id}, {x}, {y}" for pair_id, (x, y) in enumerate(pairs)
    )
    group_keys = ["pair", "x", "y"]
    observations = (
        listing_values.selectExpr(f"stack({len(pairs)}, {stack_args})")
        .toDF(*group_keys)
        .dropna()
    )
    counts = observations.groupBy(*group_keys).count()
    exploded_df = counts.select(
        "*", F.posexplode(F.array("x", "y")).alias("side", "value")
    )

    weight = F.col("count")
    ranked_df = with_mean_rank(exploded_df, "rank", ["pair", "side"], "value", weight)
    ranked_df = ranked_df.groupBy(*group_keys, "count").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("rank"))).alias(f"rank_{side}")
            for side in (0, 1)
        )
    )

    def covariance(left_col: str, right_col: str) -> Column:
        mean_rank = (F.sum(weight) + 1) / 2
        return (
            F.sum(weight * F.col(left_col) * F.col(right_col)) / F.sum(weight)
            - mean_rank * mean_rank
        )

    stddev_product = F.sqrt(
        covariance("rank_0", "rank_0") * covariance("rank_1", "rank_1")
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlations = ranked_df.groupBy("pair").agg(
        F.sum(weight).alias("listing_count"),
        F.when(
            both_vary, F.try_divide(covariance("rank_0", "rank_1"), stddev_product)
        ).alias("spearman"),
    )
    values_sql = ", ".join(
        f"({pair_id}, '{x}', '{y}')" for pair_id, (x, y) in enumerate(pairs)
    )
    all_pairs_df = listings.sparkSession.sql(
        f"VALUES {values_sql} AS pairs(pair, attribute, target)"
    )
    return (
        all_pairs_df.join(correlations, "pair", "left")
        .fillna(0, "listing_count")
        .drop("pair")
    )
