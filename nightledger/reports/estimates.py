"""Sketch-based estimates with known error bounds, for inputs too large to aggregate exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import month_id
from nightledger.functions.money import PRICE_TYPE
from nightledger.functions.parsing import known_number
from nightledger.operators.lookup import lookup
from nightledger.plans.cleaning import (
    MEDIAN_FILL_COLUMNS,
    NIGHT_PRICE,
    Cleaner,
    filter_valid_dates,
    filter_valid_prices,
)
from nightledger.plans.market import Market, RawMarket
from nightledger.reports.dashboards import ALL_LABEL
from nightledger.runtime import stage
from nightledger.schemas import AREA_GROUP

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_CHUNK_SIZE = 1000


def estimate_imputation_medians(cleaner: Cleaner, accuracy: int = 5000) -> DataFrame:
    """Estimate each imputation median with a relative rank error of at most ``1 / accuracy``.

    Sketches need one pass over the listings, whereas exact medians need several. Nightly prices
    have low cardinality, so counting them is both cheaper than sketching and exact.
    """

    def build_report_row(name: str, value_count: Column, estimate: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            value_count.cast("bigint").alias("known_values"),
            estimate.cast("double").alias("median_estimate"),
        )

    report_rows = [
        build_report_row(
            name, F.count(values), F.percentile_approx(values, 0.5, accuracy)
        )
        for name, values in zip(
            MEDIAN_FILL_COLUMNS, map(known_number, MEDIAN_FILL_COLUMNS)
        )
    ]
    median_price, _, price_count = cleaner.middles([NIGHT_PRICE])[NIGHT_PRICE] or (
        None,
        None,
        0,
    )
    report_rows.append(
        build_report_row(NIGHT_PRICE, F.lit(price_count), F.lit(median_price))
    )
    return (
        cleaner.raw["listings"]
        .agg(F.array(*report_rows).alias("lines"))
        .select(F.inline("lines"))
    )


def estimate_price_quantiles(market: RawMarket, accuracy: int = 1000) -> DataFrame:
    """Estimate asking price quantiles by area and month, within ``1 / accuracy`` in rank.

    Nights are pre-aggregated to counts by listing, month and price before the join to listings,
    with large counts split into chunks. The counts are exploded back into rows only to feed the
    sketches.
    """
    month = month_id(F.col("date")).alias("month_id")
    count = F.col("count")
    priced_nights = filter_valid_dates(market.raw["calendar"].dropna(subset="price"))
    counts = filter_valid_prices(
        priced_nights.groupBy("listing_id", month, "price").count()
    )
    chunks = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_CHUNK_SIZE)))
    )
    chunks = stage(
        chunks.withColumn("count", F.least(count - F.col("first"), F.lit(_CHUNK_SIZE)))
    )

    prices = F.explode(F.array_repeat(F.col("price").cast("double"), count.cast("int")))
    quantiles = F.percentile_approx("price", list(PRICE_QUANTILES.values()), accuracy)
    # Spark uses sort-based aggregation for many sketches, and a hash sorts faster than a string.
    sort_key = F.xxhash64(AREA_GROUP, "month_id").alias("sort_key")
    return (
        lookup(chunks, market.listings(AREA_GROUP), "listing_id", "inner")
        .withColumn("price", prices)
        .groupBy(sort_key, AREA_GROUP, "month_id")
        .agg(
            F.count("*").alias("nights"),
            *(
                quantiles[i].cast(PRICE_TYPE).alias(name)
                for i, name in enumerate(PRICE_QUANTILES)
            ),
        )
        .drop("sort_key")
    )


def booked_listings(market: Market, precision_bits: int = 15) -> DataFrame:
    """Estimate the distinct listings with a booked night by area and month, with subtotals.

    Builds one HyperLogLog sketch per area and month and merges them for subtotals. At the default
    precision the standard error is 0.6%, and counts up to a few thousand are nearly exact.
    """
    keys = [AREA_GROUP, "month_id"]
    booked_nights = F.sum("booked_nights").alias("booked_nights")
    sketches = (
        market.night_totals(["listing_id", *keys], money=False)
        .where("booked_nights > 0")
        .groupBy(*keys)
        .agg(
            booked_nights,
            F.hll_sketch_agg("listing_id", precision_bits).alias("sketch"),
        )
    )
    level_names = F.lit(["group_month", "group", "month", "total"])
    totals = sketches.cube(*keys).agg(
        F.get(level_names, F.grouping_id().cast("int")).alias("level"),
        booked_nights,
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("booked_listings"),
    )
    labelled_totals = totals.fillna({AREA_GROUP: ALL_LABEL, "month_id": 0})
    return labelled_totals.select("level", *keys, "booked_nights", "booked_listings")
