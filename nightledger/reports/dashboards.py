"""Datasets for the four dashboard pages: overview, areas, room types and bookings.

Each dataset function takes a ``Market``, so it runs on raw tables or on the warehouse, with or
without slicer filters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import MONTH_NAMES
from nightledger.functions.geo import has_valid_coordinates
from nightledger.functions.money import TOTAL_TYPE
from nightledger.operators.ranking import top_n_per_group, with_min_rank
from nightledger.operators.shares import with_share
from nightledger.plans.market import Market
from nightledger.plans.measures import (
    cube,
    evaluate_measures,
    compute_partial_totals,
    build_rollup_levels,
    evaluate_from_partial_totals,
)
from nightledger.schemas import AREA_GROUP, DIM_LOCATION, NEIGHBOURHOOD

ALL_LABEL = "All"
AREA_MEASURES = (
    "listing_count",
    "average_daily_price",
    "booking_rate",
    "estimated_revenue",
)
MAIN_MEASURES = (
    "listing_count",
    "nights",
    "booking_rate",
    "average_daily_price",
    "estimated_revenue",
    "revenue_per_listing",
)
PROFILE_MEASURES = (
    "listing_count",
    "average_listing_price",
    "average_review_score",
    "total_reviews",
    "booking_rate",
)
COORDINATE_COLUMNS = ("latitude", "longitude")


def overview_kpis(market: Market) -> DataFrame:
    """Return the overview page's KPIs as a single row."""
    measures = [
        "listing_count",
        "available_nights",
        "unavailable_nights",
        "booking_rate",
        "availability_rate",
        "average_daily_price",
        "estimated_revenue",
        "revenue_per_listing",
        "average_listing_price",
        "average_review_score",
        "total_reviews",
    ]
    return evaluate_measures(market, measures)


def market_report(market: Market) -> DataFrame:
    """Return bookings, price and revenue by month and room type."""
    measures = [
        "nights",
        "booked_nights",
        "booking_rate",
        "average_daily_price",
        "estimated_revenue",
        "listing_count",
        "revenue_per_listing",
    ]
    return evaluate_measures(market, measures, ["year", "month", "room_type"])


def measure_cube(market: Market) -> DataFrame:
    """Return the main measures cubed over the three slicers, with subtotals labelled ``All``."""
    slicers = ["month_name", "room_type", AREA_GROUP]
    return evaluate_measures(market, MAIN_MEASURES, slicers, cube(*slicers)).fillna(
        ALL_LABEL, slicers
    )


def daily_trend(market: Market) -> DataFrame:
    """Return the booking rate and revenue for each date that has nights."""
    return evaluate_measures(
        market, ["nights", "booking_rate", "estimated_revenue"], ["date"]
    )


def period_trend(market: Market) -> DataFrame:
    """Return price, nights and revenue at five time grains, all rolled up from daily totals."""
    period_starts = {"day": F.col("date")}
    period_starts |= {
        grain: F.trunc("date", grain) for grain in ("week", "month", "quarter", "year")
    }
    periods = F.array(
        *(
            F.struct(F.lit(grain), start.alias("start"))
            for grain, start in period_starts.items()
        )
    )
    measures = [
        "average_daily_price",
        "available_nights",
        "unavailable_nights",
        "estimated_revenue",
    ]
    keys = ["grain", "period_start"]
    daily = compute_partial_totals(market, measures, ["date"])
    return evaluate_from_partial_totals(
        daily.select("*", F.inline(periods).alias(*keys)), measures, keys
    )


def month_name_summary(market: Market) -> DataFrame:
    """Return rates and revenue by month of the year, aggregated across years."""
    measures = ["booking_rate", "availability_rate", "estimated_revenue"]
    return evaluate_measures(market, measures, ["month", "month_name"])


def revenue_by_weekday(market: Market) -> DataFrame:
    """Return booked nights and revenue by day of the week."""
    return evaluate_measures(
        market, ["booked_nights", "estimated_revenue"], ["day_of_week", "day_name"]
    )


def booking_rate_heatmap(market: Market) -> DataFrame:
    """Pivot the booking rate to one row per weekday and one column per month."""
    return _build_heatmap(market, "booking_rate")


def booked_nights_heatmap(market: Market) -> DataFrame:
    """Pivot booked nights to one row per weekday and one column per month."""
    return _build_heatmap(market, "booked_nights")


def _build_heatmap(market: Market, measure: str) -> DataFrame:
    weekday_keys = ["day_of_week", "day_name"]
    cells = evaluate_measures(market, [measure], [*weekday_keys, "month_name"])
    pivoted = cells.groupBy(*weekday_keys).pivot("month_name", MONTH_NAMES).max(measure)
    return pivoted.withColumnsRenamed({name: name.lower() for name in MONTH_NAMES})


def listings_by_room_type(market: Market) -> DataFrame:
    """Return each room type's listing count and share of all listings."""
    counts = evaluate_measures(market, ["listing_count"], ["room_type"])
    return with_share(counts, "listing_share", "listing_count")


def room_type_summary(market: Market) -> DataFrame:
    """Return summary measures by room type, also used by the price vs. booking rate chart."""
    measures = [
        "listing_count",
        "average_daily_price",
        "unavailable_nights",
        "booking_rate",
        "availability_rate",
        "estimated_revenue",
    ]
    return evaluate_measures(market, measures, ["room_type"])


def price_vs_review_score(market: Market) -> DataFrame:
    """Return each listing's room type, advertised price and review score."""
    return market.listings("room_type", "price", "review_scores_rating")


def area_summary(market: Market) -> DataFrame:
    """Return the listing count, price, booking rate and revenue by neighbourhood group."""
    return evaluate_measures(market, AREA_MEASURES, [AREA_GROUP])


def area_matrix(market: Market) -> DataFrame:
    """Return area measures by neighbourhood, with group subtotals and a grand total."""
    keys = [AREA_GROUP, NEIGHBOURHOOD]
    level = F.col("level")
    level_name = (
        F.when(level == 0b00, "neighbourhood")
        .when(level == 0b01, "group")
        .otherwise("total")
    )
    matrix = evaluate_measures(market, AREA_MEASURES, keys, build_rollup_levels(*keys))
    return matrix.withColumn("level", level_name).fillna(ALL_LABEL, keys)


def listing_map(market: Market) -> DataFrame:
    """Return area measures per map point, excluding listings with invalid coordinates."""
    return evaluate_from_partial_totals(
        compute_map_totals(market), AREA_MEASURES, COORDINATE_COLUMNS
    )


def compute_map_totals(market: Market) -> DataFrame:
    """Compute partial totals per coordinate pair, cast to the warehouse's six decimal places."""
    totals = compute_partial_totals(market, AREA_MEASURES, COORDINATE_COLUMNS).where(
        has_valid_coordinates()
    )
    return totals.withColumns(
        {c: F.col(c).cast(DIM_LOCATION.spark_types[c]) for c in COORDINATE_COLUMNS}
    )


def top_neighbourhoods_by_price(market: Market, count: int = 10) -> DataFrame:
    """Return the top neighbourhoods by average daily price.

    Grouping is by name only, so neighbourhoods with the same name in different groups are merged.
    """
    prices = evaluate_measures(market, ["average_daily_price"], [NEIGHBOURHOOD])
    sort_order = [F.desc("average_daily_price"), F.asc(NEIGHBOURHOOD)]
    non_null_prices = prices.where(F.col("average_daily_price").isNotNull())
    return top_n_per_group(non_null_prices, "price_rank", sort_order, count).select(
        "price_rank", *prices.columns
    )


def top_listings_by_revenue(market: Market, count: int = 10) -> DataFrame:
    """Return the top listings by revenue. Names are joined only after the top N are selected."""
    measures = ["booked_nights", "estimated_revenue"]
    top_listings = top_n_per_group(
        evaluate_measures(market, measures, ["listing_id"]),
        "revenue_rank",
        _get_revenue_sort_order(),
        count,
    )
    listing_details = market.listings("listing_name", "room_type")
    return listing_details.join(top_listings, "listing_id").select(
        "revenue_rank", *listing_details.columns, *measures
    )


def top_listings_per_area(market: Market, count: int = 10) -> DataFrame:
    """Return each area's top listings by revenue, with their share of the area's total."""
    listing_revenue = evaluate_measures(
        market, ["estimated_revenue"], ["listing_id", AREA_GROUP]
    )
    shares = with_share(
        listing_revenue, "revenue_share", "estimated_revenue", [AREA_GROUP]
    )
    top_listings = top_n_per_group(
        shares, "revenue_rank", _get_revenue_sort_order(), count, within=[AREA_GROUP]
    )
    return top_listings.select(
        AREA_GROUP, "revenue_rank", *shares.drop(AREA_GROUP).columns
    )


def _get_revenue_sort_order() -> list[Column]:
    return [F.desc("estimated_revenue"), F.asc("listing_id")]


def top_areas(market: Market) -> DataFrame:
    """Rank every neighbourhood by price, unavailable nights and revenue. Ties share a rank."""
    rank_measures = {
        "price_rank": "average_daily_price",
        "nights_rank": "unavailable_nights",
        "revenue_rank": "estimated_revenue",
    }
    areas = evaluate_measures(
        market, list(rank_measures.values()), [AREA_GROUP, NEIGHBOURHOOD]
    )

    def build_score_struct(rank_name: str, measure: str) -> Column:
        # All three ranks share one sort: the double orders averages, the decimal exact totals.
        negated_value = -F.col(measure)
        score = F.struct(
            negated_value.cast("double").alias("near"),
            negated_value.cast(TOTAL_TYPE).alias("exact"),
        )
        return F.struct(F.lit(rank_name).alias("contest"), score.alias("score"))

    scores = areas.select(
        "*",
        F.inline(
            F.array(*(build_score_struct(*item) for item in rank_measures.items()))
        ),
    )
    ranked = with_min_rank(scores, "place", ["contest"], "score")
    rank_columns = [
        F.max(F.when(F.col("contest") == rank_name, F.col("place"))).alias(rank_name)
        for rank_name in rank_measures
    ]
    return ranked.groupBy(*areas.columns).agg(*rank_columns)


def host_profile(market: Market) -> DataFrame:
    """Return the listing count, price, review score, review count and booking rate per host."""
    return evaluate_measures(market, PROFILE_MEASURES, ["host_id"])


def property_profile(market: Market) -> DataFrame:
    """Return the profile measures by property type and by guest capacity, in a single pass."""
    attributes = ["property_type", "accommodates"]
    totals = compute_partial_totals(market, PROFILE_MEASURES, attributes)
    totals = totals.withColumn("accommodates", F.col("accommodates").cast("string"))
    total_columns = [column for column in totals.columns if column not in attributes]
    keys = ["attribute", "attribute_value"]
    return evaluate_from_partial_totals(
        totals.unpivot(total_columns, attributes, *keys), PROFILE_MEASURES, keys
    )


DATASETS: dict[str, Callable[[Market], DataFrame]] = {
    dataset.__name__: dataset
    for dataset in (
        overview_kpis,
        market_report,
        measure_cube,
        daily_trend,
        period_trend,
        month_name_summary,
        revenue_by_weekday,
        booking_rate_heatmap,
        booked_nights_heatmap,
        listings_by_room_type,
        room_type_summary,
        price_vs_review_score,
        area_summary,
        area_matrix,
        listing_map,
        top_neighbourhoods_by_price,
        top_listings_by_revenue,
        top_listings_per_area,
        top_areas,
        host_profile,
        property_profile,
    )
}
