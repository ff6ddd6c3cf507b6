"""Report entry points that query a directory of raw input tables directly."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.plans.cleaning import Cleaner
from nightledger.plans.market import RawMarket, WarehouseMarket
from nightledger.plans.measures import MEASURES, evaluate_measures
from nightledger.plans.star import LazyWarehouseTables
from nightledger.plans.to_date import compute_running_revenue, compute_revenue_to_date
from nightledger.reports import dashboards, demand, estimates, maps, prices, questions
from nightledger.runtime import map_concurrently, stage
from nightledger.schemas import AREA_GROUP
from nightledger.sources.tables import InputTableCatalog, read_table


def measure_query(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "quarter", "room_type", AREA_GROUP),
    slicers: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Evaluate ``measures`` (all by default), grouped by ``by`` and filtered by ``slicers``."""
    return evaluate_measures(
        RawMarket.in_folder(spark, data_dir).sliced(**slicers or {}), measures, by
    )


def saved_question_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all saved questions in one long-format table, building the warehouse only once."""
    raw_tables = InputTableCatalog(spark, data_dir)
    warehouse_tables = LazyWarehouseTables(Cleaner(raw_tables))
    market = WarehouseMarket(
        map_concurrently(
            spark, warehouse_tables, lambda table: stage(warehouse_tables[table])
        )
    )
    return questions.answer_questions(market, raw_tables["measure_questions"])


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven market-wide KPIs for the overview cards."""
    return dashboards.overview_kpis(RawMarket.in_folder(spark, data_dir))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking rate, price and estimated revenue by month and room type."""
    return dashboards.market_report(RawMarket.in_folder(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main measures by month, room type and area, with all subtotals."""
    return dashboards.measure_cube(RawMarket.in_folder(spark, data_dir))


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with month-, quarter- and year-to-date totals."""
    return compute_running_revenue(
        RawMarket.in_folder(spark, data_dir).night_totals(["date"]), [], "date"
    )


def listing_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue by listing and month."""
    return compute_revenue_to_date(
        RawMarket.in_folder(spark, data_dir), ["listing_id", "month_id"]
    )


def area_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's month-, quarter- and year-to-date revenue for every calendar date."""
    return compute_revenue_to_date(
        RawMarket.in_folder(spark, data_dir), [AREA_GROUP, "date"]
    )


def period_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, available and booked nights and revenue by day, week, month, quarter and year."""
    return dashboards.period_trend(RawMarket.in_folder(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily time series of estimated revenue and booking rate."""
    return dashboards.daily_trend(RawMarket.in_folder(spark, data_dir))


def month_name_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, booking rate and availability rate by month of the year."""
    return dashboards.month_name_summary(RawMarket.in_folder(spark, data_dir))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked nights and estimated revenue by day of the week."""
    return dashboards.revenue_by_weekday(RawMarket.in_folder(spark, data_dir))


def booking_rate_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booking rate as a weekday-by-month pivot table."""
    return dashboards.booking_rate_heatmap(RawMarket.in_folder(spark, data_dir))


def booked_nights_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked nights as a weekday-by-month pivot table."""
    return dashboards.booked_nights_heatmap(RawMarket.in_folder(spark, data_dir))


def top_neighbourhoods_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten neighbourhoods with the highest average nightly price."""
    return dashboards.top_neighbourhoods_by_price(RawMarket.in_folder(spark, data_dir))


def top_listings_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten listings with the highest estimated revenue."""
    return dashboards.top_listings_by_revenue(RawMarket.in_folder(spark, data_dir))


def top_listings_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top ten listings by revenue, with their share of the area total."""
    return dashboards.top_listings_per_area(RawMarket.in_folder(spark, data_dir))


def top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every neighbourhood by price, unavailable nights and revenue."""
    return dashboards.top_areas(RawMarket.in_folder(spark, data_dir))


def listings_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and market share of each room type."""
    return dashboards.listings_by_room_type(RawMarket.in_folder(spark, data_dir))


def room_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings, price, bookings, availability and revenue by room type."""
    return dashboards.room_type_summary(RawMarket.in_folder(spark, data_dir))


def area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listings, price, booking rate and revenue by neighbourhood group."""
    return dashboards.area_summary(RawMarket.in_folder(spark, data_dir))


def area_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down from group to neighbourhood, with subtotals and a grand total."""
    return dashboards.area_matrix(RawMarket.in_folder(spark, data_dir))


def listing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing count, price, booking rate and revenue by coordinate."""
    return dashboards.listing_map(RawMarket.in_folder(spark, data_dir))


def price_vs_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's room type, price and review score."""
    return dashboards.price_vs_review_score(RawMarket.in_folder(spark, data_dir))


def host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portfolio size, price, review score, reviews and booking rate by host."""
    return dashboards.host_profile(RawMarket.in_folder(spark, data_dir))


def property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, review score, reviews and booking rate by property type and by guest capacity."""
    return dashboards.property_profile(RawMarket.in_folder(spark, data_dir))


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate listing size, minimum stay and reviews with price and booking rate."""
    raw_tables = InputTableCatalog(spark, data_dir)
    return prices.attribute_correlations(raw_tables["listings"], raw_tables["calendar"])


def area_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles of nightly prices by area and room type."""
    return prices.compute_price_distribution(RawMarket.in_folder(spark, data_dir))


def weekend_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekend price premium by area and room type."""
    return prices.compute_weekend_premium(RawMarket.in_folder(spark, data_dir))


def area_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's month-over-month revenue growth and market share."""
    return demand.compute_area_revenue_growth(RawMarket.in_folder(spark, data_dir))


def unavailable_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive unavailable nights per listing, to distinguish stays from long closures."""
    return demand.find_unavailable_periods(read_table(spark, data_dir, "calendar"))


def review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and newly reviewed listings by area and month."""
    market = RawMarket.in_folder(spark, data_dir)
    return demand.compute_review_activity(market, market.raw["reviews"])


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead times for nights being booked or released, from successive calendar updates."""
    return demand.compute_booking_pickup(
        read_table(spark, data_dir, "calendar_updates")
    )


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate map measures by grid cell at three zoom levels."""
    return maps.aggregate_grid_cells(RawMarket.in_folder(spark, data_dir))


def nearby_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with others of the same room type within 250 metres."""
    return maps.compare_nearby_prices(read_table(spark, data_dir, "listings"))


def listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into connected components, linking those at most 100 metres apart."""
    return maps.find_listing_clusters(read_table(spark, data_dir, "listings"))


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputation medians: five with bounded rank error, plus the exact nightly price median."""
    return estimates.estimate_imputation_medians(
        Cleaner(InputTableCatalog(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles by area and month, with bounded rank error."""
    return estimates.estimate_price_quantiles(RawMarket.in_folder(spark, data_dir))


def approx_booked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of booked listings by area and month, with subtotals."""
    return estimates.booked_listings(RawMarket.in_folder(spark, data_dir))
