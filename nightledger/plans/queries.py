"""Queries that run the cleaning steps and build the warehouse tables from an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.availability import night_revenue
from nightledger.plans import star
from nightledger.plans.cleaning import (
    MEDIAN_FILL_COLUMNS,
    MEDIAN_SERIES,
    NIGHT_PRICE,
    Cleaner,
)
from nightledger.plans.market import RawMarket
from nightledger.runtime import union_all
from nightledger.schemas import AREA_GROUP, DIM_LISTING, NEIGHBOURHOOD
from nightledger.sources.tables import InputTableCatalog, read_table


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all calendar rows with parsed dates, imputed availability and prices, and the price source."""
    return Cleaner(InputTableCatalog(spark, data_dir)).calendar()


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with parsed prices and missing values imputed from defaults and medians."""
    return Cleaner(InputTableCatalog(spark, data_dir)).listings()


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six exact medians used for imputation, with known and missing value counts."""
    cleaner = Cleaner(InputTableCatalog(spark, data_dir))
    bounds = cleaner.middles(MEDIAN_SERIES)
    medians = cleaner.medians(MEDIAN_SERIES)

    def build_summary_struct(series_name: str) -> Column:
        known_count = F.lit(
            bounds[series_name].count if bounds[series_name] else 0
        ).cast("bigint")
        return F.struct(
            F.lit(series_name).alias("column_name"),
            known_count.alias("known_values"),
            (F.col("count") - known_count).alias("missing_values"),
            F.lit(medians[series_name]).cast("double").alias("median_value"),
        )

    return union_all(
        cleaner.raw[table]
        .groupBy()
        .count()
        .select(F.inline(F.array(*map(build_summary_struct, series_names))))
        for table, series_names in {
            "listings": MEDIAN_FILL_COLUMNS,
            "calendar": [NIGHT_PRICE],
        }.items()
    )


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and first and last review dates for each reviewed listing."""
    return star.summarise_reviews(read_table(spark, data_dir, "reviews"))


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per valid date in the calendar."""
    return star.date_dimension(read_table(spark, data_dir, "calendar"))


def build_dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the room type dimension, with surrogate keys assigned in sort order."""
    return star.room_type_dimension(Cleaner(InputTableCatalog(spark, data_dir)))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with dense surrogate keys assigned in sort order."""
    return star.build_location_dimension(Cleaner(InputTableCatalog(spark, data_dir)))


def build_dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing dimension: cleaned attributes, two foreign keys and the review summary."""
    return star.LazyWarehouseTables(Cleaner(InputTableCatalog(spark, data_dir)))[
        DIM_LISTING
    ]


def build_fact_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: one row per calendar row, with flags, price and estimated revenue."""
    return star.build_availability_fact(Cleaner(InputTableCatalog(spark, data_dir)))


def nights_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nights denormalised with date and listing attributes, for ad hoc analysis."""
    date_columns = ("date", "month_name", "day_name", "is_weekend")
    listing_columns = (
        "host_id",
        "property_type",
        "room_type",
        AREA_GROUP,
        NEIGHBOURHOOD,
        "zipcode",
    )
    market = RawMarket.in_folder(spark, data_dir).keeping_unmatched()
    nights_df = market.nights(*date_columns, *listing_columns).withColumnRenamed(
        "night_price", "price"
    )
    return nights_df.withColumn("estimated_revenue", night_revenue())
