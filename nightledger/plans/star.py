"""Build the warehouse tables: a fact table of listing nights and its four dimensions.

    dim_date <- fact_availability -> dim_listing -> dim_location
                                                 -> dim_room_type

The builders keep all rows, valid or not; the load step rejects invalid ones. Room type and
location surrogate keys are assigned in sort order, so the tables are always rebuilt together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.availability import availability_flags, night_revenue
from nightledger.functions.dates import DATE_ATTRIBUTES, date_id
from nightledger.functions.parsing import valid_date
from nightledger.operators.lookup import lookup
from nightledger.operators.ranking import with_surrogate_key
from nightledger.plans.cleaning import MEDIAN_FILL_COLUMNS, Cleaner, filter_valid_dates
from nightledger.runtime import run_concurrently, map_concurrently, stage
from nightledger.schemas import (
    AREA_GROUP,
    DIM_DATE,
    DIM_LISTING,
    DIM_LOCATION,
    DIM_ROOM_TYPE,
    FACT_AVAILABILITY,
    NEIGHBOURHOOD,
    Table,
)

LOCATION_COLUMNS = DIM_LOCATION.columns[1:]
LOCATION_SORT_COLUMNS = (
    AREA_GROUP,
    NEIGHBOURHOOD,
    "zipcode",
    "city",
    "state",
    "country",
    "latitude",
    "longitude",
)
REVIEW_SUMMARY_COLUMNS = (
    "actual_review_count",
    "first_review_date",
    "last_review_date",
)

_RAW_COLUMN_NAMES = {"listing_id": "id", "listing_name": "name"}


def get_distinct_calendar_dates(calendar: DataFrame) -> DataFrame:
    """Return the distinct valid dates. Each has one valid string form, so deduplicate before parsing."""
    return filter_valid_dates(calendar.select("date").distinct())


def date_dimension(calendar: DataFrame) -> DataFrame:
    """Build the date dimension with one row per calendar date. Missing dates are not filled in."""
    date_col = F.col("date")
    return get_distinct_calendar_dates(calendar).select(
        *(
            DATE_ATTRIBUTES[f.name](date_col).cast(f.spark_type).alias(f.name)
            for f in DIM_DATE.fields
        )
    )


def room_type_dimension(cleaner: Cleaner) -> DataFrame:
    """Build the room type dimension, keyed in code point order and staged so joins know its size."""
    room_types_df = cleaner.listings("room_type").distinct()
    return stage(with_surrogate_key(room_types_df, "room_type_id", ["room_type"]))


def build_location_dimension(cleaner: Cleaner) -> DataFrame:
    """Build the location dimension. It includes coordinates, so it has nearly one row per listing."""
    locations_df = cleaner.listings(*LOCATION_COLUMNS).distinct()
    return with_surrogate_key(locations_df, "location_id", LOCATION_SORT_COLUMNS)


def summarise_reviews(reviews_df: DataFrame) -> DataFrame:
    """Return each listing's count of non-null review ids and first and last valid review dates."""
    parsed_df = reviews_df.dropna(subset="listing_id").withColumn(
        "date", valid_date("date")
    )
    aggs = (F.count("id"), F.min("date"), F.max("date"))
    return parsed_df.groupBy("listing_id").agg(
        *(agg.alias(name) for name, agg in zip(REVIEW_SUMMARY_COLUMNS, aggs))
    )


def select_listing_attributes(cleaner: Cleaner, columns: Sequence[str]) -> DataFrame:
    """Select ``listing_id`` and cleaned attributes or review metrics, using warehouse column names."""
    output_columns = list(dict.fromkeys(["listing_id", *columns]))
    listing_columns = [
        name for name in output_columns if name not in REVIEW_SUMMARY_COLUMNS
    ]
    listings_df = cleaner.listings(
        *(_RAW_COLUMN_NAMES.get(name, name) for name in listing_columns)
    ).toDF(*listing_columns)
    if listing_columns == output_columns:
        return listings_df
    joined_df = listings_df.join(
        summarise_reviews(cleaner.raw["reviews"]), "listing_id", "left"
    )
    review_count = F.coalesce("actual_review_count", F.lit(0)).cast("int")
    return joined_df.withColumn("actual_review_count", review_count).select(
        *output_columns
    )


def build_listing_dimension(
    cleaner: Cleaner,
    room_types_df: DataFrame,
    locations_df: DataFrame,
    columns: Sequence[str] = tuple(DIM_LISTING.columns),
) -> DataFrame:
    """Build the listing dimension: one row per listing, with room type and location foreign keys."""
    attributes = [name for name in columns if name not in DIM_LISTING.parents]
    listings_df = select_listing_attributes(
        cleaner, [*attributes, "room_type", *LOCATION_COLUMNS]
    )
    # Struct equality is null-safe per field, so listings without coordinates still match a location.
    location_key = F.struct(*LOCATION_COLUMNS).alias("location")
    listings_df = listings_df.select(*attributes, "room_type", location_key)
    join_keys_df = cleaner.listings("room_type", *LOCATION_COLUMNS).select(
        "room_type", location_key
    )
    listings_df = lookup(
        listings_df,
        locations_df.select(location_key, "location_id"),
        "location",
        like=join_keys_df,
    )
    return lookup(listings_df, room_types_df, "room_type", like=join_keys_df).select(
        *columns
    )


def fact_rows(nights_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns and ``extra_columns`` from calendar rows with a parsed ``price``."""
    fact_df = select_fact_keys(nights_df, "price", *extra_columns).withColumn(
        "estimated_revenue", night_revenue()
    )
    return fact_df.select(*FACT_AVAILABILITY.columns, *extra_columns)


def select_fact_keys(calendar: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact keys, flags and ``extra_columns``. Requires no listings join or median."""
    return calendar.withColumn("date", valid_date("date")).select(
        "listing_id",
        date_id(F.col("date")).alias("date_id"),
        *extra_columns,
        *availability_flags(),
    )


def build_availability_fact(cleaner: Cleaner) -> DataFrame:
    """Build the fact table: one row per calendar row, with flags, price and estimated revenue."""
    return fact_rows(cleaner.priced(cleaner.raw["calendar"]))


class LazyWarehouseTables(Mapping[Table, DataFrame]):
    """Thread-safe mapping of the five warehouse tables in load order, each built on first access.

    A job that writes the tables concurrently can start on the fact table while surrogate keys are
    still being assigned. ``keys_only`` omits prices and attributes from the fact table and the
    listing dimension, which saves a calendar scan when only the keys need validating.
    """

    def __init__(self, cleaner: Cleaner, keys_only: bool = False):
        self._cleaner = cleaner
        self._keys_only = keys_only
        self._calendar = cleaner.raw["calendar"]
        self._builders = {
            DIM_DATE: partial(date_dimension, self._calendar),
            DIM_ROOM_TYPE: partial(room_type_dimension, cleaner),
            DIM_LOCATION: self._locations,
            DIM_LISTING: self._listings,
            FACT_AVAILABILITY: self._fact,
        }
        self._locks = {table: Lock() for table in self._builders}
        self._built: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        with self._locks[table]:
            if table not in self._built:
                self._built[table] = self._builders[table]()
        return self._built[table]

    def __iter__(self) -> Iterator[Table]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def _locations(self) -> DataFrame:
        # Compute the other listing medians in the same scans as the coordinate medians.
        self._cleaner.medians(() if self._keys_only else MEDIAN_FILL_COLUMNS)
        return build_location_dimension(self._cleaner)

    def _listings(self) -> DataFrame:
        tasks = [lambda: self[DIM_ROOM_TYPE], lambda: self[DIM_LOCATION]]
        columns = [*DIM_LISTING.key, *DIM_LISTING.parents]
        if not self._keys_only:
            tasks.append(self._cleaner.median_price)
            columns = DIM_LISTING.columns
        room_types_df, locations_df, *_ = run_concurrently(
            self._calendar.sparkSession, tasks
        )
        return build_listing_dimension(
            self._cleaner, room_types_df, locations_df, columns
        )

    def _fact(self) -> DataFrame:
        return (
            select_fact_keys(self._calendar)
            if self._keys_only
            else build_availability_fact(self._cleaner)
        )


def build_tables(cleaner: Cleaner, keys_only: bool = False) -> dict[Table, DataFrame]:
    """Build all tables in ``LazyWarehouseTables`` concurrently."""
    tables = LazyWarehouseTables(cleaner, keys_only)
    return map_concurrently(
        cleaner.raw["calendar"].sparkSession, tables, lambda table: tables[table]
    )
