"""Reporting interface to listings and nights, backed by the raw tables or the warehouse.

Filters and groupings propagate in one direction, from a dimension to the nights. Grouping or
filtering by a listing attribute therefore excludes nights with no matching listing, doing so by a
date attribute excludes nights without a date, and date filters never apply to listings.
"""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.availability import FLAG_COLUMNS, availability_flags
from nightledger.functions.dates import (
    DATE_ATTRIBUTES,
    MONTHLY_ATTRIBUTES,
    date_attributes,
)
from nightledger.functions.money import TOTAL_TYPE, sum_cents, to_cents
from nightledger.functions.parsing import readable_amount, valid_date
from nightledger.operators.lookup import fits_broadcast, lookup
from nightledger.plans.cleaning import Cleaner, Home, filter_valid_dates
from nightledger.plans.star import (
    LOCATION_COLUMNS,
    get_distinct_calendar_dates,
    select_listing_attributes,
)
from nightledger.runtime import run_concurrently, stage
from nightledger.schemas import DIM_DATE, DIM_LISTING, FACT_AVAILABILITY, Tables
from nightledger.sources.layout import MONTH_COLUMN
from nightledger.sources.tables import InputTableCatalog

LISTING_ATTRIBUTES = (
    *(name for name in DIM_LISTING.columns if name not in DIM_LISTING.parents),
    "room_type",
    *LOCATION_COLUMNS,
)
COUNT_TOTALS = ("nights", "open_nights", "booked_nights")
MONEY_TOTALS = ("priced_nights", "price_total", "revenue_total")

# A listing has about one night per value of these, so pre-aggregating by listing does not help.
_DAILY_ATTRIBUTES = {"date", "date_id", "day"}


def split_attributes(attributes: Iterable[str]) -> tuple[list[str], list[str]]:
    """Split attributes into listing and date attributes, raising ValueError for unknown names."""
    attributes = list(attributes)
    unknown = [
        n
        for n in attributes
        if n not in LISTING_ATTRIBUTES and n not in DATE_ATTRIBUTES
    ]
    if unknown:
        raise ValueError(f"unknown attributes: {', '.join(unknown)}")
    date_keys = [name for name in attributes if name in DATE_ATTRIBUTES]
    return [name for name in attributes if name not in date_keys], date_keys


class Market(ABC):
    """Listings and their nights, with optional attribute filters (slicers)."""

    _slicers: tuple[tuple[str, list], ...] = ()
    _keeps_unmatched = False

    def sliced(self, **choices: Collection | None) -> Self:
        """Return a copy that filters each named attribute to the given values.

        An empty collection or None adds no filter for that attribute.
        """
        split_attributes(choices)
        if any(isinstance(values, str) for values in choices.values()):
            raise TypeError("a slicer takes a collection of values, not one string")
        new_slicers = tuple(
            (name, list(values)) for name, values in choices.items() if values
        )
        return self._changed(_slicers=self._slicers + new_slicers)

    def over_all_dates(self) -> Self:
        """Return a copy with the date slicers removed."""
        listing_slicers = tuple(
            slicer for slicer in self._slicers if slicer[0] not in DATE_ATTRIBUTES
        )
        return self._changed(_slicers=listing_slicers)

    def keeping_unmatched(self) -> Self:
        """Return a copy that retains nights without a listing or a date, with null attributes."""
        return self._changed(_keeps_unmatched=True)

    def keeps_months_whole(self, date_keys: Iterable[str]) -> bool:
        """Return whether ``date_keys`` and the date slicers are all at monthly grain or coarser."""
        return MONTHLY_ATTRIBUTES.issuperset([*date_keys, *self._date_slicers])

    def listings(self, *attributes: str) -> DataFrame:
        """Return one row per listing with ``listing_id`` and the given attributes."""
        listings_df = self._all_listings(
            _flatten_distinct(attributes, self._listing_slicers)
        )
        filtered_df = self._passing(listings_df, self._listing_slicers)
        return filtered_df.select(*_flatten_distinct(["listing_id"], attributes))

    def dates(self, *attributes: str) -> DataFrame:
        """Return the given attributes for each calendar date that matches the date slicers."""
        return self._described(self._all_dates(), attributes)

    def nights(self, *attributes: str, money: bool = True) -> DataFrame:
        """Return one row per night: ``listing_id``, attributes, flags and, if ``money``, ``night_price``."""
        listing_keys, date_keys = split_attributes(attributes)
        if listing_keys or self._listing_slicers:
            nights_df = self._nights_of_listings(listing_keys, date_keys, money)
        else:
            nights_df = self._nights(date_keys, money)
        return nights_df.select(
            *_flatten_distinct(["listing_id"], attributes),
            *_get_night_value_columns(money),
        )

    def night_totals(self, by: Sequence[str], money: bool = True) -> DataFrame:
        """Return partial sums of ``COUNT_TOTALS`` and, if ``money`` is set, ``MONEY_TOTALS``.

        The result includes the ``by`` attributes but may have a finer grain; re-aggregate it by
        any of them. Nights are pre-aggregated by listing before the join to listing attributes,
        so listings with many rows skew neither the shuffle nor the join.
        """
        listing_keys, date_keys = split_attributes(by)
        if not (listing_keys or self._listing_slicers):
            return self._totals(date_keys, money, per_listing=False)
        if _has_daily_grain(date_keys):
            return _aggregate_nights(self.nights(*by, money=money), by, money)
        totals_df = self._totals(date_keys, money, per_listing=True)
        join_type = self._join_type(self._listing_slicers)
        return totals_df.join(self.listings(*listing_keys), "listing_id", join_type)

    @abstractmethod
    def _all_listings(self, attributes: Sequence[str]) -> DataFrame:
        """Return unfiltered listings with ``listing_id`` and at least the given attributes."""

    @abstractmethod
    def _all_dates(self) -> DataFrame:
        """Return the distinct ``date`` values, unfiltered."""

    @abstractmethod
    def _nights(self, date_keys: Sequence[str], money: bool) -> DataFrame:
        """Return the nights that match the date slicers, ignoring listing slicers."""

    def _nights_of_listings(
        self, listing_keys: Sequence[str], date_keys: Sequence[str], money: bool
    ) -> DataFrame:
        nights_df = self._nights(date_keys, money)
        listings_df = self.listings(*listing_keys)
        return lookup(
            nights_df, listings_df, "listing_id", self._join_type(self._listing_slicers)
        )

    def _totals(
        self, date_keys: Sequence[str], money: bool, per_listing: bool
    ) -> DataFrame:
        group_keys = ["listing_id", *date_keys] if per_listing else date_keys
        return _aggregate_nights(self._nights(date_keys, money), group_keys, money)

    @property
    def _listing_slicers(self) -> list[str]:
        return split_attributes(dict(self._slicers))[0]

    @property
    def _date_slicers(self) -> list[str]:
        return split_attributes(dict(self._slicers))[1]

    def _changed(self, **overrides) -> Self:
        clone = copy.copy(self)
        vars(clone).update(overrides)
        return clone

    def _join_type(self, slicers: Sequence[str]) -> str:
        return "left" if self._keeps_unmatched and not slicers else "inner"

    def _described(self, df: DataFrame, date_keys: Sequence[str]) -> DataFrame:
        """Apply the date slicers and replace ``date`` with the requested date attributes."""
        other_columns = [column for column in df.columns if column != "date"]
        date_columns = date_attributes(_flatten_distinct(date_keys, self._date_slicers))
        filtered_df = self._passing(
            df.select(*other_columns, *date_columns), self._date_slicers
        )
        return filtered_df.drop(*set(self._date_slicers).difference(date_keys))

    def _passing(self, df: DataFrame, attributes: Collection[str]) -> DataFrame:
        for name, values in self._slicers:
            if name in attributes:
                df = df.where(F.col(name).isin(values))
        return df


class RawMarket(Market):
    """Market backed by the raw tables, cleaning only the columns a report needs."""

    def __init__(self, raw: Mapping[str, DataFrame], home: Home = Home()):
        self.cleaner = Cleaner(raw, home)
        self.raw = raw

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, home: Home = Home()
    ) -> RawMarket:
        return cls(InputTableCatalog(spark, data_dir), home)

    def _all_listings(self, attributes: Sequence[str]) -> DataFrame:
        return select_listing_attributes(self.cleaner, attributes)

    def _all_dates(self) -> DataFrame:
        return get_distinct_calendar_dates(self.raw["calendar"])

    def _nights(self, date_keys: Sequence[str], money: bool) -> DataFrame:
        return self._with_dates(self._flagged(priced=money), date_keys)

    def _nights_of_listings(
        self, listing_keys: Sequence[str], date_keys: Sequence[str], money: bool
    ) -> DataFrame:
        """Look up the listing attributes and the fallback price in a single join."""
        nights_df = self._with_dates(self._flagged(priced=False), date_keys)
        if money:
            nights_df = nights_df.withColumn("night_price", readable_amount("price"))
        listings_df = self.listings(*listing_keys, *(["price"] if money else []))
        join_type = self._join_type(self._listing_slicers)
        joined_df = lookup(
            nights_df.drop("price"),
            listings_df,
            "listing_id",
            join_type,
            self.raw["calendar"],
        )
        if not money:
            return joined_df
        price = F.coalesce("night_price", "price", self.cleaner.median_price())
        return joined_df.withColumn("night_price", price)

    def _totals(
        self, date_keys: Sequence[str], money: bool, per_listing: bool
    ) -> DataFrame:
        """Pre-aggregate before joining or parsing wherever that reduces the row count."""
        if money and not _has_daily_grain(date_keys):
            if per_listing or not fits_broadcast(self.cleaner.listing_prices):
                return self._totals_filled_late(date_keys, per_listing)
        if per_listing or not (date_keys or self._date_slicers):
            return super()._totals(date_keys, money, per_listing)
        raw_date_totals_df = _aggregate_nights(
            self._flagged(priced=money), ["date"], money
        )
        return self._with_dates(raw_date_totals_df, date_keys)

    def _totals_filled_late(
        self, date_keys: Sequence[str], per_listing: bool
    ) -> DataFrame:
        """Impute prices after aggregating, since a listing's unpriced nights share one fallback."""
        nights_df = self._with_dates(self._flagged(priced=False), date_keys)
        nights_df = nights_df.withColumn("night_price", readable_amount("price"))
        if not per_listing:
            nights_df = nights_df.withColumn(
                "listing_id", F.expr("nvl2(night_price, NULL, listing_id)")
            )
        booked_unpriced = F.expr(
            "count_if(night_price IS NULL AND booked_flag = 1) AS booked_unpriced"
        )
        totals_df = _aggregate_nights(
            nights_df, ["listing_id", *date_keys], True, booked_unpriced
        )

        fallback_price = F.coalesce("listing_price", self.cleaner.median_price())

        def add_imputed_amount(
            total_column: str, unpriced_count_sql: str, price: Column
        ) -> Column:
            return (
                F.zeroifnull(total_column) + F.expr(unpriced_count_sql) * price
            ).cast(TOTAL_TYPE)

        imputed_df = totals_df.join(
            self.cleaner.listing_prices, "listing_id", "left"
        ).withColumns(
            {
                "price_total": add_imputed_amount(
                    "price_total", "nights - priced_nights", fallback_price
                ),
                "revenue_total": add_imputed_amount(
                    "revenue_total", "booked_unpriced", F.zeroifnull(fallback_price)
                ),
                "priced_nights": F.when(
                    fallback_price.isNotNull(), F.col("nights")
                ).otherwise(0),
            }
        )
        return imputed_df.drop("listing_price", "booked_unpriced")

    def _flagged(self, priced: bool) -> DataFrame:
        """Return nights with flags, raw ``date``, and ``night_price`` if ``priced``, else raw ``price``."""
        nights_df = self.raw["calendar"].select(
            "listing_id", "date", *availability_flags(), "price"
        )
        if not priced:
            return nights_df
        nights_df = self.cleaner.priced(nights_df).drop("price_source")
        return nights_df.withColumnRenamed("price", "night_price")

    def _with_dates(self, df: DataFrame, date_keys: Sequence[str]) -> DataFrame:
        """Replace the raw ``date`` string of nights or per-date totals with date attributes."""
        if not (date_keys or self._date_slicers):
            return df.drop("date")
        if self._keeps_unmatched:
            return self._described(df.withColumn("date", valid_date("date")), date_keys)
        return self._described(filter_valid_dates(df), date_keys)


class WarehouseMarket(Market):
    """Market backed by the five warehouse tables, joining only the dimensions a report needs."""

    def __init__(self, tables: Tables):
        self.tables = tables

    def _all_listings(self, attributes: Sequence[str]) -> DataFrame:
        listing_columns = [name for name in attributes if name in DIM_LISTING.columns]
        dim_listing_df = self.tables[DIM_LISTING]
        listings_df = dim_listing_df.select(
            *_flatten_distinct(["listing_id"], listing_columns, DIM_LISTING.parents)
        )
        for foreign_key, parent in DIM_LISTING.parents.items():
            if parent_columns := [
                name for name in attributes if name in parent.columns
            ]:
                parent_df = self.tables[parent].select(foreign_key, *parent_columns)
                listings_df = lookup(
                    listings_df, parent_df, foreign_key, like=dim_listing_df
                )
        return listings_df

    def _all_dates(self) -> DataFrame:
        return self.tables[DIM_DATE].select("date")

    def _nights(self, date_keys: Sequence[str], money: bool) -> DataFrame:
        nights_df = self.tables[FACT_AVAILABILITY].withColumnRenamed(
            "price", "night_price"
        )
        value_columns = _get_night_value_columns(money)
        if date_keys or self._date_slicers:
            # Include the month in the join keys so date slicers can prune fact table partitions.
            join_keys = [
                key for key in ("date_id", MONTH_COLUMN) if key in nights_df.columns
            ]
            dates_df = self.dates(*_flatten_distinct(join_keys, date_keys))
            nights_df = nights_df.select("listing_id", *join_keys, *value_columns)
            nights_df = lookup(
                nights_df, dates_df, join_keys, self._join_type(self._date_slicers)
            )
        return nights_df.select("listing_id", *date_keys, *value_columns)


class MarketSnapshot(Market):
    """Materialised snapshot of a market's listings and its totals by listing and by date.

    Multiple reports can share a consistent view of the data from just two scans of the nights.
    Only reports that combine listing and date attributes rescan the nights.
    """

    def __init__(self, market: Market, spark: SparkSession):
        self._market = market
        self._by_listing, self._by_date, self._listings = run_concurrently(
            spark,
            [
                lambda: stage(market.keeping_unmatched().night_totals(["listing_id"])),
                lambda: stage(market.night_totals(["date"])),
                lambda: stage(market.listings(*LISTING_ATTRIBUTES)),
            ],
        )

    def _all_listings(self, attributes: Sequence[str]) -> DataFrame:
        return self._listings

    def _all_dates(self) -> DataFrame:
        return self._market.dates("date")

    def _nights(self, date_keys: Sequence[str], money: bool) -> DataFrame:
        source = (
            self._market.keeping_unmatched() if self._keeps_unmatched else self._market
        )
        nights_df = source.nights(
            *_flatten_distinct(date_keys, self._date_slicers), money=money
        )
        return self._passing(nights_df, self._date_slicers)

    def _totals(
        self, date_keys: Sequence[str], money: bool, per_listing: bool
    ) -> DataFrame:
        if not (date_keys or self._date_slicers):
            return self._by_listing
        if not (per_listing or self._keeps_unmatched):
            return self._described(self._by_date, date_keys)
        return super()._totals(date_keys, money, per_listing)


def _has_daily_grain(date_keys: Iterable[str]) -> bool:
    return not _DAILY_ATTRIBUTES.isdisjoint(date_keys)


def _get_night_value_columns(money: bool) -> tuple[str, ...]:
    return (*FLAG_COLUMNS, "night_price") if money else FLAG_COLUMNS


def _aggregate_nights(
    nights_df: DataFrame, by: Sequence[str], money: bool, *extra_aggs: Column
) -> DataFrame:
    aggs = dict(zip(COUNT_TOTALS, (F.count("*"), *map(F.sum, FLAG_COLUMNS))))
    if money:
        nights_df = nights_df.withColumn("cents", to_cents(F.col("night_price")))
        cents = F.col("cents")
        revenue_cents = F.zeroifnull(cents) * F.col("booked_flag")
        money_aggs = (F.count(cents), sum_cents(cents), sum_cents(revenue_cents))
        aggs.update(zip(MONEY_TOTALS, money_aggs))
    return nights_df.groupBy(*by).agg(
        *(agg.alias(name) for name, agg in aggs.items()), *extra_aggs
    )


def _flatten_distinct(*name_groups: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(name for group in name_groups for name in group))
