"""Parse the raw tables and impute missing values. Cleaning never drops a row."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.availability import availability_or_default
from nightledger.functions.money import PRICE_TYPE, to_cents
from nightledger.functions.parsing import (
    known_number,
    prevent_filter_pushdown,
    readable_amount,
    valid_date,
)
from nightledger.operators.lookup import fits_broadcast, lookup
from nightledger.operators.medians import MedianBounds, compute_median_bounds
from nightledger.runtime import run_concurrently, stage, union_all
from nightledger.schemas import AREA_GROUP, LISTING_COLUMNS, NEIGHBOURHOOD

UNKNOWN = "Unknown"

# Defaults for missing listing values. City, state and country defaults come from ``Home``.
TEXT_DEFAULTS = {
    "name": "Unknown listing",
    "host_name": "Unknown host",
    **dict.fromkeys(
        (
            "property_type",
            "room_type",
            "bed_type",
            NEIGHBOURHOOD,
            AREA_GROUP,
            "zipcode",
        ),
        UNKNOWN,
    ),
}
ZERO_FILL_COLUMNS = (
    "host_id",
    "accommodates",
    "minimum_nights",
    "maximum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "reviews_per_month",
)
MEDIAN_FILL_COLUMNS = ("bathrooms", "bedrooms", "beds", "latitude", "longitude")

NIGHT_PRICE = "night_price"
MEDIAN_SERIES = (*MEDIAN_FILL_COLUMNS, NIGHT_PRICE)


@dataclass(frozen=True)
class Home:
    """Default city, state and country for listings with missing address fields."""

    city: str = "Port Averil"
    state: str = "WA"
    country: str = "United States"


class Cleaner:
    """Cleaned views of the raw ``listings``, ``calendar`` and ``reviews``.

    Each median requires a table scan, so it is computed lazily and cached, unless it is supplied
    in ``median_bounds``. Request only the columns you need. Listing ids must be unique.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        home: Home = Home(),
        median_bounds: Mapping[str, MedianBounds | None] | None = None,
    ):
        self.raw = raw
        self._text_defaults = {**TEXT_DEFAULTS, **asdict(home)}
        self._middles = dict(median_bounds or {})
        self._unpriced_counts: DataFrame | None = None
        self._price_lock = Lock()
        self._attribute_lock = Lock()

    def listings(self, *columns: str) -> DataFrame:
        """Return the cleaned listings with the given columns, or all columns by default."""
        return self.fill(self.raw["listings"], columns or list(LISTING_COLUMNS))

    def fill(self, listings_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Clean ``columns`` of ``listings_df`` using this market's defaults and medians."""
        series_names = [NIGHT_PRICE if name == "price" else name for name in columns]
        medians = self.medians(name for name in series_names if name in MEDIAN_SERIES)
        fill_values = {
            **self._text_defaults,
            **dict.fromkeys(ZERO_FILL_COLUMNS, 0),
            **medians,
        }

        def impute_column(name: str) -> Column:
            if name == "price":
                return F.coalesce(readable_amount(name), self.median_price())
            value = (
                known_number(name) if LISTING_COLUMNS[name] == "DOUBLE" else F.col(name)
            )
            return (
                F.coalesce(value, F.lit(fill_values[name]))
                if name in fill_values
                else value
            )

        return listings_df.select(
            *(impute_column(name).alias(name) for name in columns)
        )

    def calendar(self) -> DataFrame:
        """Return the calendar with parsed dates, imputed availability and prices, and ``price_source``."""
        return self.priced(self.raw["calendar"]).select(
            "listing_id",
            valid_date("date").alias("date"),
            availability_or_default().alias("available"),
            "price",
            "price_source",
        )

    def priced(self, nights_df: DataFrame) -> DataFrame:
        """Parse ``price``, falling back to the listing price and then to the median.

        ``price_source`` records which value was used. If the listings are too large to broadcast,
        only the nights with a missing price are shuffled for the join.
        """
        parsed_df = nights_df.withColumn("price", readable_amount("price"))
        prices_df = self.listing_prices
        candidates = (F.col("price"), F.col("listing_price"), self.median_price())
        if fits_broadcast(prices_df):
            joined_df = parsed_df.join(prices_df, "listing_id", "left")
        else:
            unpriced_df = parsed_df.where("price IS NULL")
            counts_df = self._unpriced_counts
            fallback_df = lookup(
                unpriced_df, prices_df, "listing_id", like=nights_df, counts=counts_df
            )
            joined_df = union_all([fallback_df, filter_valid_prices(nights_df)])

        sources = [
            F.when(price.isNotNull(), label)
            for price, label in zip(candidates, ("own", "listing", "median"))
        ]
        return joined_df.withColumns(
            {
                "price_source": F.coalesce(*sources, F.lit("none")),
                "price": F.coalesce(*candidates),
            }
        ).drop("listing_price")

    @cached_property
    def listing_prices(self) -> DataFrame:
        return listing_prices(self.raw["listings"])

    def median_price(self) -> Column:
        """Return the median price over calendar rows that have a nightly or listing price."""
        return F.lit(self.medians([NIGHT_PRICE])[NIGHT_PRICE]).cast(PRICE_TYPE)

    def medians(self, series_names: Iterable[str]) -> dict[str, float | Decimal | None]:
        """Return exact medians of the given ``MEDIAN_SERIES`` (None if empty), rounding prices to cents."""
        return {
            name: _median_from_bounds(name, bounds)
            for name, bounds in self.middles(series_names).items()
        }

    def middles(self, series_names: Iterable[str]) -> dict[str, MedianBounds | None]:
        """Return the median bounds per series, scanning listings and calendar concurrently."""
        series_names = list(series_names)
        uncached = [name for name in series_names if name not in self._middles]
        tasks = [self._find_price_middle] if NIGHT_PRICE in uncached else []
        if attributes := [name for name in uncached if name != NIGHT_PRICE]:
            tasks.append(partial(self._find_attribute_middles, attributes))
        if tasks:
            run_concurrently(self.raw["listings"].sparkSession, tasks)
        return {name: self._middles[name] for name in series_names}

    def _find_attribute_middles(self, columns: list[str]) -> None:
        with self._attribute_lock:
            if columns := [name for name in columns if name not in self._middles]:
                values_df = self.raw["listings"].select(
                    *(known_number(c).alias(c) for c in columns)
                )
                self._middles |= dict.fromkeys(columns) | compute_median_bounds(
                    values_df, columns
                )

    def _find_price_middle(self) -> None:
        with self._price_lock:
            if NIGHT_PRICE not in self._middles:
                bounds = compute_median_bounds(
                    self._night_price_counts(), [NIGHT_PRICE], weight="count"
                )
                self._middles[NIGHT_PRICE] = bounds.get(NIGHT_PRICE)

    def _night_price_counts(self) -> DataFrame:
        """Count nights by price in cents, or by listing id where the price is missing.

        Prices and ids share one column, so the join has at most two rows per key. If price
        imputation needs a shuffle join, the counts are retained to detect skewed listing ids.
        """
        counts_df = (
            self.raw["calendar"]
            .withColumn("cents", to_cents(readable_amount("price")))
            .selectExpr(
                "cents IS NOT NULL AS has_own", "coalesce(cents, listing_id) AS number"
            )
            .groupBy("has_own", "number")
            .count()
        )
        if not fits_broadcast(self.listing_prices):
            counts_df = stage(counts_df)
            unpriced_df = counts_df.where("NOT has_own")
            self._unpriced_counts = unpriced_df.withColumnRenamed(
                "number", "listing_id"
            )
        return (
            counts_df.join(self.listing_prices, F.expr("number = listing_id"), "left")
            .selectExpr(
                "IF(has_own, number, bigint(listing_price * 100)) AS cents", "count"
            )
            .withColumn(NIGHT_PRICE, F.col("cents") / 100)
        )


def _median_from_bounds(
    series_name: str, bounds: MedianBounds | None
) -> float | Decimal | None:
    if bounds is None:
        return None
    lower, upper, _ = bounds
    if series_name == NIGHT_PRICE:
        mean = (Decimal(repr(lower)) + Decimal(repr(upper))) / 2
        return mean.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return lower if lower == upper else lower / 2 + upper / 2


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Parse the ``date`` column and drop rows where it is null or invalid."""
    return df.withColumn("date", prevent_filter_pushdown(valid_date("date"))).where(
        F.col("date").isNotNull()
    )


def filter_valid_prices(df: DataFrame) -> DataFrame:
    """Parse the ``price`` column and drop rows where it is null or invalid."""
    parsed_df = df.withColumn(
        "price", prevent_filter_pushdown(readable_amount("price"))
    )
    return parsed_df.where(F.col("price").isNotNull())


def category_or_unknown(column_name: str) -> Column:
    """Replace nulls in a raw categorical column with ``Unknown``, keeping the column name."""
    return F.coalesce(column_name, F.lit(UNKNOWN)).alias(column_name)


def listing_prices(listings_df: DataFrame) -> DataFrame:
    """Select ``listing_id`` and the parsed ``listing_price`` from raw listings, without imputation."""
    return listings_df.select(
        F.col("id").alias("listing_id"), readable_amount("price").alias("listing_price")
    )
