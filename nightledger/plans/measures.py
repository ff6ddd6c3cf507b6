"""Define the named measures and evaluate them grouped by any attributes.

Every measure is a formula over additive totals. Totals are aggregated at each report level before
the formula is applied, so a subtotal's rate is computed from its own nights and is never an
average of rates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.money import TOTAL_TYPE, mean_amount, ratio
from nightledger.plans.market import MONEY_TOTALS, Market, split_attributes
from nightledger.runtime import union_all

GroupingSets = Sequence[Sequence[str]]


@dataclass(frozen=True)
class Measure:
    meaning: str
    formula: Callable[..., Column]
    totals: tuple[str, ...]


def _identity(total: Column) -> Column:
    return total


def _coalesce_count(total: Column) -> Column:
    return F.coalesce(total, F.lit(0))


def _cast_amount(total: Column) -> Column:
    return total.cast(TOTAL_TYPE)


MEASURES = {
    "listing_count": Measure(
        "Listings, with or without nights.", _coalesce_count, ("listings",)
    ),
    "nights": Measure(
        "Calendar rows, whatever their availability.", _coalesce_count, ("nights",)
    ),
    "available_nights": Measure("Open nights.", _identity, ("open_nights",)),
    "unavailable_nights": Measure(
        "Nights that are taken as booked.", _identity, ("booked_nights",)
    ),
    "booked_nights": Measure(
        "The same as unavailable_nights.", _identity, ("booked_nights",)
    ),
    "booking_rate": Measure(
        "Estimated occupancy: the unavailable share of all nights.",
        ratio,
        ("booked_nights", "nights"),
    ),
    "availability_rate": Measure(
        "The open share of all nights.", ratio, ("open_nights", "nights")
    ),
    "average_daily_price": Measure(
        "Mean price of open and booked nights alike.",
        mean_amount,
        ("price_total", "priced_nights"),
    ),
    "estimated_revenue": Measure(
        "The prices of unavailable nights: 0 if none has one, and null only without any nights.",
        _cast_amount,
        ("revenue_total",),
    ),
    "revenue_per_listing": Measure(
        "Estimated revenue over all listings, also those that earned nothing.",
        mean_amount,
        ("revenue_total", "listings"),
    ),
    "average_listing_price": Measure(
        "Mean advertised price; each listing weighs once.",
        mean_amount,
        ("listing_price_total", "priced_listings"),
    ),
    "average_review_score": Measure(
        "Mean review score. A listing without a score counts as 0 and pulls it down.",
        ratio,
        ("score_total", "scored_listings"),
    ),
    "total_reviews": Measure(
        "Reviews that were delivered, not the counts shown on the pages.",
        _identity,
        ("review_total",),
    ),
}

# Listing-level totals, each mapped to its source attribute and aggregate function.
_LISTING_TOTALS = {
    "listings": ("listing_id", F.count),
    "priced_listings": ("price", F.count),
    "listing_price_total": ("price", F.sum),
    "scored_listings": ("review_scores_rating", F.count),
    "score_total": ("review_scores_rating", F.sum),
    "review_total": ("actual_review_count", F.sum),
}


def build_rollup_levels(*keys: str) -> GroupingSets:
    """Return the ROLLUP grouping sets for ``keys``, from the finest level to the grand total."""
    return [keys[:depth] for depth in range(len(keys), -1, -1)]


def cube(*keys: str) -> GroupingSets:
    """Return the CUBE grouping sets: every subset of ``keys``."""
    return [
        level for size in range(len(keys) + 1) for level in combinations(keys, size)
    ]


def evaluate_measures(
    market: Market,
    measures: Sequence[str],
    by: Sequence[str] = (),
    levels: GroupingSets | None = None,
) -> DataFrame:
    """Evaluate the named ``MEASURES`` grouped by the ``by`` attributes.

    If ``by`` includes a date attribute, only groups with nights are returned, and listing measures
    ignore the date. Otherwise, listing measures also produce rows for listings without nights.

    ``levels`` specifies grouping sets for subtotals. The first column is then ``level``, a grouping
    id with one bit per ``by`` attribute, set to 1 where that attribute is rolled up and shown as null.
    """
    _, date_keys = split_attributes(by)
    night_totals, listing_totals = get_required_totals(measures)
    if date_keys and listing_totals:
        partials_df = _compute_night_totals(market, night_totals, by)
        night_totals_df = sum_partial_totals(
            partials_df, ["nights", *night_totals], by, levels
        ).where("nights > 0")
        totals_df = _join_listing_totals(
            night_totals_df, market, listing_totals, by, levels
        )
    else:
        totals_df = sum_partial_totals(
            compute_partial_totals(market, measures, by),
            night_totals + listing_totals,
            by,
            levels,
        )
    return totals_df.select(
        *(["level"] if levels else []), *by, *build_measure_expressions(measures)
    )


def compute_partial_totals(
    market: Market, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the partial aggregates required by ``measures``, with the ``by`` attributes."""
    night_totals, listing_totals = get_required_totals(measures)
    partial_dfs = (
        [_compute_night_totals(market, night_totals, by).select(*by, *night_totals)]
        if night_totals
        else []
    )
    if listing_totals:
        partial_dfs.append(
            compute_listing_totals(market, listing_totals, split_attributes(by)[0])
        )
    return union_all(partial_dfs)


def evaluate_from_partial_totals(
    partials_df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Evaluate measures from ``compute_partial_totals`` output; ``by`` may include derived columns."""
    night_totals, listing_totals = get_required_totals(measures)
    return sum_partial_totals(partials_df, night_totals + listing_totals, by).select(
        *by, *build_measure_expressions(measures)
    )


def get_required_totals(measures: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return the names of the night-level and listing-level totals required by ``measures``."""
    unknown = [name for name in measures if name not in MEASURES]
    if unknown or not measures:
        raise ValueError(
            f"unknown measures {unknown}; choose from {', '.join(MEASURES)}"
        )
    totals = list(
        dict.fromkeys(total for name in measures for total in MEASURES[name].totals)
    )
    listing_totals = [total for total in totals if total in _LISTING_TOTALS]
    return [total for total in totals if total not in listing_totals], listing_totals


def build_measure_expressions(measures: Sequence[str]) -> list[Column]:
    """Build a column expression for each measure from its totals."""
    return [
        MEASURES[m].formula(*map(F.col, MEASURES[m].totals)).alias(m) for m in measures
    ]


def compute_listing_totals(
    market: Market, totals: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate at listing grain, so each listing counts once regardless of its number of nights."""
    agg_specs = {name: _LISTING_TOTALS[name] for name in totals}
    listings_df = market.listings(
        *by, *(attribute for attribute, _ in agg_specs.values())
    )
    return listings_df.groupBy(*by).agg(
        *(agg_fn(attr).alias(name) for name, (attr, agg_fn) in agg_specs.items())
    )


def sum_partial_totals(
    partials_df: DataFrame,
    totals: Sequence[str],
    by: Sequence[str],
    levels: GroupingSets | None = None,
) -> DataFrame:
    """Sum partial totals grouped by ``by``, or by each grouping set in ``levels``."""
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in dict.fromkeys(totals)]
    summed_df = partials_df.groupBy(*by).agg(*sum_exprs)
    if not levels:
        return summed_df
    # A placeholder row makes Spark emit the grand total even for empty input, as standard SQL does.
    placeholder_df = partials_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("blank")
    )
    level = F.grouping_id().cast("int").alias("level")
    has_data = (F.count("*") > F.count("blank")).alias("real")
    subtotals_df = (
        union_all([summed_df, placeholder_df])
        .groupingSets(levels, *by)
        .agg(level, *sum_exprs, has_data)
    )
    return subtotals_df.where(
        F.col("real") | (F.col("level") == _compute_grouping_id(by, by))
    ).drop("real")


def _join_listing_totals(
    df: DataFrame,
    market: Market,
    totals: list[str],
    by: Sequence[str],
    levels: GroupingSets | None,
) -> DataFrame:
    """Join listing-level totals, which do not depend on the date, onto each row."""
    listing_keys, date_keys = split_attributes(by)
    listing_totals_df = compute_listing_totals(market, totals, listing_keys)
    if not listing_keys:
        grand_totals = listing_totals_df.select(F.struct(*totals)).scalar()
        return df.withColumn("overall", grand_totals).select("*", "overall.*")

    join_key = F.struct(*listing_keys)
    if levels:
        listing_levels = {
            tuple(key for key in listing_keys if key in level) for level in levels
        }
        listing_totals_df = listing_totals_df.withColumns(
            dict.fromkeys(date_keys, F.lit(0))
        )
        listing_totals_df = sum_partial_totals(
            listing_totals_df, totals, by, sorted(listing_levels)
        )
        all_dates_level = F.col("level").bitwiseOR(_compute_grouping_id(by, date_keys))
        join_key = F.struct(*listing_keys, all_dates_level.alias("level"))
    listing_totals_df = listing_totals_df.select(join_key.alias("group"), *totals)
    return df.withColumn("group", join_key).join(listing_totals_df, "group")


def _compute_grouping_id(by: Sequence[str], rolled_up_keys: Sequence[str]) -> int:
    """Return the grouping id (``level``) of rows that roll up the given subset of ``by``."""
    return sum(2**bit for bit, key in enumerate(reversed(by)) if key in rolled_up_keys)


def _compute_night_totals(
    market: Market, totals: Sequence[str], by: Sequence[str]
) -> DataFrame:
    return market.night_totals(by, money=any(name in MONEY_TOTALS for name in totals))
