"""Distinguish guest stays from host closures, which both appear as unavailable calendar nights.

Each run of unavailable nights gets a prior probability of being a stay based on its length, either
a default or an estimate from host statements. Two signals then update the odds: a review soon after
the run, and a calendar update in which one of its nights changed from available to booked. Each
signal's likelihood ratio is estimated from the market's own data, by comparing its frequency in
short runs, which are nearly all stays, with that in very long runs, which are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked
from nightledger.functions.money import TOTAL_TYPE, ratio, sum_cents, to_cents
from nightledger.functions.parsing import readable_amount
from nightledger.operators.lookup import lookup
from nightledger.plans.cleaning import Cleaner, filter_valid_dates
from nightledger.plans.star import select_listing_attributes
from nightledger.reports.demand import detect_availability_changes
from nightledger.runtime import stage, union_all

# Default prior probability that a run of up to this many nights is a stay rather than a closure.
STAY_PROBABILITY_BY_LENGTH = {14: 0.95, 30: 0.7, 60: 0.3}
STAY_PROBABILITY_IF_LONGER = 0.05
STAY_PROBABILITY_IF_BELOW_MINIMUM = 0.5
REVIEW_DELAY_DAYS = 14

_LENGTH_BANDS = (7, 14, 30, 45, 60, 75, 90)
_STAY_SIGNALS = ("reviewed", "picked_up")


def correct_for_closures(
    cleaner: Cleaner, updates: DataFrame, statements: DataFrame | None = None
) -> DataFrame:
    """Return raw and closure-corrected occupancy and revenue for each listing with dated nights.

    The corrected figures weight each unavailable night by the probability that its run is a stay.
    If host ``statements`` are provided, the priors by run length are estimated from them.
    """
    runs = stage(find_unavailable_runs(cleaner, updates))
    prior = (
        default_stay_prior()
        if statements is None
        else estimate_stay_prior(runs, statements)
    )
    runs = with_stay_probability(runs, prior)
    nights = F.sum("nights")
    unavailable = F.sum("unavailable_nights")
    expected_booked = F.sum(F.col("unavailable_nights") * F.col("stay_chance"))
    expected_revenue = (F.col("revenue") * F.col("stay_chance")).cast(TOTAL_TYPE)
    return runs.groupBy("listing_id").agg(
        nights.alias("nights"),
        unavailable.alias("unavailable_nights"),
        expected_booked.alias("likely_booked_nights"),
        (unavailable - expected_booked).alias("likely_closed_nights"),
        ratio(unavailable, nights).alias("booking_rate"),
        ratio(expected_booked, nights).alias("corrected_booking_rate"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("estimated_revenue"),
        F.sum(expected_revenue).cast(TOTAL_TYPE).alias("corrected_revenue"),
    )


def find_unavailable_runs(cleaner: Cleaner, updates: DataFrame) -> DataFrame:
    """Return one row per run of a known listing's unavailable days, including the gap after it."""
    listing_window = Window.partitionBy("listing_id").orderBy("date")
    unavailable_date = F.when(F.col("unavailable_nights") > 0, F.col("date"))
    continues_run = F.datediff(
        unavailable_date, F.lag(unavailable_date).over(listing_window)
    ).eqNullSafe(1)
    review_date = F.when(
        (F.col("reviews") > 0) & unavailable_date.isNull(), F.col("date")
    )
    review_delay = F.datediff(F.min(review_date), F.max(unavailable_date))
    runs = (
        _aggregate_listing_days(
            cleaner.raw["calendar"], cleaner.raw["reviews"], updates
        )
        .withColumn("starts", unavailable_date.isNotNull() & ~continues_run)
        .withColumn("run", F.count_if("starts").over(listing_window))
        .groupBy("listing_id", "run")
        .agg(
            F.min(unavailable_date).alias("first_date"),
            F.count(unavailable_date).alias("length"),
            *(
                F.sum(name).alias(name)
                for name in ("nights", "unavailable_nights", "unpriced")
            ),
            sum_cents(F.col("own_cents")).alias("own_revenue"),
            F.coalesce(review_delay <= REVIEW_DELAY_DAYS, F.lit(False)).alias(
                "reviewed"
            ),
            F.bool_or(unavailable_date.isNotNull() & (F.col("pickups") > 0)).alias(
                "picked_up"
            ),
        )
        .where("nights > 0")
        .join(
            select_listing_attributes(cleaner, ["minimum_nights", "price"]),
            "listing_id",
        )
    )
    revenue = F.zeroifnull("own_revenue") + F.col("unpriced") * F.zeroifnull("price")
    return runs.withColumn("revenue", revenue.cast(TOTAL_TYPE)).drop(
        "own_revenue", "unpriced", "price"
    )


def _aggregate_listing_days(
    calendar: DataFrame, reviews: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate the three sources to one row per listing and day, bounding each listing's window."""
    key_cols = ("listing_id", "date")
    booked_cents = F.when(is_booked(), to_cents(readable_amount("price")))
    events = [
        filter_valid_dates(calendar).select(
            *key_cols, is_booked().alias("booked"), booked_cents.alias("cents")
        ),
        filter_valid_dates(reviews).select(*key_cols, F.lit(True).alias("review")),
        detect_availability_changes(updates).select(
            *key_cols, F.col("booked").alias("pickup")
        ),
    ]
    return (
        union_all(events)
        .groupBy(*key_cols)
        .agg(
            F.count("booked").alias("nights"),
            F.count_if("booked").alias("unavailable_nights"),
            (F.count_if("booked") - F.count("cents")).alias("unpriced"),
            F.sum("cents").alias("own_cents"),
            F.count_if("review").alias("reviews"),
            F.count_if("pickup").alias("pickups"),
        )
    )


def default_stay_prior() -> Column:
    """Return the prior probability that a run is a stay from its length, without host statements."""
    length = F.col("length")
    prior = F.lit(STAY_PROBABILITY_IF_LONGER)
    for max_nights, probability in sorted(
        STAY_PROBABILITY_BY_LENGTH.items(), reverse=True
    ):
        prior = F.when(length <= max_nights, probability).otherwise(prior)
    return F.least(
        prior,
        F.when(length < F.col("minimum_nights"), STAY_PROBABILITY_IF_BELOW_MINIMUM),
    )


def estimate_stay_prior(runs: DataFrame, statements: DataFrame) -> Column:
    """Estimate the prior per length band from the share of each run's nights labelled as stays.

    Statements with any other reason or an invalid date range are ignored, and duplicates count
    once. The default prior has the weight of one labelled run, so it applies unchanged to bands
    with no labelled runs.
    """
    labels = statements.where(F.col("reason").isin("stay", "closure"))
    labels = labels.selectExpr(
        "listing_id", "first_date AS since", "last_date AS until", "reason"
    )
    joined = lookup(
        labels.dropna().distinct(), runs.where("length > 0"), "listing_id", "inner"
    )
    last_night = F.date_add("first_date", F.col("length").cast("int") - 1)
    overlap_days = (
        F.datediff(F.least("until", last_night), F.greatest("since", "first_date")) + 1
    )
    stay_share = F.sum(
        F.when(F.col("reason") == "stay", overlap_days).otherwise(0)
    ) / F.sum(overlap_days)

    band = sum((F.col("length") > limit).cast("int") for limit in _LENGTH_BANDS)
    by_run = joined.where(overlap_days > 0).groupBy(
        "listing_id", "first_date", band.alias("band")
    )
    by_band = (
        by_run.agg(stay_share.alias("share"))
        .groupBy("band")
        .agg(F.sum("share"), F.count("*"))
    )
    prior = default_prior = default_stay_prior()
    for band_index, stay_share_sum, run_count in by_band.collect():
        prior = F.when(
            band == band_index, (stay_share_sum + default_prior) / (run_count + 1)
        ).otherwise(prior)
    return prior


def with_stay_probability(runs: DataFrame, prior: Column) -> DataFrame:
    """Add ``stay_chance`` to ``find_unavailable_runs`` rows: ``prior`` updated by the signals."""
    length = F.col("length")

    def likelihood_ratios(signal: str) -> Column:
        """Return the ratios for a present and absent signal; both 1 unless it indicates a stay."""

        def smoothed_rate(condition: Column) -> Column:
            return (F.count_if(condition & F.col(signal)) + 1) / (
                F.count_if(condition) + 2
            )

        stay_rate = smoothed_rate(length.between(1, min(STAY_PROBABILITY_BY_LENGTH)))
        closure_rate = F.least(
            stay_rate, smoothed_rate(length > max(STAY_PROBABILITY_BY_LENGTH))
        )
        present = stay_rate / closure_rate
        absent = (1 - stay_rate) / (1 - closure_rate)
        return F.struct(present.alias("present"), absent.alias("absent")).alias(signal)

    odds = prior / (1 - prior)
    for signal, ratios in (
        runs.agg(*map(likelihood_ratios, _STAY_SIGNALS)).first().asDict().items()
    ):
        odds *= F.when(F.col(signal), ratios.present).otherwise(ratios.absent)
    return runs.withColumn("stay_chance", odds / (1 + odds))
