"""Four-week booking forecasts, backtested on the last four weeks of the calendar."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked
from nightledger.operators.day_runs import build_day_masks, unpack_day_masks
from nightledger.plans.cleaning import filter_valid_dates
from nightledger.plans.market import Market
from nightledger.plans.measures import evaluate_measures
from nightledger.runtime import stage
from nightledger.schemas import AREA_GROUP

HORIZON_DAYS = 28

# Stays last a few days, so the effect of the last observed state decays by about this factor daily.
_DAILY_DECAY = 0.75

# A listing's booking rate is smoothed with a prior of this many nights at the market rate.
_PRIOR_NIGHTS = 14
_HISTORY_SPANS = {"ever": Window.unboundedPreceding, "in_quarter": -91, "in_month": -28}


def predict_night_bookings(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the booking probability and actual outcome for each night of the last four weeks.

    A logistic regression is trained on all earlier nights, split into four-week periods, or into
    halves if they span fewer than eight weeks. As with the holdout weeks, each period's features
    use only the nights before it, which prevents target leakage.
    """
    masks = build_day_masks(filter_valid_dates(calendar), "listing_id", is_booked())
    matched_masks = masks.join(
        listings.select(F.col("id").alias("listing_id")), "listing_id"
    )
    nights = unpack_day_masks(stage(matched_masks), "listing_id")
    last_date, span_days = nights.agg(
        F.max("date"), F.datediff(F.max("date"), F.min("date"))
    ).first()
    days_to_cutoff = F.datediff(F.lit(last_date).cast("date"), "date") - HORIZON_DAYS
    market_rate = nights.where(days_to_cutoff >= 0).agg(F.avg("marked")).first()[0]

    training_days = (span_days or 0) + 1 - HORIZON_DAYS
    period_days = min(max((training_days + 1) // 2, 1), HORIZON_DAYS)
    start_to_cutoff = F.when(days_to_cutoff < 0, -1).otherwise(
        days_to_cutoff - days_to_cutoff % period_days + period_days - 1
    )
    nights = _with_history_features(
        nights.withColumn(
            "start", F.unix_date("date") + days_to_cutoff - start_to_cutoff
        )
    )

    probability = F.lit(0.5 if market_rate is None else market_rate)
    if market_rate and market_rate < 1:
        features = _build_feature_columns(market_rate)
        train_df = stage(
            nights.where(days_to_cutoff >= 0).select(
                "booked_flag", F.array(*features).alias("x")
            )
        )
        estimator = LogisticRegression(
            labelCol="booked_flag", regParam=1e-4, tol=1e-4, maxIter=50
        )
        model = estimator.fit(train_df.withColumn("features", array_to_vector("x")))
        terms = (
            feature * weight for feature, weight in zip(features, model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    holdout_df = nights.where(days_to_cutoff < 0)
    return holdout_df.select(
        "listing_id", "date", "booked_flag", probability.alias("booked_probability")
    )


def _with_history_features(nights: DataFrame) -> DataFrame:
    """Add to each night its listing's booking history from before the ``start`` of its period.

    A period's nights are packed into two bitmasks, so a listing's window has one row per period.
    """
    epoch_day = F.unix_date("date")
    day_bit = F.call_function("shiftleft", F.lit(1), epoch_day - F.col("start"))
    periods = nights.groupBy("listing_id", "start").agg(
        F.bit_or(day_bit).alias("seen"),
        F.bit_or(day_bit * F.col("marked")).alias("booked"),
        F.max(epoch_day).alias("last_day"),
        (2 * F.max_by("marked", epoch_day) - 1).alias("last_state"),
    )
    listing_window = Window.partitionBy("listing_id").orderBy("start")
    history = {
        name: F.lag(name).over(listing_window) for name in ("last_day", "last_state")
    }
    for span, range_start in _HISTORY_SPANS.items():
        lookback_window = listing_window.rangeBetween(range_start, -1)
        for mask in ("seen", "booked"):
            history[f"{mask}_{span}"] = F.zeroifnull(
                F.sum(F.bit_count(mask)).over(lookback_window)
            )
    return (
        periods.withColumns(history)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1))))
        .where(F.getbit("seen", "offset") == 1)
        .withColumn("date", F.date_from_unix_date(F.col("start") + F.col("offset")))
        .withColumn("booked_flag", F.getbit("booked", "offset").cast("smallint"))
    )


def _build_feature_columns(market_rate: float) -> list[Column]:
    def log_odds(span: str) -> Column:
        smoothed_booked = F.col(f"booked_{span}") + _PRIOR_NIGHTS * market_rate
        return F.log(
            smoothed_booked / (F.col(f"seen_{span}") + _PRIOR_NIGHTS - smoothed_booked)
        )

    def decayed_last_state(decay: float) -> Column:
        days_ahead = F.unix_date("date") - F.col("last_day")
        return F.coalesce(F.col("last_state") * decay**days_ahead, F.lit(0.0))

    return [
        *map(log_odds, _HISTORY_SPANS),
        decayed_last_state(_DAILY_DECAY),
        decayed_last_state(_DAILY_DECAY**0.25),
        *((F.weekday("date") == day).cast("double") for day in range(6)),
    ]


def forecast_booking_rates(market: Market) -> DataFrame:
    """Return each area's actual and forecast daily booking rate over the last four weeks.

    The forecast decays from the area's last observed rate to the mean of its last 28 observations.
    Each window partition holds one area, with one row per day.
    """
    daily_rates = stage(
        evaluate_measures(market, ["nights", "booking_rate"], [AREA_GROUP, "date"])
    )
    is_holdout = (
        F.datediff(daily_rates.agg(F.max("date")).scalar(), "date") < HORIZON_DAYS
    )

    recency = F.row_number().over(
        Window.partitionBy(AREA_GROUP).orderBy(F.desc("date"))
    )
    history = daily_rates.where(~is_holdout).withColumn("recency", recency)
    baselines = (
        history.where(F.col("recency") <= HORIZON_DAYS)
        .groupBy(AREA_GROUP)
        .agg(
            F.avg("booking_rate").alias("level"),
            F.max_by("booking_rate", "date").alias("last_rate"),
            F.max("date").alias("last_date"),
        )
    )
    decay_weight = _DAILY_DECAY ** F.datediff("date", "last_date")
    forecast = F.col("level") + decay_weight * (F.col("last_rate") - F.col("level"))
    return (
        daily_rates.where(is_holdout)
        .join(baselines, AREA_GROUP)
        .select(*daily_rates.columns, forecast.alias("forecast_rate"))
    )
