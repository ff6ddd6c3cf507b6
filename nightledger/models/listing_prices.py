"""Predict listing prices from listing attributes and location.

A ridge regression fits log price on type, size and review features. Location is high-cardinality
and grows with the market, so it is modelled in a second stage: city, area group and neighbourhood
effects are mean residuals, shrunk towards the parent level where there are few listings.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.parsing import known_number, readable_amount
from nightledger.operators.lookup import lookup
from nightledger.plans.cleaning import category_or_unknown
from nightledger.runtime import stage
from nightledger.schemas import AREA_GROUP, NEIGHBOURHOOD

HOLDOUT_MODULUS = 5

# Feature -> (maximum valid value, default imputed for missing or out-of-range values).
_NUMERIC_FEATURES = {
    "accommodates": (50, 3),
    "bathrooms": (20, 1),
    "bedrooms": (30, 1),
    "beds": (50, 2),
    "minimum_nights": (365, 2),
    "number_of_reviews": (10_000, 0),
    "review_scores_rating": (100, 93),
}
_CATEGORICAL_FEATURES = ("room_type", "property_type", "bed_type")
_LOCATION_LEVELS = ("city", AREA_GROUP, NEIGHBOURHOOD)

_NUM_HASH_FEATURES = 512
_RIDGE_LISTINGS = 2.0
_PRIOR_LISTINGS = 4.0
_MAX_RESIDUAL = 1.0


def predict_listing_prices(listings: DataFrame) -> DataFrame:
    """Return a ``predicted_price`` for every listing, fitted on the ``train`` split only.

    Priced listings whose id is divisible by five form the ``test`` split; those without a positive
    price are ``unpriced``. If there are no training rows, every prediction is 1.
    """
    amount = readable_amount("price")
    split = (
        F.when(F.col("price").isNull(), "unpriced")
        .when(F.col("listing_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features_df = listings.select(
        F.col("id").alias("listing_id"),
        F.when(amount > 0, amount).alias("price"),
        *(_log_feature(name, *limits) for name, limits in _NUMERIC_FEATURES.items()),
        *(
            F.lower(F.trim(category_or_unknown(name))).alias(name)
            for name in (*_CATEGORICAL_FEATURES, *_LOCATION_LEVELS)
        ),
    ).withColumn("split", split)
    features_df = features_df.withColumn(
        "target", F.when(F.col("split") == "train", F.log("price"))
    )

    train_count, min_target, max_target = features_df.agg(
        F.count("target"), F.min("target"), F.max("target")
    ).first()
    if min_target == max_target:
        scored_df = features_df.withColumn("prediction", F.lit(min_target or 0.0))
    else:
        scored_df = _with_location_effects(_fit_and_predict(features_df, train_count))
        scored_df = scored_df.withColumn(
            "prediction", _clamp(F.col("prediction"), min_target, max_target)
        )
    predicted_price = F.exp("prediction").alias("predicted_price")
    return scored_df.select("listing_id", "split", "price", predicted_price)


def _log_feature(name: str, max_value: int, default: int) -> Column:
    value = known_number(name)
    return F.log1p(F.when(value.between(0, max_value), value).otherwise(default)).alias(
        name
    )


def _fit_and_predict(features_df: DataFrame, train_count: int) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="kinds",
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "kinds"], outputCol="features"
    )
    vectors_df = assembler.transform(hasher.transform(features_df))
    reg_param = _RIDGE_LISTINGS / train_count
    estimator = LinearRegression(labelCol="target", solver="normal", regParam=reg_param)
    scored_df = estimator.fit(vectors_df.dropna(subset="target")).transform(vectors_df)
    return stage(
        scored_df.select(
            "listing_id", "split", "price", "target", "prediction", *_LOCATION_LEVELS
        )
    )


def _with_location_effects(scored_df: DataFrame) -> DataFrame:
    raw_residual = F.col("target") - F.col("prediction")
    residual = _clamp(raw_residual, -_MAX_RESIDUAL, _MAX_RESIDUAL)
    train_df = scored_df.dropna(subset="target")
    joined_df, effect = scored_df, F.lit(0.0)
    for depth in range(1, len(_LOCATION_LEVELS) + 1):
        keys = _LOCATION_LEVELS[:depth]
        sum_col = f"residuals_{depth}"
        count_col = f"listings_{depth}"
        stats_df = train_df.groupBy(*keys).agg(
            F.sum(residual).alias(sum_col), F.count("*").alias(count_col)
        )
        joined_df = lookup(joined_df, stats_df, keys, like=scored_df)
        smoothed_effect = (F.col(sum_col) + _PRIOR_LISTINGS * effect) / (
            F.col(count_col) + _PRIOR_LISTINGS
        )
        effect = F.coalesce(smoothed_effect, effect)
    return joined_df.withColumn("prediction", F.col("prediction") + effect)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
