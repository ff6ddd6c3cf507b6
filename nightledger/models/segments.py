"""Market segmentation using k-means on price, booking rate and review count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.plans.cleaning import filter_valid_prices
from nightledger.reports.prices import compute_listing_booking_rates
from nightledger.runtime import materialize

FEATURES = ("log_price", "booking_rate", "log_reviews")


def segment_listings(
    listings: DataFrame, calendar: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Assign a segment to each listing with calendar nights and a positive price.

    Segment 0 is the cheapest. The three features are standardised so that they have equal weight.
    """
    priced_df = filter_valid_prices(listings).where("price > 0")
    listing_features_df = priced_df.select(
        F.col("id").alias("listing_id"),
        F.log("price").alias("log_price"),
        F.log1p(F.greatest("number_of_reviews", F.lit(0))).alias("log_reviews"),
    )
    features_df = listing_features_df.join(
        compute_listing_booking_rates(calendar), "listing_id"
    )
    features_df = materialize(features_df.select("listing_id", *FEATURES))

    def mean_and_stddev(name: str) -> Column:
        stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name))
        return F.struct(F.avg(name), stddev).alias(name)

    feature_stats = features_df.agg(*map(mean_and_stddev, FEATURES)).first()
    if not any(stddev for _, stddev in feature_stats):
        return features_df.withColumn("segment", F.lit(0))
    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points_df = features_df.withColumn("point", F.array(*standardised))
    nearest = _nearest_centroid(_fit_centroids(points_df, num_segments, seed))
    return points_df.select(*features_df.columns, nearest["segment"].alias("segment"))


def _fit_centroids(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return sorted k-means centroids, reseeding each empty cluster with the farthest point."""
    vectors_df = points_df.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        vectors_df
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    while len(centroids) < num_segments:
        distance_and_point = F.struct(_nearest_centroid(centroids)["distance"], "point")
        distance, point = points_df.agg(F.max(distance_and_point)).first()[0]
        if distance < 1e-20:
            break
        centroids.append(point)
    return sorted(centroids)


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    def build_candidate(segment: int, centroid: Sequence[float]) -> Column:
        distance = reduce(
            add, ((F.col("point")[i] - coord) ** 2 for i, coord in enumerate(centroid))
        )
        return F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))

    return F.array_min(
        F.array(*(build_candidate(*indexed) for indexed in enumerate(centroids)))
    )
