"""Exact column medians computed by iterative histogram refinement instead of sorting.

Each pass counts values into buckets map-side and selects the bucket containing the median. If that
bucket's minimum and maximum do not determine the median, the next pass subdivides it. Only bucket
counts are shuffled, and at most two rows per column are collected.

The value range is unknown on the first pass, so it uses log-scale buckets. These resolve single
cents up to about 650.00, so a median price takes one pass; coordinates take two or three. A single
task sums each column's buckets, of which there are at most 700,000 for coordinates and 3 million
for the full price range, regardless of row count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nightledger.runtime import union_all

_BUCKETS = 2**16


class MedianBounds(NamedTuple):
    """The lower and upper medians of ``count`` values, which are equal if ``count`` is odd."""

    lower: float
    upper: float
    count: int


def compute_median_bounds(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    num_buckets: int = _BUCKETS,
) -> dict[str, MedianBounds]:
    """Return the median bounds of each double column, ignoring nulls and omitting all-null columns.

    ``weight`` optionally names a column holding each row's frequency weight.
    """
    values_df = (
        df.selectExpr(*columns, f"{weight or '1L'} AS weight")
        .unpivot("weight", list(columns), "series", "value")
        .where("value IS NOT NULL")
    )
    histogram_df = _build_histogram(
        values_df, F.expr("signum(value) * log1p(abs(value))"), num_buckets
    ).selectExpr(
        "*", "sum(weight) OVER (PARTITION BY series) AS size", "0L AS below_range"
    )
    resolved_bounds = {}
    while True:
        unresolved_buckets = []
        for series, median_buckets in _find_median_buckets(histogram_df).items():
            if bounds := _resolve_median_bounds(median_buckets):
                resolved_bounds[series] = MedianBounds(*bounds, median_buckets[0].size)
            else:
                unresolved_buckets += median_buckets
        if not unresolved_buckets:
            return resolved_bounds
        histogram_df = union_all(
            _split_bucket(values_df, bucket, num_buckets)
            for bucket in unresolved_buckets
        )


def _build_histogram(
    values_df: DataFrame, scaled_value: Column, num_buckets: int
) -> DataFrame:
    return values_df.groupBy(
        "series", F.rint(scaled_value * num_buckets).alias("bucket")
    ).agg(
        *map(
            F.expr, ("sum(weight) AS weight", "min(value) AS low", "max(value) AS high")
        )
    )


def _split_bucket(values_df: DataFrame, bucket: Row, num_buckets: int) -> DataFrame:
    value = F.col("value")
    in_bucket = (F.col("series") == bucket.series) & value.between(
        bucket.low, bucket.high
    )
    scaled_value = (value - bucket.low) / (bucket.high - bucket.low)
    return _build_histogram(
        values_df.where(in_bucket), scaled_value, num_buckets
    ).selectExpr("*", f"{bucket.size}L AS size", f"{bucket.below}L AS below_range")


def _find_median_buckets(histogram_df: DataFrame) -> dict[str, list[Row]]:
    """Collect each series' buckets that contain the median positions ``first`` and ``second``."""
    running_sum = "sum(weight) OVER (PARTITION BY series ORDER BY low)"
    positions_df = histogram_df.selectExpr(
        "*", f"below_range + {running_sum} - weight AS below"
    ).selectExpr(
        "*", "(size + 1) DIV 2 - below AS first", "(size + 2) DIV 2 - below AS second"
    )
    buckets_by_series = defaultdict(list)
    for bucket in positions_df.where("first <= weight AND second >= 1").collect():
        buckets_by_series[bucket.series].append(bucket)
    return buckets_by_series


def _resolve_median_bounds(median_buckets: list[Row]) -> tuple[float, float] | None:
    if len(median_buckets) == 2:
        return min(bucket.high for bucket in median_buckets), max(
            bucket.low for bucket in median_buckets
        )
    (bucket,) = median_buckets
    if bucket.low == bucket.high:
        return bucket.low, bucket.high
    value_by_position = {1: bucket.low, bucket.weight: bucket.high}
    if bucket.first in value_by_position and bucket.second in value_by_position:
        return value_by_position[bucket.first], value_by_position[bucket.second]
    return None
