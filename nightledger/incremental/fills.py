"""Imputation values from a market's initial build, persisted for later merges."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nightledger.operators.medians import MedianBounds
from nightledger.plans.cleaning import Cleaner, Home
from nightledger.sources.versions import SnapshotTable

_MEDIAN_BOUNDS_SCHEMA = {
    "series": "STRING",
    "lower": "DOUBLE",
    "upper": "DOUBLE",
    "count": "BIGINT",
}


class ImputationStore:
    """Stores the original listing prices and medians so that merges don't need the raw tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._prices = SnapshotTable(
            spark, f"{folder}/prices", {"id": "BIGINT", "price": "STRING"}
        )
        self._middles = SnapshotTable(spark, f"{folder}/medians", _MEDIAN_BOUNDS_SCHEMA)

    def start_from(self, cleaner: Cleaner, series: Sequence[str]) -> None:
        """Write the listing prices and the medians of ``series``, if not yet stored."""
        if self._middles.has_version(0):
            return
        self._prices.write(cleaner.raw["listings"], 0)
        median_rows = [
            {"series": name, **(bounds or MedianBounds(0.0, 0.0, 0))._asdict()}
            for name, bounds in cleaner.middles(series).items()
        ]
        self._middles.write(
            self._middles.spark.createDataFrame(pa.Table.from_pylist(median_rows)), 0
        )

    def cleaner(
        self, listings: DataFrame | None = None, home: Home = Home()
    ) -> Cleaner:
        """Build a cleaner from the stored medians; ``listings`` defaults to the stored prices."""
        median_bounds = {
            name: MedianBounds(lower, upper, count) if count else None
            for name, lower, upper, count in self._middles.read().collect()
        }
        listings = self._prices.read() if listings is None else listings
        return Cleaner({"listings": listings}, home, median_bounds)
