"""A summary by month and room type, maintained incrementally from calendar update deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import TOTAL_TYPE, ratio, sum_cents, to_cents
from nightledger.incremental.fact import IncrementalFactTable
from nightledger.plans.cleaning import Cleaner
from nightledger.plans.star import select_listing_attributes
from nightledger.runtime import union_all
from nightledger.sources.layout import MONTH_COLUMN
from nightledger.sources.versions import SnapshotTable

_GROUP_KEY_SCHEMA = {MONTH_COLUMN: "INT", "room_type": "STRING"}
_TOTALS_SCHEMA = {
    "nights": "BIGINT",
    "booked_nights": "BIGINT",
    "priced_nights": "BIGINT",
    "estimated_revenue": TOTAL_TYPE,
    "revenue_before": TOTAL_TYPE,
}


class MonthlySummary:
    """Incrementally maintained night, booking and revenue totals, excluding undated nights.

    Changes are first written to the change log of ``fact``. The summary is then versioned by the
    number of log versions it includes, so if a run fails between the two writes, the next run
    recovers and no delta is applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(
            spark, f"{folder}/summary", {**_GROUP_KEY_SCHEMA, **_TOTALS_SCHEMA}
        )
        self.fact = IncrementalFactTable(spark, f"{folder}/fact")
        listing_schema = {"listing_id": "BIGINT", "room_type": "STRING"}
        self._listings = SnapshotTable(spark, f"{folder}/listings", listing_schema)

    def start_from(self, cleaner: Cleaner) -> None:
        """Write the initial fact table and its summary, if not yet stored."""
        if not self.table.has_version(0):
            self.fact.start_from(cleaner)
            self._listings.write(select_listing_attributes(cleaner, ["room_type"]), 0)
            baseline = self._totals(self.fact.table.read(), sign=1)
            self._store(
                [baseline.withColumn("revenue_before", F.col("estimated_revenue"))], 0
            )

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each night and apply the resulting deltas to the summary."""
        self._catch_up()
        self.fact.merge(updates)
        self._catch_up()

    def compact(self) -> None:
        """Apply any pending deltas to the summary, then compact the fact table."""
        self._catch_up()
        self.fact.compact()

    def read(self) -> DataFrame:
        """Return the summary; ``revenue_before`` is each group's revenue before any updates."""
        return self.table.read().select(
            *_GROUP_KEY_SCHEMA,
            "nights",
            "booked_nights",
            ratio(F.col("booked_nights"), F.col("nights")).alias("booking_rate"),
            F.expr(
                "IF(priced_nights > 0, estimated_revenue, NULL) AS estimated_revenue"
            ),
            "revenue_before",
        )

    def _catch_up(self) -> None:
        pending_version = max(self.table.versions.finished())
        if self.fact.changes.has_version(pending_version):
            additions = self._totals(
                self.fact.changes.read_version(pending_version), sign=1
            )
            retractions = self._totals(self.fact.replaced_by(pending_version), sign=-1)
            self._store(
                [self.table.read(), additions, retractions], pending_version + 1
            )

    def _totals(self, nights: DataFrame, sign: int) -> DataFrame:
        """Aggregate fact rows into signed totals per month and listing; drop unknown listings."""
        cents = to_cents(F.col("estimated_revenue"))
        per_listing = (
            nights.dropna(subset="date_id")
            .groupBy(MONTH_COLUMN, "listing_id")
            .agg(
                (sign * F.count("*")).alias("nights"),
                (sign * F.sum("booked_flag")).alias("booked_nights"),
                (sign * F.count(cents)).alias("priced_nights"),
                sum_cents(sign * cents).alias("estimated_revenue"),
            )
        )
        return per_listing.join(self._listings.read(), "listing_id")

    def _store(self, partial_totals: list[DataFrame], version: int) -> None:
        sums = (F.sum(name).alias(name) for name in _TOTALS_SCHEMA)
        self.table.write(
            union_all(partial_totals).groupBy(*_GROUP_KEY_SCHEMA).agg(*sums), version
        )
