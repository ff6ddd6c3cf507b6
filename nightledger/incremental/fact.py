"""The stored availability fact table, with incremental upserts of calendar updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import TOTAL_TYPE, sum_cents, to_cents
from nightledger.incremental.fills import ImputationStore
from nightledger.incremental.sightings import (
    get_latest_calendar_updates,
    mark_as_original,
    filter_newer_than_stored,
    get_new_invalid_updates,
)
from nightledger.operators.lookup import lookup, apply_bloom_filter
from nightledger.operators.ranking import latest_per_key
from nightledger.plans.cleaning import NIGHT_PRICE, Cleaner
from nightledger.plans.star import build_availability_fact, fact_rows
from nightledger.runtime import run_concurrently, stage
from nightledger.schemas import FACT_AVAILABILITY, INPUT_TABLES, UPDATE_ORDER_COLUMNS
from nightledger.sources.layout import (
    MONTH_COLUMN,
    repartition_by_month_and_listing,
    add_month_column,
)
from nightledger.sources.versions import AppendOnlyTable, ChangeLog, PartitionedTable

STORED_FACT_SCHEMA = {
    **FACT_AVAILABILITY.spark_types,
    **UPDATE_ORDER_COLUMNS,
    MONTH_COLUMN: "INT",
}

_FACT_KEY = list(FACT_AVAILABILITY.key)


class IncrementalFactTable:
    """A merge-on-read fact table partitioned by month. Each row records its source update, if any.

    A merge only appends to ``changes``, which is applied to the base ``table`` at read time.
    ``compact`` writes the changes into the base table; run it once the change log grows large.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedTable(
            spark, f"{folder}/nights", STORED_FACT_SCHEMA, by=MONTH_COLUMN
        )
        self.changes = ChangeLog(spark, f"{folder}/changes", STORED_FACT_SCHEMA)
        raw_update_schema = INPUT_TABLES["calendar_updates"]
        self.set_aside = AppendOnlyTable(
            spark, f"{folder}/set_aside", raw_update_schema
        )
        self._fills = ImputationStore(spark, f"{folder}/fills")

    def store(self, fact: DataFrame) -> None:
        """Write fact rows, overwriting the month partitions that they belong to."""
        self.table.write(
            repartition_by_month_and_listing(mark_as_original(add_month_column(fact)))
        )

    def start_from(self, cleaner: Cleaner) -> None:
        """Write the initial fact table and the imputation values for merges, if not yet stored."""
        self._fills.start_from(cleaner, [NIGHT_PRICE])
        if not self.table.has_version(0):
            self.store(build_availability_fact(cleaner))

    def read(self) -> DataFrame:
        nights = self.table.read()
        if self.changes.pending():
            nights = apply_fact_changes(nights, self.changes.read())
        return nights.select(*FACT_AVAILABILITY.columns, "update_id")

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each night, replacing all existing rows for that night.

        Prices are imputed as in the initial build. Updates without a listing id or a valid date
        have no usable key and are quarantined in ``set_aside``.
        """

        def log_changes() -> None:
            incoming = build_fact_updates(updates, self._fills.cleaner())
            stored = self.table.read_touched_by(incoming).unionByName(
                self.changes.read()
            )
            if not (
                changes := filter_newer_than_stored(incoming, stored, _FACT_KEY)
            ).isEmpty():
                self.changes.write(
                    changes.sortWithinPartitions(MONTH_COLUMN, *_FACT_KEY)
                )

        def quarantine_invalid_updates() -> None:
            if not (
                invalid := get_new_invalid_updates(updates, self.set_aside.read())
            ).isEmpty():
                self.set_aside.write(invalid)

        run_concurrently(
            updates.sparkSession, [log_changes, quarantine_invalid_updates]
        )

    def compact(self) -> None:
        """Rewrite the month partitions that have pending changes. Read results are unaffected."""
        if self.changes.pending():
            changes = self.changes.read()
            merged = apply_fact_changes(self.table.read_touched_by(changes), changes)
            self.table.write(repartition_by_month_and_listing(merged))
            self.changes.compact(lambda applied: applied.limit(0))

    def replaced_by(self, version: int) -> DataFrame:
        """Return the rows superseded by the given pending version of the change log."""
        incoming = self.changes.read_version(version)
        prior_changes = self.changes.read_versions(
            n for n in self.changes.pending() if n < version
        )
        tables = (self.table.read_touched_by(incoming), prior_changes)
        candidates = apply_fact_changes(
            *(stage(apply_bloom_filter(df, incoming, _FACT_KEY)) for df in tables)
        )
        return lookup(candidates, incoming.select(*_FACT_KEY), _FACT_KEY, "left_semi")

    def describe_months(self) -> DataFrame:
        """Return the row count, listing count, date range and revenue of each stored month."""
        per_listing = (
            add_month_column(self.read())
            .groupBy(MONTH_COLUMN, "listing_id")
            .agg(
                F.count("*").alias("rows"),
                F.min("date_id").alias("first"),
                F.max("date_id").alias("last"),
                sum_cents(to_cents(F.col("estimated_revenue"))).alias("revenue"),
            )
        )
        return per_listing.groupBy(MONTH_COLUMN).agg(
            F.sum("rows").alias("row_count"),
            F.count("listing_id").alias("listing_count"),
            F.min("first").alias("first_date_id"),
            F.max("last").alias("last_date_id"),
            F.zeroifnull(F.sum("revenue")).cast(TOTAL_TYPE).alias("estimated_revenue"),
        )


def build_fact_updates(updates: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Convert the latest update for each night to a fact row and materialize the result."""
    latest = cleaner.priced(stage(get_latest_calendar_updates(updates)))
    return stage(add_month_column(fact_rows(latest, *UPDATE_ORDER_COLUMNS)))


def apply_fact_changes(nights: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change per key into ``nights``, replacing all rows with that key."""
    latest = latest_per_key(changes, _FACT_KEY, UPDATE_ORDER_COLUMNS)
    return lookup(
        nights, changes.select(*_FACT_KEY), _FACT_KEY, "left_anti"
    ).unionByName(latest)
