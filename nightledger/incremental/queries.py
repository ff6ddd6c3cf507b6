"""Queries that build a table from the inputs in ``data_dir``, merge updates and read it back.

Each writes to ``output_dir``, which defaults to a new folder under the cluster's shared folder.
Rerunning with the same ``output_dir`` resumes from the stored state and merges only new updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightledger.incremental.fact import IncrementalFactTable
from nightledger.incremental.listings import (
    PRICE_HISTORY_SCHEMA,
    ListingStore,
    LocationStore,
    build_price_history,
)
from nightledger.incremental.summary import MonthlySummary
from nightledger.incremental.warehouse import IncrementalWarehouse, describe_listings
from nightledger.plans import star
from nightledger.plans.cleaning import Cleaner
from nightledger.runtime import generate_run_path
from nightledger.sources.tables import InputTableCatalog
from nightledger.sources.versions import SnapshotTable


def fact_partitioned_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by month and return summary statistics per month.

    The layout is optimized for lookups by date and listing.
    """
    fact = IncrementalFactTable(spark, output_dir or generate_run_path(spark, "fact"))
    fact.store(
        star.build_availability_fact(Cleaner(InputTableCatalog(spark, data_dir)))
    )
    return fact.describe_months()


def fact_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert calendar updates into the stored fact table and return the result."""
    cleaner = Cleaner(InputTableCatalog(spark, data_dir))
    fact = IncrementalFactTable(spark, output_dir or generate_run_path(spark, "fact"))
    fact.start_from(cleaner)
    fact.merge(cleaner.raw["calendar_updates"])
    return fact.read()


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the summary by month and room type after calendar updates, with original revenue."""
    cleaner = Cleaner(InputTableCatalog(spark, data_dir))
    summary = MonthlySummary(spark, output_dir or generate_run_path(spark, "summary"))
    summary.start_from(cleaner)
    summary.merge(cleaner.raw["calendar_updates"])
    return summary.read()


def warehouse_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge listing and calendar updates into all five tables at once; summarize each listing."""
    raw = InputTableCatalog(spark, data_dir)
    warehouse = IncrementalWarehouse(
        spark, output_dir or generate_run_path(spark, "live")
    )
    warehouse.start_from(raw)
    warehouse.refresh(raw["listing_updates"], raw["calendar_updates"])
    return describe_listings(warehouse.tables())


def listing_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert listing updates and return each current raw record with its change type."""
    raw = InputTableCatalog(spark, data_dir)
    listings = ListingStore(spark, output_dir or generate_run_path(spark, "listings"))
    listings.start_from(raw["listings"])
    listings.merge(raw["listing_updates"])
    return listings.changes()


def dim_location_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new locations to the location dimension, preserving existing surrogate keys."""
    cleaner = Cleaner(InputTableCatalog(spark, data_dir))
    locations = LocationStore(
        spark, output_dir or generate_run_path(spark, "locations")
    )
    locations.start_from(star.build_location_dimension(cleaner))
    locations.append(
        cleaner.fill(cleaner.raw["listing_updates"], star.LOCATION_COLUMNS)
    )
    return locations.read()


def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each listing's advertised price and room type."""
    raw = InputTableCatalog(spark, data_dir)
    history = SnapshotTable(
        spark, output_dir or generate_run_path(spark, "history"), PRICE_HISTORY_SCHEMA
    )
    history.write(build_price_history(raw["listings"], raw["listing_updates"]))
    return history.read()
