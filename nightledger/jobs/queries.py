"""Entry points that run each batch job end to end from a directory of input tables.

A job writes under ``output_dir``, which defaults to a new path in the cluster's shared directory.
Rerunning it with the same ``output_dir`` replaces its previous output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from nightledger.incremental.sightings import apply_raw_updates
from nightledger.jobs import etl
from nightledger.jobs.refresh import refresh_dashboards
from nightledger.plans.cleaning import Cleaner
from nightledger.plans.market import RawMarket, WarehouseMarket
from nightledger.plans.star import LazyWarehouseTables
from nightledger.quality.diff import compare_builds
from nightledger.quality.report import compute_load_checks
from nightledger.reports.dashboards import market_report
from nightledger.runtime import map_concurrently, generate_run_path, stage
from nightledger.schemas import DIM_LISTING, Tables
from nightledger.sources.raw_csv import parse_delivered_files
from nightledger.sources.tables import InputTableCatalog, read_table
from nightledger.sources.versions import SnapshotTable, VersionStore


def scan_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered listing files into typed records, mapping columns by header name."""
    return parse_delivered_files(
        read_table(spark, data_dir, "raw_files"), "listings"
    ).drop("position")


def scan_calendar_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered calendar files into typed records, mapping columns by header name."""
    return parse_delivered_files(
        read_table(spark, data_dir, "raw_files"), "calendar"
    ).drop("position")


def scan_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered review files into typed records, mapping columns by header name."""
    return parse_delivered_files(
        read_table(spark, data_dir, "raw_files"), "reviews"
    ).drop("position")


def etl_csv_to_processed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the five processed tables from the delivered CSV files and return the quality report."""
    raw_tables = etl.parse_delivered_tables(read_table(spark, data_dir, "raw_files"))
    return etl.run_etl(
        spark, raw_tables, output_dir or generate_run_path(spark, "processed")
    )


def etl_full_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the five processed tables from the full raw tables and return the quality report."""
    raw_tables = InputTableCatalog(spark, data_dir)
    return etl.run_etl(
        spark, raw_tables, output_dir or generate_run_path(spark, "processed")
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ten dashboard datasets from one snapshot and return their control totals."""
    market = RawMarket.in_folder(spark, data_dir)
    return refresh_dashboards(
        spark, market, output_dir or generate_run_path(spark, "dashboards")
    )
