"""ETL job that turns raw input into five processed CSV tables and a data quality report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.ranking import latest_per_key
from nightledger.plans.cleaning import MEDIAN_SERIES, Cleaner, Home
from nightledger.plans.star import LazyWarehouseTables
from nightledger.quality.report import REPORT_COLUMNS, QualityObserver
from nightledger.runtime import run_concurrently, map_concurrently, stage
from nightledger.schemas import MARKET_TABLES, Tables, to_ddl
from nightledger.sources.processed_csv import write_processed
from nightledger.sources.raw_csv import parse_delivered_files, read_raw_folder
from nightledger.sources.versions import VersionStore

REPORT_NAME = "quality_report.parquet"


def tables_from_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three raw CSV files in a folder, staging them because a build rereads them."""
    tables = read_raw_folder(spark, folder)
    return map_concurrently(spark, tables, lambda table_name: stage(tables[table_name]))


def parse_delivered_tables(files_df: DataFrame) -> dict[str, DataFrame]:
    """Parse a table of delivered CSV files into staged raw tables.

    Listings may be redelivered, so they are deduplicated to the latest record per id, and those
    with a null id are dropped. All calendar and review records are kept.
    """

    def parse_table(table_name: str) -> DataFrame:
        records_df = parse_delivered_files(files_df, table_name)
        if table_name == "listings":
            valid_df = records_df.where(F.col("id").isNotNull())
            records_df = latest_per_key(valid_df, ["id"], ["file_id", "position"])
        return stage(records_df.select(*MARKET_TABLES[table_name]))

    return map_concurrently(files_df.sparkSession, MARKET_TABLES, parse_table)


def run_etl(
    spark: SparkSession,
    raw_tables: Mapping[str, DataFrame],
    processed_dir: str,
    home: Home = Home(),
) -> DataFrame:
    """Clean, build and export all five tables, and return their quality report.

    The report is non-blocking and is stored alongside the tables. The export atomically replaces
    the previous one once it is complete.
    """
    cleaner = Cleaner(raw_tables, home)
    compute_medians = partial(cleaner.medians, MEDIAN_SERIES)
    run_concurrently(
        spark, [partial(require_unique_ids, raw_tables["listings"]), compute_medians]
    )
    return export_tables(spark, LazyWarehouseTables(cleaner), processed_dir)


def export_tables(spark: SparkSession, tables: Tables, processed_dir: str) -> DataFrame:
    """Commit the tables as a new export, then write the quality report observed during the write."""
    observer = QualityObserver(spark)
    with VersionStore(spark, processed_dir).writing() as version_dir:
        map_concurrently(
            spark,
            tables,
            lambda t: write_processed(observer.watched(t, tables[t]), t, version_dir),
        )
    report_path = (version_dir / REPORT_NAME).path
    observer.report().write.parquet(report_path)
    return spark.read.schema(to_ddl(REPORT_COLUMNS)).parquet(report_path)


def require_unique_ids(listings: DataFrame) -> None:
    """Raise on duplicate listing ids, which would silently fan out those listings' nights."""
    duplicates_df = (
        listings.dropna(subset="id").groupBy("id").count().where("count > 1")
    )
    duplicate_count, example_id = duplicates_df.agg(F.count("*"), F.min("id")).first()
    if duplicate_count:
        raise ValueError(
            f"{duplicate_count} listing ids occur more than once, such as {example_id}"
        )
