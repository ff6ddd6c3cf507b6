"""Run the rental market jobs from the command line, or through spark-submit."""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from nightledger.catalogue import discover_queries
from nightledger.incremental.fact import IncrementalFactTable
from nightledger.incremental.summary import MonthlySummary
from nightledger.incremental.warehouse import IncrementalWarehouse
from nightledger.jobs import etl, load
from nightledger.jobs.publish import publish_tables
from nightledger.jobs.refresh import refresh_dashboards
from nightledger.jobs.screening import ScreeningStore
from nightledger.plans.cleaning import Home
from nightledger.plans.market import Market, WarehouseMarket
from nightledger.plans.measures import MEASURES, evaluate_measures, build_rollup_levels
from nightledger.plans.to_date import compute_revenue_to_date
from nightledger.quality.diff import compare_builds
from nightledger.quality.report import compute_load_checks
from nightledger.reports.dashboards import DATASETS
from nightledger.reports.exported import processed_market, published_market
from nightledger.runtime import build_session
from nightledger.sources.catalog import Warehouse
from nightledger.sources.database import Database, DatabaseSettings
from nightledger.sources.processed_csv import read_processed
from nightledger.sources.tables import InputTableCatalog, read_table
from nightledger.streaming.area_activity import AreaActivityStream
from nightledger.streaming.fact_ingest import FactIngestStream
from nightledger.streaming.night_state import NightStateStream
from nightledger.streaming.review_totals import ReviewTotalsStream

DATABASE_PREFIX = "NIGHTLEDGER_DB_"

_RAW_READERS = {
    "csv": etl.tables_from_csv,
    "parquet": InputTableCatalog,
    "deliveries": lambda spark, folder: etl.parse_delivered_tables(
        read_table(spark, folder, "raw_files")
    ),
}

# Maps each query that appends changes to the class that manages its tables.
_INCREMENTAL_STORES = {
    "fact_upsert": IncrementalFactTable,
    "monthly_summary_refresh": MonthlySummary,
    "warehouse_incremental_refresh": IncrementalWarehouse,
    "stream_fact_ingest": FactIngestStream,
    "stream_night_state": NightStateStream,
    "stream_daily_area_activity": AreaActivityStream,
    "stream_review_summary": ReviewTotalsStream,
}

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 if a strict load rejected a table, else 0."""
    options = _build_parser().parse_args(argv)
    result = options.run(spark or build_session(), options)
    if result is None:
        return 0
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
    is_strict_load = options.run is _run_load and not options.quarantine
    return int(
        is_strict_load and not result.where(result.status == load.REFUSED).isEmpty()
    )


def _run_etl(spark: SparkSession, options: Options) -> DataFrame:
    """Clean raw input, export the five processed tables and report their quality."""
    raw_tables = _RAW_READERS[options.format](spark, options.raw)
    default_location = Home(options.city, options.state, options.country)
    return etl.run_etl(spark, raw_tables, options.processed, default_location)


def _run_load(spark: SparkSession, options: Options) -> DataFrame:
    """Recreate the warehouse from the processed tables."""
    records = read_processed(spark, options.processed)
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    if not options.quarantine:
        return load.load_strictly(records, warehouse)
    load.load_with_quarantine(records, warehouse)
    return load.load_outcomes(warehouse)


def _run_verify(spark: SparkSession, options: Options) -> DataFrame:
    """Check row counts, date range, flags and prices of the loaded warehouse."""
    return compute_load_checks(_open_warehouse(spark, options).tables())


def _run_publish(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the warehouse to the database in NIGHTLEDGER_DB_URL, _USER and _PASSWORD."""
    database = _connect_database(spark)
    return publish_tables(_open_warehouse(spark, options).tables(), database)


def _run_screen(spark: SparkSession, options: Options) -> DataFrame:
    """Count the fields of all processed records, and keep the ragged ones with their text."""
    return ScreeningStore(spark, options.output).run(options.processed)


def _run_diff(spark: SparkSession, options: Options) -> DataFrame:
    """Compare the warehouse with an earlier one, telling changes from renumbered keys."""
    baseline = Warehouse(
        spark, options.before, f"{options.namespace}_before"
    ).register()
    return compare_builds(baseline.tables(), _open_warehouse(spark, options).tables())


def _run_compact(spark: SparkSession, options: Options) -> None:
    """Fold the changes that a merge or a stream has appended into its tables."""
    _INCREMENTAL_STORES[options.name](spark, options.output).compact()


def _run_refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Store the dashboard datasets."""
    return refresh_dashboards(spark, _market(spark, options), options.output)


def _run_report(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate one dashboard dataset."""
    return DATASETS[options.dataset](_market(spark, options))


def _run_measure(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate any measures by any attributes."""
    levels = (
        build_rollup_levels(*options.by) if options.subtotals and options.by else None
    )
    return evaluate_measures(
        _market(spark, options), options.measures, options.by, levels
    )


def _run_to_date(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate month-, quarter- and year-to-date revenue."""
    return compute_revenue_to_date(_market(spark, options), options.by)


def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run any query, merge, stream or model over a folder of Parquet input tables."""
    output_kwargs = {"output_dir": options.output} if options.output else {}
    return discover_queries()[options.name](spark, options.tables, **output_kwargs)


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace).register()


def _connect_database(spark: SparkSession) -> Database:
    names = (setting.name for setting in fields(DatabaseSettings))
    settings = {
        name: os.environ.get(DATABASE_PREFIX + name.upper(), "") for name in names
    }
    return Database(spark, DatabaseSettings.from_mapping(settings))


def _market(spark: SparkSession, options: Options) -> Market:
    if options.processed:
        market = processed_market(spark, options.processed)
    elif options.database:
        market = published_market(_connect_database(spark))
    else:
        market = WarehouseMarket(_open_warehouse(spark, options).tables())
    return market.sliced(**{attribute: values for attribute, *values in options.slice})


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to show if it isn't saved"
    )

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("--warehouse", required=True, metavar="FOLDER")
    warehouse_args.add_argument("--namespace", default="rentals")

    market_args = argparse.ArgumentParser(add_help=False)
    source = market_args.add_mutually_exclusive_group(required=True)
    source.add_argument("--warehouse", metavar="FOLDER")
    source.add_argument(
        "--processed", metavar="FOLDER", help="read processed CSV without a load"
    )
    source.add_argument(
        "--database", action="store_true", help="read what publish has stored"
    )
    market_args.add_argument("--namespace", default="rentals")
    market_args.add_argument(
        "--slice",
        nargs="+",
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "VALUE"),
    )

    parser = argparse.ArgumentParser(prog="nightledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*parents, output_args],
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("etl", _run_etl)
    add_arg("--raw", required=True, metavar="FOLDER")
    add_arg("--format", choices=_RAW_READERS, default="csv")
    add_arg("--processed", required=True, metavar="FOLDER")
    for field in fields(Home):
        add_arg(
            f"--{field.name}",
            default=field.default,
            help=f"for listings without a {field.name}",
        )

    add_arg = add_command("load", _run_load, warehouse_args)
    add_arg("--processed", required=True, metavar="FOLDER")
    add_arg(
        "--quarantine",
        action="store_true",
        help="set bad records aside instead of stopping",
    )

    add_arg = add_command("screen", _run_screen)
    add_arg("--processed", required=True, metavar="FOLDER")
    add_arg("--output", required=True, metavar="FOLDER")

    add_arg = add_command("diff", _run_diff, warehouse_args)
    add_arg("--before", required=True, metavar="FOLDER")

    add_arg = add_command("compact", _run_compact)
    add_arg(
        "name",
        choices=_INCREMENTAL_STORES,
        metavar="NAME",
        help=", ".join(_INCREMENTAL_STORES),
    )
    add_arg(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the query keeps its tables",
    )

    add_command("verify", _run_verify, warehouse_args)
    add_command("publish", _run_publish, warehouse_args)

    add_arg = add_command("refresh", _run_refresh, market_args)
    add_arg("--output", required=True, metavar="FOLDER")

    add_arg = add_command("report", _run_report, market_args)
    add_arg("dataset", choices=DATASETS, metavar="DATASET", help=", ".join(DATASETS))

    add_arg = add_command("measure", _run_measure, market_args)
    measures_help = " ".join(
        f"{name}: {measure.meaning}" for name, measure in MEASURES.items()
    )
    add_arg(
        "measures", nargs="+", choices=MEASURES, metavar="MEASURE", help=measures_help
    )
    add_arg("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    add_arg("--subtotals", action="store_true")

    add_arg = add_command("to-date", _run_to_date, market_args)
    add_arg("--by", nargs="*", default=["date"], metavar="ATTRIBUTE")

    add_arg = add_command("query", _run_query)
    add_arg(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help=", ".join(discover_queries()),
    )
    add_arg("--tables", required=True, metavar="FOLDER")
    add_arg(
        "--output", metavar="FOLDER", help="where a query that stores tables keeps them"
    )
    return parser
