"""Incremental maintenance of the five warehouse tables, with atomic commits and stable keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import sum_cents, to_cents
from nightledger.incremental.fact import (
    STORED_FACT_SCHEMA,
    build_fact_updates,
    apply_fact_changes,
)
from nightledger.incremental.fills import ImputationStore
from nightledger.incremental.listings import build_new_dimension_rows
from nightledger.incremental.sightings import (
    has_valid_night_key,
    mark_as_original,
    filter_newer_than_stored,
    get_new_invalid_updates,
)
from nightledger.operators.lookup import lookup
from nightledger.operators.ranking import latest_per_key
from nightledger.plans import star
from nightledger.plans.cleaning import MEDIAN_SERIES, Cleaner, Home
from nightledger.runtime import run_concurrently, map_concurrently, stage
from nightledger.schemas import (
    AREA_GROUP,
    DIM_DATE,
    DIM_LISTING,
    DIM_LOCATION,
    DIM_ROOM_TYPE,
    FACT_AVAILABILITY,
    INPUT_TABLES,
    UPDATE_ORDER_COLUMNS,
    WAREHOUSE_TABLES,
    Table,
    Tables,
    to_ddl,
)
from nightledger.sources.files import Location
from nightledger.sources.layout import (
    repartition_by_month_and_listing,
    add_month_column,
)
from nightledger.sources.versions import AppendOnlyTable, SnapshotTable, VersionStore

_FULL_SNAPSHOT_MARKER = "_WHOLE"
_DIMENSION_SORT_COLUMNS = {
    DIM_ROOM_TYPE: ("room_type",),
    DIM_LOCATION: star.LOCATION_SORT_COLUMNS,
}
_TABLE_SCHEMAS = {table: table.as_built().spark_types for table in WAREHOUSE_TABLES}
_TABLE_SCHEMAS[DIM_LISTING] |= UPDATE_ORDER_COLUMNS
_TABLE_SCHEMAS[FACT_AVAILABILITY] = STORED_FACT_SCHEMA
_REVIEW_SUMMARY_SCHEMA = {
    n: _TABLE_SCHEMAS[DIM_LISTING][n]
    for n in ("listing_id", *star.REVIEW_SUMMARY_COLUMNS)
}


class IncrementalWarehouse:
    """A warehouse stored as a full snapshot plus one delta version per refresh.

    Each version covers all five tables, so readers see a refresh atomically, and a refresh writes
    only its changes. Missing values are always imputed as in the initial build.
    """

    def __init__(self, spark: SparkSession, base_dir: str, home: Home = Home()):
        self._spark, self._home = spark, home
        self._versions = VersionStore(spark, f"{base_dir}/tables")
        self._fills = ImputationStore(spark, f"{base_dir}/fills")
        self._reviews = SnapshotTable(
            spark, f"{base_dir}/reviews", _REVIEW_SUMMARY_SCHEMA
        )
        updates_schema = INPUT_TABLES["calendar_updates"]
        self.set_aside = AppendOnlyTable(spark, f"{base_dir}/set_aside", updates_schema)

    def start_from(self, raw_tables: Mapping[str, DataFrame]) -> None:
        """Build and write the initial snapshot, unless a committed version already exists."""
        if not self._versions.finished():
            cleaner = Cleaner(raw_tables, self._home)
            self._fills.start_from(cleaner, MEDIAN_SERIES)
            self._reviews.write(star.summarise_reviews(raw_tables["reviews"]), 0)
            initial_tables = star.build_tables(cleaner)
            self._write(
                {table: mark_as_original(df) for table, df in initial_tables.items()},
                whole=True,
            )

    def tables(self) -> dict[Table, DataFrame]:
        """Return the five tables as of the latest committed version."""
        return {
            table: df.select(*table.columns) for table, df in self._current().items()
        }

    def refresh(self, listing_updates: DataFrame, calendar_updates: DataFrame) -> None:
        """Upsert the latest update for each listing and night, and add any new dimension rows.

        Calendar updates without a valid night key are quarantined in ``set_aside``.
        """
        stored_tables = self._scan(self._live_folders())
        tasks = [
            lambda: self._listing_changes(listing_updates, stored_tables),
            lambda: self._night_changes(calendar_updates, stored_tables),
            lambda: get_new_invalid_updates(calendar_updates, self.set_aside.read()),
        ]
        listing_changes, night_changes, invalid_df = run_concurrently(
            self._spark, tasks
        )
        if not invalid_df.isEmpty():
            self.set_aside.write(invalid_df)
        if not (
            listing_changes[DIM_LISTING].isEmpty()
            and night_changes[FACT_AVAILABILITY].isEmpty()
        ):
            self._write({**listing_changes, **night_changes}, whole=False)

    def compact(self) -> None:
        """Write a new full snapshot, so that readers no longer need any earlier version."""
        if len(self._live_folders()) > 1:
            self._write(self._current(), whole=True)

    def _listing_changes(self, updates_df: DataFrame, stored_tables: Tables) -> Tables:
        stored_df = stored_tables[DIM_LISTING].withColumnRenamed("listing_id", "id")
        latest_df = latest_per_key(updates_df, ["id"], UPDATE_ORDER_COLUMNS)
        changed_df = filter_newer_than_stored(latest_df, stored_df, ["id"])
        cleaner = self._fills.cleaner(changed_df, self._home)
        new_dim_rows = {
            table: build_new_dimension_rows(
                cleaner.listings(*sort_cols),
                stored_tables[table],
                table.key[0],
                sort_cols,
            )
            for table, sort_cols in _DIMENSION_SORT_COLUMNS.items()
        }
        dimensions = (
            stored_tables[table].unionByName(df) for table, df in new_dim_rows.items()
        )
        listing_cols = [
            name
            for name in DIM_LISTING.columns
            if name not in star.REVIEW_SUMMARY_COLUMNS
        ]
        listings_df = (
            star.build_listing_dimension(cleaner, *dimensions, listing_cols)
            .join(
                changed_df.select(
                    F.col("id").alias("listing_id"), *UPDATE_ORDER_COLUMNS
                ),
                "listing_id",
            )
            .join(self._reviews.read(), "listing_id", "left")
            .fillna(0, "actual_review_count")
        )
        return {**new_dim_rows, DIM_LISTING: stage(listings_df)}

    def _night_changes(self, updates_df: DataFrame, stored_tables: Tables) -> Tables:
        incoming_df = build_fact_updates(updates_df, self._fills.cleaner())
        changed_df = filter_newer_than_stored(
            incoming_df, stored_tables[FACT_AVAILABILITY], list(FACT_AVAILABILITY.key)
        )
        dates_df = star.date_dimension(updates_df.where(has_valid_night_key()))
        new_dates_df = dates_df.join(stored_tables[DIM_DATE], "date_id", "left_anti")
        return {FACT_AVAILABILITY: changed_df, DIM_DATE: new_dates_df}

    def _current(self) -> Tables:
        snapshot_dir, *delta_dirs = version_dirs = self._live_folders()
        tables = self._scan(version_dirs)
        if delta_dirs:
            fact_dfs = (
                self._scan(dirs)[FACT_AVAILABILITY]
                for dirs in ([snapshot_dir], delta_dirs)
            )
            tables[FACT_AVAILABILITY] = apply_fact_changes(*fact_dfs)
            listings_df = tables[DIM_LISTING]
            tables[DIM_LISTING] = latest_per_key(
                listings_df, DIM_LISTING.key, UPDATE_ORDER_COLUMNS
            )
        return tables

    def _live_folders(self) -> list[Location]:
        """Return the directories of the latest full snapshot and the deltas after it."""
        live_dirs = []
        for version_dir in reversed(self._versions.finished().values()):
            live_dirs.insert(0, version_dir)
            if (version_dir / _FULL_SNAPSHOT_MARKER).exists():
                return live_dirs
        raise FileNotFoundError(
            f"no tables have been stored in {self._versions.root.path}"
        )

    def _scan(self, version_dirs: Iterable[Location]) -> dict[Table, DataFrame]:
        return {
            table: self._spark.read.schema(to_ddl(schema)).parquet(
                *((version_dir / table.name).path for version_dir in version_dirs)
            )
            for table, schema in _TABLE_SCHEMAS.items()
        }

    def _write(self, tables: Tables, whole: bool) -> None:
        def write_table(table: Table) -> None:
            df = tables[table]
            if table is FACT_AVAILABILITY:
                df = repartition_by_month_and_listing(add_month_column(df))
            typed_cols = (
                F.col(name).cast(dtype) for name, dtype in _TABLE_SCHEMAS[table].items()
            )
            df.select(*typed_cols).write.parquet((version_dir / table.name).path)

        with self._versions.writing() as version_dir:
            map_concurrently(self._spark, tables, write_table)
            if whole:
                (version_dir / _FULL_SNAPSHOT_MARKER).touch()


def describe_listings(tables: Tables) -> DataFrame:
    """Return each listing with its foreign keys, dimension attributes and totals over dated nights."""
    dates_df = tables[DIM_DATE].select("date_id", "date")
    revenue = sum_cents(to_cents(F.col("estimated_revenue"))).alias("estimated_revenue")
    night_totals_df = (
        lookup(tables[FACT_AVAILABILITY], dates_df, "date_id", "inner")
        .groupBy("listing_id")
        .agg(F.count("*").alias("nights"), F.max("date").alias("last_date"), revenue)
    )
    listings_df = lookup(tables[DIM_LISTING], tables[DIM_ROOM_TYPE], "room_type_id")
    areas_df = tables[DIM_LOCATION].select("location_id", AREA_GROUP)
    listings_df = lookup(listings_df, areas_df, "location_id")
    output_cols = ("listing_id", *DIM_LISTING.parents, "room_type", AREA_GROUP, "price")
    joined_df = listings_df.select(*output_cols, "actual_review_count").join(
        night_totals_df, "listing_id", "left"
    )
    return joined_df.fillna(0, ["nights", "estimated_revenue"])
