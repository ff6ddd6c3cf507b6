"""Current listing records, the append-only location dimension and listing price history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import PRICE_TYPE
from nightledger.functions.parsing import readable_amount
from nightledger.incremental.sightings import mark_as_original, filter_newer_than_stored
from nightledger.operators.ranking import latest_per_key, with_surrogate_key
from nightledger.operators.sorted_rows import RangePartitionedRows
from nightledger.plans.cleaning import category_or_unknown
from nightledger.plans.star import LOCATION_SORT_COLUMNS
from nightledger.runtime import stage, union_all
from nightledger.schemas import DIM_LOCATION, LISTING_COLUMNS, UPDATE_ORDER_COLUMNS
from nightledger.sources.versions import AppendOnlyTable, SnapshotTable

PRICE_HISTORY_SCHEMA = {
    "listing_id": "BIGINT",
    "version": "INT",
    "price": PRICE_TYPE,
    "room_type": "STRING",
    "valid_from": "TIMESTAMP_NTZ",
    "valid_to": "TIMESTAMP_NTZ",
    "is_current": "BOOLEAN",
}


class ListingStore:
    """Stores the current raw record of each listing, for use as input to the next build."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(
            spark, folder, {**LISTING_COLUMNS, **UPDATE_ORDER_COLUMNS}
        )

    def start_from(self, listings: DataFrame) -> None:
        """Write the initial snapshot, if not yet stored."""
        self.table.write(mark_as_original(listings), version=0)

    def read(self) -> DataFrame:
        return self.table.read().select(*LISTING_COLUMNS)

    def merge(self, updates: DataFrame) -> None:
        """Upsert the latest update for each id, overwriting the whole record, even with nulls."""
        stored = self.table.read()
        latest = latest_per_key(
            updates.select(*stored.columns), ["id"], UPDATE_ORDER_COLUMNS
        )
        changes = filter_newer_than_stored(latest, stored, ["id"])
        if not changes.isEmpty():
            self.table.write(
                stored.join(changes, "id", "left_anti").unionByName(changes)
            )

    def changes(self) -> DataFrame:
        """Label current records ``inserted``, ``updated`` or ``unchanged`` since version 0."""
        record = F.struct(*LISTING_COLUMNS)
        originals = self.table.read_version(0).select("id", record.alias("original"))
        change_type = (
            F.when(F.col("original").isNull(), "inserted")
            .when(F.col("original") == record, "unchanged")
            .otherwise("updated")
        )
        joined = self.table.read().join(originals, "id", "left")
        return joined.select(
            *LISTING_COLUMNS, "update_id", change_type.alias("change_type")
        )


class LocationStore:
    """An append-only location dimension, which keeps existing surrogate keys stable."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = {**DIM_LOCATION.as_built().spark_types, "is_new": "BOOLEAN"}
        self.table = AppendOnlyTable(spark, folder, schema)

    def start_from(self, dimension: DataFrame) -> None:
        """Write the initial dimension, if not yet stored."""
        self.table.write(dimension.withColumn("is_new", F.lit(False)), version=0)

    def read(self) -> DataFrame:
        return self.table.read()

    def append(self, locations: DataFrame) -> None:
        """Append the cleaned ``locations`` that are new, assigning the next keys in sort order."""
        new_rows = build_new_dimension_rows(
            locations, self.read(), "location_id", LOCATION_SORT_COLUMNS
        )
        if not new_rows.isEmpty():
            self.table.write(new_rows.withColumn("is_new", F.lit(True)))


def build_new_dimension_rows(
    incoming: DataFrame, stored: DataFrame, key: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Assign the next surrogate keys to distinct ``sort_columns`` values not in ``stored``."""
    member = F.struct(*sort_columns).alias("member")
    new_members = (
        incoming.select(member)
        .distinct()
        .join(stored.select(member), "member", "left_anti")
    )
    max_key = stored.agg(F.max(key)).first()[0] or 0
    return stage(
        with_surrogate_key(new_members.select("member.*"), key, sort_columns, max_key)
    )


def build_price_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's advertised price and room type.

    The original record is the first version and has a null ``valid_from``. If a listing has
    several updates with the same timestamp, only the one with the highest ``update_id`` is kept.
    """
    tracked_columns = ["price", "room_type"]
    price = readable_amount("price").alias("price")
    columns = [F.col("id").alias("listing_id"), price, category_or_unknown("room_type")]
    update_rows = updates.select(
        *columns, F.col("scraped_at").alias("valid_from"), "update_id"
    )
    update_rows = latest_per_key(
        update_rows, ["listing_id", "valid_from"], ["update_id"]
    ).drop("update_id")
    records = union_all([update_rows, listings.select(*columns)])

    listing_key = ["listing_id"]
    versions = (
        RangePartitionedRows.of(records, [*listing_key, "valid_from"])
        .with_previous("before", tracked_columns, within=listing_key)
        .where(~F.col("before").eqNullSafe(F.struct(*tracked_columns)))
        .with_sum_before("earlier", F.lit(1), within=listing_key)
        .with_next("after", ["valid_from"], within=listing_key)
        .rows
    )
    return versions.select(
        "listing_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        *tracked_columns,
        "valid_from",
        F.col("after.valid_from").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )
