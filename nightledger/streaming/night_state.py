"""Track each night's current availability and price, handling late and duplicate updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.availability import availability_or_default
from nightledger.functions.dates import month_id
from nightledger.functions.money import PRICE_TYPE
from nightledger.functions.parsing import readable_amount
from nightledger.plans.cleaning import filter_valid_dates
from nightledger.schemas import UPDATE_ORDER_COLUMNS, to_ddl
from nightledger.sources.layout import MONTH_COLUMN, repartition_by_month_and_listing
from nightledger.sources.versions import ChangeLog
from nightledger.streaming.base import TableStream

_NIGHT_KEY_COLUMNS = {"listing_id": "BIGINT", "date": "DATE", MONTH_COLUMN: "INT"}
_LATEST_UPDATE_COLUMNS = {
    **UPDATE_ORDER_COLUMNS,
    "available": "STRING",
    "price": PRICE_TYPE,
}
_LAST_PRICED_UPDATE_COLUMNS = {**UPDATE_ORDER_COLUMNS, "price": PRICE_TYPE}


class NightStateStream(TableStream):
    """Stores each night's latest update and latest priced update, partitioned by month.

    Both are max aggregates, so arrival order and duplicates don't affect the result. Each batch
    appends its own partial aggregates without reading the table, and they are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        columns = {
            **_NIGHT_KEY_COLUMNS,
            **_LATEST_UPDATE_COLUMNS,
            "last_priced": f"STRUCT<{to_ddl(_LAST_PRICED_UPDATE_COLUMNS)}>",
        }
        self.table = ChangeLog(spark, f"{folder}/nights", columns, by=MONTH_COLUMN)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        updates_df = filter_valid_dates(
            source_df.dropna(subset="listing_id")
        ).withColumns(
            {
                MONTH_COLUMN: month_id(F.col("date")),
                "available": availability_or_default(),
                "price": readable_amount("price"),
            }
        )
        last_priced = F.when(
            F.col("price").isNotNull(), F.struct(*_LAST_PRICED_UPDATE_COLUMNS)
        )
        return updates_df.select(
            *_NIGHT_KEY_COLUMNS,
            *_LATEST_UPDATE_COLUMNS,
            last_priced.alias("last_priced"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(_compact_and_repartition(batch_df), batch_id)

    def compact(self) -> None:
        """Compact the table to one row per listing and night to speed up reads."""
        self.table.compact(_compact_and_repartition)

    def read(self) -> DataFrame:
        return _current(self.table.read()).select(
            "listing_id",
            "date",
            "update_id",
            "scraped_at",
            "available",
            "price",
            F.col("last_priced.price").alias("last_known_price"),
        )


def _current(sightings: DataFrame) -> DataFrame:
    latest_update = F.max(F.struct(*_LATEST_UPDATE_COLUMNS)).alias("latest")
    nights_df = sightings.groupBy(*_NIGHT_KEY_COLUMNS).agg(
        latest_update, F.max("last_priced").alias("last_priced")
    )
    return nights_df.select(*_NIGHT_KEY_COLUMNS, "latest.*", "last_priced")


def _compact_and_repartition(sightings: DataFrame) -> DataFrame:
    return repartition_by_month_and_listing(_current(sightings), day="date")
