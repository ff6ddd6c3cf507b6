"""Aggregate calendar updates by area and scrape date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.availability import is_booked
from nightledger.functions.dates import month_id
from nightledger.functions.money import TOTAL_TYPE, mean_amount, sum_cents, to_cents
from nightledger.functions.parsing import readable_amount
from nightledger.plans.cleaning import category_or_unknown
from nightledger.schemas import AREA_GROUP
from nightledger.sources.versions import ChangeLog, SnapshotTable
from nightledger.streaming.base import TableStream, filter_unseen_rows

_UPDATE_COLUMNS = {
    "update_id": "BIGINT",
    "listing_id": "BIGINT",
    "scrape_date": "DATE",
    "timely": "BOOLEAN",
    "booked": "BOOLEAN",
    "cents": "BIGINT",
    "scrape_month": "INT",
}
_KEY_COLUMNS = {"scrape_date": "DATE", AREA_GROUP: "STRING"}
_TOTAL_COLUMNS = {
    "timely_updates": "BIGINT",
    "booked_updates": "BIGINT",
    "priced_updates": "BIGINT",
    "price_total": TOTAL_TYPE,
    "late_updates": "BIGINT",
}


class AreaActivityStream(TableStream):
    """Counts deduplicated updates; those delayed beyond ``late_after`` are counted separately.

    ``listings`` is only required to process new batches, not to read or compact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        listings: DataFrame | None = None,
        late_after: timedelta = timedelta(hours=72),
    ):
        super().__init__(folder)
        self._listings = listings
        self._late_after = late_after
        self.seen = ChangeLog(
            spark, f"{folder}/seen", _UPDATE_COLUMNS, by="scrape_month"
        )
        self.table = SnapshotTable(
            spark, f"{folder}/activity", {**_KEY_COLUMNS, **_TOTAL_COLUMNS}
        )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        is_timely = F.col("received_at") <= F.col("scraped_at") + F.lit(
            self._late_after
        )
        scrape_date = F.col("scraped_at").cast("date")
        return source_df.dropna(subset="listing_id").select(
            "update_id",
            "listing_id",
            scrape_date.alias("scrape_date"),
            is_timely.alias("timely"),
            (is_timely & is_booked()).alias("booked"),
            F.when(is_timely, to_cents(readable_amount("price"))).alias("cents"),
            month_id(scrape_date).alias("scrape_month"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates of an update share a scrape date, so other month partitions can be pruned.
        seen_df = self.seen.read_touched_by(batch_df)
        self.seen.write(filter_unseen_rows(batch_df, seen_df, ["update_id"]), batch_id)
        areas_df = self._listings.select(
            F.col("id").alias("listing_id"), category_or_unknown(AREA_GROUP)
        )
        batch_totals_df = (
            self.seen.read_version(batch_id)
            .groupBy("listing_id", "scrape_date")
            .agg(
                F.count_if("timely").alias("timely_updates"),
                F.count_if("booked").alias("booked_updates"),
                F.count("cents").alias("priced_updates"),
                sum_cents(F.col("cents")).alias("price_total"),
                F.count_if(~F.col("timely")).alias("late_updates"),
            )
            .join(areas_df, "listing_id")
            .drop("listing_id")
        )
        grouped = self.table.read().unionByName(batch_totals_df).groupBy(*_KEY_COLUMNS)
        self.table.write(
            grouped.agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)), batch_id
        )

    def compact(self) -> None:
        """Compact the seen updates into files sorted by update ID within each month partition."""
        self.seen.compact(lambda df: df.sort("scrape_month", "update_id"))

    def read(self) -> DataFrame:
        average_price = mean_amount(
            F.col("price_total"), F.col("priced_updates")
        ).alias("average_price")
        return self.table.read().select(
            *_KEY_COLUMNS,
            "timely_updates",
            "booked_updates",
            average_price,
            "late_updates",
        )
