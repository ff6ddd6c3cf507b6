"""Incrementally maintain each listing's review count and first and last review dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.parsing import valid_date
from nightledger.runtime import union_all
from nightledger.sources.versions import ChangeLog
from nightledger.streaming.base import TableStream, filter_unseen_rows

_REVIEW_KEY_COLUMNS = {"listing_id": "BIGINT", "id": "BIGINT"}
_TOTAL_COLUMNS = {
    "listing_id": "BIGINT",
    "distinct_reviews": "BIGINT",
    "first_review_date": "DATE",
    "last_review_date": "DATE",
}


class ReviewTotalsStream(TableStream):
    """Counts each review ID once per listing, even if it is redelivered with a different date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.seen = ChangeLog(spark, f"{folder}/seen", _REVIEW_KEY_COLUMNS)
        self.table = ChangeLog(spark, f"{folder}/totals", _TOTAL_COLUMNS)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.dropna(subset="listing_id").withColumn(
            "date", valid_date("date")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's totals. Only new IDs are counted, but any row can update the dates.

        IDs are stored sorted, so the deduplication lookup skips files outside the batch's ID range.
        """
        keys_df = batch_df.select(*_REVIEW_KEY_COLUMNS).dropna()
        min_id, max_id = keys_df.agg(F.min("id"), F.max("id")).first()
        seen_df = self.seen.read().where(F.col("id").between(min_id, max_id))
        self.seen.write(
            filter_unseen_rows(keys_df, seen_df, list(_REVIEW_KEY_COLUMNS)).sort("id"),
            batch_id,
        )
        partial_dfs = [
            self.seen.read_version(batch_id).selectExpr(
                "listing_id", "1L AS distinct_reviews"
            ),
            batch_df.selectExpr(
                "listing_id", "date AS first_review_date", "date AS last_review_date"
            ),
        ]
        self.table.write(_totals(union_all(partial_dfs)), batch_id)

    def compact(self) -> None:
        """Compact the totals to one row per listing and the seen IDs into globally sorted files."""
        self.table.compact(_totals)
        self.seen.compact(lambda df: df.sort("id"))

    def read(self) -> DataFrame:
        return _totals(self.table.read())


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("listing_id").agg(
        F.zeroifnull(F.sum("distinct_reviews")).alias("distinct_reviews"),
        F.min("first_review_date").alias("first_review_date"),
        F.max("last_review_date").alias("last_review_date"),
    )
