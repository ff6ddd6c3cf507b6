"""Pre-load check of external processed files for ragged records (wrong number of fields)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.money import PRICE_TYPE, TOTAL_TYPE, sum_cents, to_cents
from nightledger.runtime import union_all
from nightledger.schemas import Table
from nightledger.sources.processed_csv import RAGGED, read_processed
from nightledger.sources.raw_csv import split_fields
from nightledger.sources.versions import SnapshotTable

COMPLETE = "complete"

_FINDINGS_SCHEMA = {
    "table_name": "STRING",
    "first_field": "STRING",
    RAGGED: "STRING",
    "field_count": "INT",
    "copies": "BIGINT",
    "price_total": TOTAL_TYPE,
    "outcome": "STRING",
}


class ScreeningStore:
    """Stores the findings of the latest screening, partitioned by outcome.

    The ``too_few`` and ``too_many`` partitions hold the quarantined records; ``complete`` holds
    only one summary row per table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _FINDINGS_SCHEMA, by="outcome")

    def run(self, processed_dir: str) -> DataFrame:
        """Count each table's records by field count, in a single pass over its files.

        ``table_refused`` flags tables with any ragged record, which a strict load would reject.
        """
        tables = read_processed(self._table.spark, processed_dir)
        self._table.write(
            union_all(_build_findings(table, df) for table, df in tables.items())
        )
        counts_df = (
            self._table.read()
            .groupBy("table_name", "field_count", "outcome")
            .agg(
                F.sum("copies").alias("row_count"),
                F.sum("price_total").cast(TOTAL_TYPE).alias("price_total"),
            )
        )
        is_rejected = F.bool_or(F.col("outcome") != COMPLETE).over(
            Window.partitionBy("table_name")
        )
        return counts_df.withColumn("table_refused", is_rejected)

    def quarantine(self) -> DataFrame:
        """Return each distinct ragged record with its raw text, ``outcome`` and ``copies`` count."""
        return (
            self._table.read().where(F.col("outcome") != COMPLETE).drop("price_total")
        )


def _build_findings(table: Table, records_df: DataFrame) -> DataFrame:
    ragged_text = F.col(RAGGED)
    expected_count = len(table.fields)
    price = (F.col("price") if "price" in table.columns else F.lit(None)).try_cast(
        PRICE_TYPE
    )
    first_field = F.when(ragged_text.isNotNull(), F.col(table.columns[0])).alias(
        "first_field"
    )
    grouped_df = records_df.groupBy(
        F.lit(table.name).alias("table_name"), first_field, ragged_text
    ).agg(F.count("*").alias("copies"), sum_cents(to_cents(price)).alias("price_total"))
    findings_df = grouped_df.withColumn(
        "field_count",
        F.nvl(F.array_size(split_fields(ragged_text)), F.lit(expected_count)),
    )
    field_count = F.col("field_count")
    outcome = (
        F.when(field_count < expected_count, "too_few")
        .when(field_count > expected_count, "too_many")
        .otherwise(COMPLETE)
    )
    return findings_df.withColumn("outcome", outcome)
