"""Post-run quality metrics: row counts, null counts in key columns, date range and prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightledger.quality.records import breaks_checks
from nightledger.runtime import union_all
from nightledger.schemas import (
    DIM_DATE,
    DIM_LISTING,
    DIM_LOCATION,
    DIM_ROOM_TYPE,
    FACT_AVAILABILITY,
    NEIGHBOURHOOD,
    Table,
    Tables,
    to_ddl,
)

REPORT_COLUMNS = {
    "table_name": "STRING",
    "column_name": "STRING",
    "metric": "STRING",
    "number_value": "DOUBLE",
    "date_value": "DATE",
}
_REPORT_ROWS_TYPE = f"ARRAY<STRUCT<{to_ddl(REPORT_COLUMNS)}>>"

# Columns whose null counts are included in the report.
MONITORED_COLUMNS = {
    DIM_DATE: ("date_id", "date"),
    DIM_ROOM_TYPE: ("room_type_id", "room_type"),
    DIM_LOCATION: ("location_id", NEIGHBOURHOOD, "city"),
    DIM_LISTING: ("listing_id", "listing_name", "room_type_id", "location_id", "price"),
    FACT_AVAILABILITY: (
        "listing_id",
        "date_id",
        "available_flag",
        "booked_flag",
        "price",
    ),
}


def quality_report(tables: Tables) -> DataFrame:
    """Compute the quality report for the five tables, built or stored, in one pass over each."""
    metrics = union_all(
        df.agg(_build_report_rows_agg(table).alias("lines"))
        for table, df in tables.items()
    )
    return metrics.select(F.inline("lines"))


class QualityObserver:
    """Collects the quality report metrics while tables are written, avoiding an extra scan."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._observations = {table: Observation() for table in MONITORED_COLUMNS}

    def watched(self, table: Table, df: DataFrame) -> DataFrame:
        return df.observe(
            self._observations[table],
            F.to_json(_build_report_rows_agg(table)).alias("lines"),
        )

    def report(self) -> DataFrame:
        """Return the report. Call only after all five tables have been observed and written."""
        json_payloads = (
            observation.get["lines"] for observation in self._observations.values()
        )
        row_arrays = (
            F.from_json(F.lit(payload), _REPORT_ROWS_TYPE) for payload in json_payloads
        )
        return self._spark.range(1, numPartitions=1).select(
            F.inline(F.concat(*row_arrays))
        )


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(table.name).alias("table_name"), F.count("*").alias("row_count"))
        for table, df in tables.items()
    )


def compute_load_checks(tables: Tables) -> DataFrame:
    """Summarize a load in one row: row counts, date range, invalid flags and missing prices."""
    row_count_names = {table: f"{table.name}_rows" for table in tables} | {
        FACT_AVAILABILITY: "fact_rows"
    }
    extra_metrics = {
        DIM_DATE: {"min_date": F.min("date"), "max_date": F.max("date")},
        FACT_AVAILABILITY: {
            "invalid_flag_rows": F.count_if(breaks_checks(FACT_AVAILABILITY)),
            "missing_price_rows": F.count_if(F.col("price").isNull()),
        },
    }

    def compute_table_metrics(table: Table, df: DataFrame) -> DataFrame:
        metrics = {row_count_names[table]: F.count("*"), **extra_metrics.get(table, {})}
        return df.agg(*(metric.alias(name) for name, metric in metrics.items()))

    metric_names = [
        *row_count_names.values(),
        *(name for metrics in extra_metrics.values() for name in metrics),
    ]
    table_metrics = union_all(compute_table_metrics(*item) for item in tables.items())
    return table_metrics.agg(*(F.max(name).alias(name) for name in metric_names))


def _build_report_rows_agg(table: Table) -> Column:
    """Build an aggregate expression that returns all of a table's report rows as one array."""

    def build_row_sql(
        column: str, metric: str, number_sql: str = "NULL", date_sql: str = "NULL"
    ) -> str:
        return f"('{table.name}', '{column}', '{metric}', double({number_sql}), date({date_sql}))"

    row_exprs = [build_row_sql("*", "row_count", "count(*)")]
    for column in MONITORED_COLUMNS[table]:
        row_exprs.append(
            build_row_sql(column, "null_count", f"count(*) - count({column})")
        )
    if table is DIM_DATE:
        row_exprs += [
            build_row_sql("date", agg_func, date_sql=f"{agg_func}(date)")
            for agg_func in ("min", "max")
        ]
    if table is FACT_AVAILABILITY:
        row_exprs += [
            build_row_sql("price", agg_func, f"{agg_func}(price)")
            for agg_func in ("min", "max")
        ]
        # Divide as doubles because Spark's avg() keeps only six decimal places for this column.
        row_exprs.append(
            build_row_sql(
                "price", "avg", "try_divide(double(sum(price)), count(price))"
            )
        )
    return F.expr(f"array({', '.join(row_exprs)})").cast(_REPORT_ROWS_TYPE)
