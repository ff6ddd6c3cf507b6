"""Store the datasets that the dashboard pages read."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.money import TOTAL_TYPE
from nightledger.plans.market import Market, MarketSnapshot
from nightledger.reports import dashboards
from nightledger.runtime import run_concurrently, union_all
from nightledger.sources.files import Location
from nightledger.sources.versions import VersionStore

DatasetBuilder = Callable[[Market], DataFrame]

DASHBOARD_DATASETS: tuple[DatasetBuilder, ...] = (
    dashboards.overview_kpis,
    dashboards.daily_trend,
    dashboards.month_name_summary,
    dashboards.listing_map,
    dashboards.area_summary,
    dashboards.area_matrix,
    dashboards.top_neighbourhoods_by_price,
    dashboards.room_type_summary,
    dashboards.booking_rate_heatmap,
    dashboards.top_listings_by_revenue,
)


def refresh_dashboards(
    spark: SparkSession,
    market: Market,
    output_dir: str,
    datasets: Sequence[DatasetBuilder] = DASHBOARD_DATASETS,
) -> DataFrame:
    """Write all datasets from one snapshot of the market, and return their control totals.

    They replace the previous ones together, so no two pages ever show different states. The
    totals are read back from the written files.
    """
    snapshot = MarketSnapshot(market, spark)

    def store(dataset: DatasetBuilder, folder: Location) -> DataFrame:
        rows = dataset(snapshot)
        path = (folder / dataset.__name__).path
        rows.write.parquet(path)
        revenue = (
            F.sum("estimated_revenue")
            if "estimated_revenue" in rows.columns
            else F.lit(None)
        )
        return (
            spark.read.schema(rows.schema)
            .parquet(path)
            .agg(
                F.lit(dataset.__name__).alias("dataset"),
                F.count("*").alias("row_count"),
                revenue.cast(TOTAL_TYPE).alias("revenue_total"),
            )
        )

    with VersionStore(spark, output_dir).writing() as folder:
        totals = run_concurrently(
            spark, [partial(store, dataset, folder) for dataset in datasets]
        )
    return union_all(totals)
