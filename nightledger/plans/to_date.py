"""Month-, quarter- and year-to-date revenue. Years end on 31 December."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import date_attributes
from nightledger.functions.money import TOTAL_TYPE
from nightledger.plans.market import Market, split_attributes

TO_DATE_PERIODS = {
    "revenue_mtd": "month",
    "revenue_qtd": "quarter",
    "revenue_ytd": "year",
}


def compute_revenue_to_date(market: Market, by: Sequence[str] = ("date",)) -> DataFrame:
    """Compute MTD, QTD and YTD revenue grouped by ``by``, as of each group's last calendar date.

    Date attributes and date slicers determine the as-of dates but never exclude earlier revenue
    from the totals. Every listing group gets a row for every as-of date; a total is null if the
    group has no nights in that period.
    """
    listing_keys, date_keys = split_attributes(by)
    period_col = "month_start" if market.keeps_months_whole(date_keys) else "date"
    dates = market.dates(*dict.fromkeys([*date_keys, period_col]))
    output_periods = (
        dates.groupBy(*date_keys)
        .agg(F.max(period_col).alias("end"))
        .select("end")
        .toDF(period_col)
    )
    if listing_keys:
        end_dates = output_periods.agg(F.collect_list(period_col)).scalar()
        groups = market.listings(*listing_keys).select(*listing_keys)
        groups = groups if "listing_id" in by else groups.distinct()
        output_periods = groups.withColumn(period_col, end_dates).withColumn(
            period_col, F.explode(period_col)
        )

    totals = market.over_all_dates().night_totals([*listing_keys, period_col])
    running_totals = compute_running_revenue(
        totals, listing_keys, period_col, output_periods
    ).withColumnRenamed(period_col, "date")
    return running_totals.select(
        *listing_keys, *date_attributes(date_keys), *TO_DATE_PERIODS
    ).select(*by, *TO_DATE_PERIODS)


def compute_running_revenue(
    totals: DataFrame,
    by: Sequence[str],
    period_col: str,
    output_periods: DataFrame | None = None,
) -> DataFrame:
    """Compute cumulative sums of ``revenue_total``, ordered by the date column ``period_col``.

    Returns one row per row of ``output_periods`` if given, otherwise one per group and period
    with nights. Each window partition covers one group and at most one year, so it never exceeds
    366 rows.
    """
    partial_totals = totals.select(
        *by, period_col, "revenue_total", F.lit(output_periods is None).alias("shown")
    )
    if output_periods is not None:
        partial_totals = partial_totals.unionByName(
            output_periods.withColumn("shown", F.lit(True)), allowMissingColumns=True
        )
    period_totals = partial_totals.groupBy(*by, period_col).agg(
        F.sum("revenue_total").cast(TOTAL_TYPE).alias("estimated_revenue"),
        F.max("shown").alias("shown"),
    )
    period_totals = period_totals.withColumns(
        {grain: F.trunc(period_col, grain) for grain in TO_DATE_PERIODS.values()}
    )

    def cumulative_revenue(grain: str) -> Column:
        window = Window.partitionBy(*by, "year", grain).orderBy(period_col)
        return F.sum("estimated_revenue").over(window).cast(TOTAL_TYPE)

    running_totals = period_totals.repartition(*by, "year").withColumns(
        {name: cumulative_revenue(grain) for name, grain in TO_DATE_PERIODS.items()}
    )
    return running_totals.where("shown").select(
        *by, period_col, "estimated_revenue", *TO_DATE_PERIODS
    )
