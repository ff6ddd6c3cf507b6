"""Test that the rows sorted or aggregated per task stay bounded as the calendar grows."""

import re

import pytest
from pyspark.sql import functions as F

from nightledger import runtime
from nightledger.operators.lookup import aggregate_by_key, lookup
from nightledger.quality.diff import compare_builds
from nightledger.schemas import FACT_AVAILABILITY, WAREHOUSE_TABLES
from nightledger.sources.layout import (
    repartition_by_month_and_listing,
    add_month_column,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples

KEY_COLUMNS = ["listing_id", "date_id"]
ROWS_PER_TASK = 2000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def nights(spark):
    """Calendar data where half of the rows have null keys and every other key appears twice."""
    return spark.range(0, 60_000, numPartitions=60).selectExpr(
        "IF(id % 2 = 0, id DIV 40, NULL) AS listing_id",
        "IF(id % 2 = 0, int(20160101 + id DIV 4 % 10), NULL) AS date_id",
        "id AS cents",
    )


def get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_range_partition_count_scales_with_row_count(at_scale, nights):
    assert (
        get_max_partition_size(
            repartition_by_month_and_listing(add_month_column(nights))
        )
        < 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_join_partition_count_scales_with_row_count(spark, at_scale, nights, how):
    listings_df = spark.range(0, 1500, 7).selectExpr(
        "id AS listing_id", "-id AS host_id"
    )
    joined_df = lookup(nights, listings_df, "listing_id", how, sized=True)
    assert get_max_partition_size(joined_df) < 2.5 * ROWS_PER_TASK
    assert_same_rows(joined_df, nights.join(listings_df, "listing_id", how))


def test_hot_and_rare_keys_are_each_aggregated_once(nights):
    agg_exprs = F.count("*").alias("rows"), F.sum("cents").alias("cents")
    aggregated_df = aggregate_by_key(nights, KEY_COLUMNS, *agg_exprs)
    assert get_max_partition_size(aggregated_df) < ROWS_PER_TASK
    assert_same_rows(aggregated_df, nights.groupBy(*KEY_COLUMNS).agg(*agg_exprs))


def test_build_comparison_partition_count_scales_with_fact_rows(spark):
    def generate_table_df(table):
        df = spark.range(15 * ROWS_PER_TASK if table is FACT_AVAILABILITY else 0)
        exprs = {name: "id" if name in table.key else "NULL" for name in table.columns}
        types = table.spark_types
        return df.selectExpr(
            *(f"CAST({exprs[c]} AS {types[c]}) AS `{c}`" for c in types)
        )

    build = {table: generate_table_df(table) for table in WAREHOUSE_TABLES}
    diff_df = compare_builds(build, build)
    shuffle_pattern = r"hashpartitioning\(listing_id\S+ date_id\S+ (\d+)\)"
    assert max(map(int, re.findall(shuffle_pattern, get_physical_plan(diff_df)))) >= 30
    assert collect_sorted_tuples(diff_df) == [
        ("fact_availability", "unchanged", 15 * ROWS_PER_TASK, 0)
    ]
