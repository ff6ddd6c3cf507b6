"""Test scans, shuffles and skew in query plans when listings are too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from nightledger.operators.lookup import apply_bloom_filter
from nightledger.plans import queries as plans
from nightledger.reports import queries as reports

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def only_tiny_broadcasts(spark, at_scale):
    spark.conf.set(BROADCAST_THRESHOLD_SETTING, "8k")


def steps(df) -> list[str]:
    """Return the physical plan's operators, with each parent before its children."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.lstrip(" :+-") for line in plan.splitlines()]


def find_plan_steps(df, pattern: str) -> list[str]:
    return [step for step in steps(df) if re.match(pattern, step)]


@pytest.mark.parametrize("query", [plans.build_fact_availability, reports.daily_trend])
def test_pricing_reuses_hot_keys_from_median_pass(spark, sample_dir, at_scale, query):
    with pytest.MonkeyPatch.context() as patcher:
        patcher.setattr(type(spark.range(0)), "sample", None)
        assert (
            len(
                find_plan_steps(
                    query(spark, sample_dir), r"FileScan .*available:string"
                )
            )
            == 2
        )


def test_room_types_are_broadcast_when_locations_are_not(
    spark, samples, only_tiny_broadcasts
):
    joins = find_plan_steps(
        plans.build_dim_listing(spark, str(samples / "sf0.1")), r"\w+Join "
    )
    strategy_by_key = {
        re.search(r"\[(?:\w+\()*(\w+)", join)[1]: join.split()[0] for join in joins
    }
    assert strategy_by_key["room_type"] == "BroadcastHashJoin"
    assert any(
        join.startswith("SortMergeJoin") and "location" in join for join in joins
    )


@pytest.mark.parametrize(
    "query", [reports.area_price_distribution, reports.approx_price_quantiles]
)
def test_prices_are_aggregated_before_joining_listings(
    spark, sample_dir, monkeypatch, query
):
    join_inputs = []

    def spy_lookup(df, lookup_df, *join_args):
        join_inputs.append(df)
        return df.join(lookup_df, *join_args)

    for module in (reports.prices, reports.estimates):
        monkeypatch.setattr(module, "lookup", spy_lookup)
    query(spark, sample_dir)
    ((row_count, night_count),) = (
        df.agg(F.count("*"), F.sum("count")).first() for df in join_inputs
    )
    assert row_count < night_count / 2


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark, at_scale):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    filtered_df = apply_bloom_filter(df, keys_df, ["id"])
    assert not find_plan_steps(filtered_df, "SortMergeJoin|ShuffledHashJoin")
    assert (
        filtered_df.where("id % 10 = 0").count()
        == 20_000
        <= filtered_df.count()
        < 20_200
    )
