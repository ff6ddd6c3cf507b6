"""Test the generic operators against plain Python, with skewed keys and groups spanning partitions."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby
from statistics import median_high, median_low

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from nightledger.operators.components import connected_components
from nightledger.operators.day_runs import build_day_masks, find_marked_runs
from nightledger.operators.lookup import lookup
from nightledger.operators.medians import compute_median_bounds
from nightledger.operators.ranking import (
    exact_quantiles,
    top_n_per_group,
    with_surrogate_key,
    with_mean_rank,
    with_min_rank,
)
from nightledger.operators.sorted_rows import RangePartitionedRows
from nightledger.runtime import materialize
from nightledger.schemas import to_ddl
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows have key 7 (half are duplicates) and a third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(60_000, numPartitions=12).selectExpr(
        key_expr, "IF(id % 6 = 0, 0, id) AS value"
    )


@pytest.fixture
def names(spark):
    return spark.range(900).selectExpr("id AS key", "concat('n', id) AS name")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(at_scale, skewed, names, how):
    assert_same_rows(lookup(skewed, names, "key", how), skewed.join(names, "key", how))


def test_salted_lookup_spreads_hot_keys_across_partitions(at_scale, skewed, names):
    def get_max_partition_share(joined_df) -> float:
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("name"))
            .collect()
        )
        return max(row[1] for row in partition_stats) / 60_000

    assert get_max_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    assert get_max_partition_share(lookup(skewed, names, "key")) < 1 / 4


def test_salting_is_deterministic_regardless_of_row_order(at_scale, skewed, names):
    def lookup_with_partition_id(df):
        joined_df = lookup(materialize(df), names, "key", like=skewed)
        return joined_df.withColumn("task", F.spark_partition_id())

    assert_same_rows(
        lookup_with_partition_id(skewed),
        lookup_with_partition_id(skewed.sortWithinPartitions(F.desc("value"))),
    )


def test_small_table_lookup_avoids_shuffle(skewed, names):
    assert "hashpartitioning" not in get_physical_plan(lookup(skewed, names, "key"))


@pytest.mark.parametrize("buckets", [4, 2**16])
def test_median_bounds_match_low_and_high_medians(spark, buckets):
    rng = random.Random(1)
    series = {
        "one": [3.5],
        "two": [-1.0, 1e300],
        "tight": [47 + rng.random() * 1e-9 for _ in range(500)],
        "odd": [rng.gauss(0, 1e-3) for _ in range(301)],
        "tied": [2.0] * 90 + [rng.random() * 5 for _ in range(100)],
        "endless": [-math.inf, 1.0, math.inf, math.inf],
        "adjacent": [1.0, 1.0, math.nextafter(1, 2), math.nextafter(1, 2)],
    }
    columns = [*series, "empty"]
    rows = [
        {name: v, "n": n} for name in series for v, n in Counter(series[name]).items()
    ]
    counts_df = spark.createDataFrame(
        rows, to_ddl({**dict.fromkeys(columns, "DOUBLE"), "n": "BIGINT"})
    )
    expected = {
        name: (median_low(v), median_high(v), len(v)) for name, v in series.items()
    }
    assert compute_median_bounds(counts_df, columns, "n", buckets) == expected


def test_range_partitioned_windows_match_native_windows(spark, at_scale):
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 40) key", "id", "id % 5 weight"
    )
    group_keys, weight = ["key"], F.col("weight")
    partitioned = (
        RangePartitionedRows.of(df, ["key", "id"])
        .with_previous("previous", ["id"], group_keys)
        .where(~F.col("id").between(500, 2500))
        .with_sum_before("before", weight, group_keys)
        .with_group_sum("total", weight, group_keys)
        .with_next("next", ["id"], group_keys)
    )
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        df.withColumn("previous", F.lag("id").over(window))
        .where(~F.col("id").between(500, 2500))
        .withColumn("before", F.sum(weight).over(window) - weight)
        .withColumn("total", F.sum(weight).over(Window.partitionBy("key")))
        .withColumn("next", F.lead("id").over(window))
    )
    flattened_columns = {name: F.col(f"{name}.id") for name in ("previous", "next")}
    assert_same_rows(partitioned.rows.withColumns(flattened_columns), expected_df)


def test_window_keys_must_be_prefix_of_sort_order(spark):
    partitioned = RangePartitionedRows.of(
        spark.range(3).withColumn("key", F.lit(1)), ["id", "key"]
    )
    with pytest.raises(ValueError, match="no prefix"):
        partitioned.with_sum_before("before", F.lit(1), ["key"])


def test_surrogate_keys_follow_code_point_order_with_nulls_last(spark, at_scale):
    texts = ["", " a", "B", "a", "é", "～", "🏠", None]
    sorted_rows = [
        (text, number) for text in texts for number in [-1.5, 0.0, 2.0, None]
    ]
    unordered_df = spark.createDataFrame(
        random.Random(2).sample(sorted_rows, 32), "a STRING, b DOUBLE"
    )
    keyed_df = with_surrogate_key(unordered_df, "key", ["a", "b"], after=10)
    assert collect_sorted_tuples(keyed_df) == [
        (key, *row) for key, row in enumerate(sorted_rows, 11)
    ]


def test_ranks_handle_ties_spanning_partitions(spark, at_scale):
    values = pd.Series([5] * 300 + [n % 37 for n in range(300)])
    df = spark.createDataFrame(pd.DataFrame({"value": values}))
    min_rank_df = with_min_rank(df, "rank", [], "value")
    assert collect_sorted_tuples(min_rank_df) == sorted(
        zip(values, values.rank(method="min"))
    )
    mean_rank_df = with_mean_rank(df, "rank", [], "value", F.lit(1))
    assert collect_sorted_tuples(mean_rank_df) == sorted(zip(values, values.rank()))


def test_weighted_quantiles(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab"), rng.random(), rng.randrange(1, 9)) for _ in range(400)
    ]
    rows.append(("c", 0.25, 1))
    probabilities = {"least": 0.0, "p10": 0.1, "p50": 0.5, "most": 1.0}
    df = spark.createDataFrame(rows, "key STRING, value DOUBLE, weight BIGINT")
    actual = collect_sorted_tuples(
        exact_quantiles(df, ["key"], "value", probabilities, F.col("weight"))
    )
    assert [row[0] for row in actual] == ["a", "b", "c"]
    for key, *quantiles in actual:
        values = [value for k, value, weight in rows if k == key for _ in range(weight)]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(
        top_n_per_group(skewed, "rank", [F.desc("value")], 3, within=["key"])
    )
    assert "row_number(), 3, Partial" in plan


def test_finds_day_runs_across_blocks_and_before_epoch(spark):
    rng = random.Random(4)
    start_date = date(1969, 6, 1)
    flags_by_key = {
        key: {
            day: rng.random() < marked_rate
            for day in range(500)
            if rng.random() < coverage
        }
        for key, (coverage, marked_rate) in enumerate(
            [(1, 1), (1, 0), (1, 0.5), (0.9, 0.98), (0.05, 0.9)]
        )
    }
    expected = []
    for key, days in flags_by_key.items():
        for marked, run in groupby(range(500), days.get):
            run = list(run)
            if marked:
                date_bounds = (
                    start_date + timedelta(run[0]),
                    start_date + timedelta(run[-1]),
                )
                expected.append(
                    (
                        key,
                        *date_bounds,
                        len(run),
                        {run[0] - 1, run[-1] + 1} <= set(days),
                    )
                )
    rows = [
        (k, start_date + timedelta(d), m)
        for k, days in flags_by_key.items()
        for d, m in days.items()
    ]
    unmarked_duplicates = [(key, day, False) for key, day, _ in rows[::3]]
    df = spark.createDataFrame(
        rows + unmarked_duplicates, "key INT, date DATE, marked BOOLEAN"
    )
    assert (
        collect_sorted_tuples(
            find_marked_runs(build_day_masks(df, "key", F.col("marked")), "key")
        )
        == expected
    )


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(5).sample(range(2000), 420)
    chains = [nodes[:300], nodes[300:302], nodes[302:340]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(nodes[340], leaf) for leaf in nodes[341:]]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"),
        lambda node: F.shiftright(node, 7),
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(labels_df, "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [*chains, nodes[340:]])
    )
