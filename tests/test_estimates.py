"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest

from nightledger.plans.cleaning import MEDIAN_FILL_COLUMNS
from nightledger.plans.market import RawMarket
from nightledger.reports import queries
from nightledger.reports.estimates import PRICE_QUANTILES, booked_listings
from nightledger.schemas import AREA_GROUP
from tests.compare import run_reference_sql


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def nights(folder):
    return (
        run_reference_sql("market_rows", folder)
        .to_pandas()
        .dropna(subset=["booked_flag"])
    )


def assert_within_rank_error(
    estimate, values, quantile: float, relative_error: float
) -> None:
    values = np.sort(np.asarray(values, dtype=float))
    ranks = np.flatnonzero(values == float(estimate)) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def test_approx_medians_within_rank_error(spark, folder, nights):
    listings = spark.read.parquet(f"{folder}/listings.parquet").toPandas()
    values_by_column = {name: listings[name].dropna() for name in MEDIAN_FILL_COLUMNS}
    values_by_column["night_price"] = nights[nights.price_source != "median"].price
    rows = queries.approx_imputation_medians(spark, folder).collect()
    assert {row[0]: row[1] for row in rows} == {
        name: len(values) for name, values in values_by_column.items()
    }
    for name, _, estimate in rows:
        assert_within_rank_error(estimate, values_by_column[name], 0.5, 0.001)


def test_approx_medians_are_null_for_empty_input(spark, empty_dir):
    rows = queries.approx_imputation_medians(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, None)] * 6


def test_approx_price_quantiles_within_rank_error(spark, folder, nights):
    groups = (
        nights.dropna(subset=["own_price"]).groupby([AREA_GROUP, "month_id"]).own_price
    )
    rows = queries.approx_price_quantiles(spark, folder).collect()
    assert {row[:2]: row.nights for row in rows} == groups.size().to_dict()
    for row in rows:
        for name, quantile in PRICE_QUANTILES.items():
            assert_within_rank_error(
                row[name], groups.get_group(row[:2]), quantile, 0.005
            )


def test_approx_booked_listings_within_tolerance(spark, folder, nights):
    booked_nights = nights[nights.booked_flag == 1].dropna(subset=["id", "month_id"])
    grouping_levels = {
        "group_month": booked_nights,
        "group": booked_nights.assign(month_id=0),
        "month": booked_nights.assign(**{AREA_GROUP: "All"}),
        "total": booked_nights.assign(month_id=0, **{AREA_GROUP: "All"}),
    }
    expected = {
        (level, *key): (len(ids), pytest.approx(ids.nunique(), rel=0.05, abs=1))
        for level, rows in grouping_levels.items()
        for key, ids in rows.groupby([AREA_GROUP, "month_id"]).id
    }
    actual = queries.approx_booked_listings(spark, folder).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


def test_approx_booked_listings_at_high_cardinality(spark):
    ids_df = spark.range(300_000)
    listings_df = ids_df.selectExpr("id", f"'North' {AREA_GROUP}")
    calendar_df = ids_df.selectExpr(
        "id listing_id", "'2024-05-01' date", "'f' available", "'' price"
    )
    raw_tables = {"listings": listings_df, "calendar": calendar_df}
    estimates = [
        row.booked_listings for row in booked_listings(RawMarket(raw_tables)).collect()
    ]
    assert estimates == [pytest.approx(300_000, rel=0.02)] * 4
