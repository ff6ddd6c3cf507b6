"""Test a market of four listings and six nights against hand-calculated expected values."""

from datetime import date

import pytest

from nightledger.plans.cleaning import Cleaner, Home
from nightledger.plans.market import RawMarket
from nightledger.plans.star import build_tables
from nightledger.plans.to_date import compute_revenue_to_date
from nightledger.reports.dashboards import overview_kpis
from nightledger.schemas import (
    DIM_DATE,
    DIM_LISTING,
    DIM_LOCATION,
    DIM_ROOM_TYPE,
    FACT_AVAILABILITY,
)
from nightledger.sources.tables import InputTableCatalog
from tests.compare import collect_sorted_tuples


@pytest.fixture(scope="module")
def market(spark, worked_dir):
    return RawMarket.in_folder(spark, worked_dir)


@pytest.fixture(scope="module")
def tables(market):
    return build_tables(market.cleaner)


def test_nightly_price_falls_back_to_listing_price_then_median(market, tables):
    calendar_rows = collect_sorted_tuples(
        market.cleaner.calendar(), "listing_id", "date", "price_source"
    )
    price_sources = [source for *_, source in calendar_rows]
    assert price_sources == ["own", "listing", "listing", "own", "median", "median"]
    assert collect_sorted_tuples(tables[FACT_AVAILABILITY]) == [
        (1, 20161231, 1, 0, 1000, 0),
        (1, 20170101, 0, 1, 1200, 1200),
        (2, 20161231, 0, 1, 80, 80),
        (2, 20170101, 1, 0, 100, 0),
        (3, 20161231, 0, 1, 550, 550),
        (3, 20170101, 1, 0, 550, 0),
    ]


def test_listings_get_imputed_values_and_surrogate_keys(tables):
    columns = (
        "listing_id",
        "listing_name",
        "room_type_id",
        "price",
        "bathrooms",
        "host_name",
    )
    assert collect_sorted_tuples(tables[DIM_LISTING], *columns) == [
        (1, "Loft", 1, 1200, 1, "Unknown host"),
        (2, "Unknown listing", 2, 80, 2, "Unknown host"),
        (3, "Bunk", 3, 550, 2, "Unknown host"),
        (4, "Attic", 2, 50, 2, "Unknown host"),
    ]
    room_types = [(1, "Entire home/apt"), (2, "Private room"), (3, "Unknown")]
    assert collect_sorted_tuples(tables[DIM_ROOM_TYPE]) == room_types


def test_review_with_invalid_date_is_still_counted(tables):
    columns = (
        "listing_id",
        "actual_review_count",
        "first_review_date",
        "last_review_date",
    )
    assert collect_sorted_tuples(tables[DIM_LISTING], *columns) == [
        (1, 2, date(2015, 5, 1), date(2015, 7, 9)),
        (2, 1, None, None),
        (3, 0, None, None),
        (4, 0, None, None),
    ]


def test_listings_without_coordinates_share_one_location(tables):
    address = ("Unknown", "Unknown", "Port Averil", "WA", "Unknown", "United States")
    assert collect_sorted_tuples(tables[DIM_LOCATION]) == [(1, *address, None, None)]
    assert collect_sorted_tuples(tables[DIM_LISTING], "location_id") == [(1,)] * 4


def test_default_location_is_configurable(spark, worked_dir):
    cleaner = Cleaner(
        InputTableCatalog(spark, worked_dir), Home("Lyon", "ARA", "France")
    )
    assert set(collect_sorted_tuples(cleaner.listings("city", "state", "country"))) == {
        ("Lyon", "ARA", "France")
    }


def test_january_first_can_fall_in_last_iso_week_of_previous_year(tables):
    expected_row = (
        20170101,
        date(2017, 1, 1),
        2017,
        1,
        1,
        "January",
        1,
        7,
        "Sunday",
        52,
        1,
    )
    assert collect_sorted_tuples(tables[DIM_DATE])[1] == expected_row


def test_overview_kpis_match_expected_values(market):
    assert overview_kpis(market).first().asDict() == {
        "listing_count": 4,
        "available_nights": 3,
        "unavailable_nights": 3,
        "booking_rate": 0.5,
        "availability_rate": 0.5,
        "average_daily_price": 580,
        "estimated_revenue": 1830,
        "revenue_per_listing": 457.5,
        "average_listing_price": 470,
        "average_review_score": 62.5,
        "total_reviews": 3,
    }


def test_month_slicer_filters_nights_but_not_listings(market):
    kpis = overview_kpis(market.sliced(month_name=["January"])).first()
    assert (kpis.listing_count, kpis.average_listing_price, kpis.total_reviews) == (
        4,
        470,
        3,
    )
    assert (kpis.booking_rate, kpis.estimated_revenue) == (1 / 3, 1200)
    assert kpis.revenue_per_listing == 300


def test_running_totals_reset_in_january(market):
    assert collect_sorted_tuples(compute_revenue_to_date(market)) == [
        (date(2016, 12, 31), 630, 630, 630),
        (date(2017, 1, 1), 1200, 1200, 1200),
    ]
