"""Tests for column expressions, using synthetic and deliberately malformed input."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nightledger.functions.money import mean_amount, sum_cents, to_cents
from nightledger.functions.parsing import readable_amount, parse_csv_field, valid_date
from nightledger.plans.cleaning import filter_valid_dates
from nightledger.plans.star import date_dimension
from tests.compare import get_physical_plan, collect_sorted_tuples
from tests.markets import to_dataframe

VALID_AMOUNTS = {
    "$1,234.00": "1234.00",
    "95": "95.00",
    " $85.00 ": "85.00",
    "$ 85": "85.00",
    "$0.00": "0.00",
    "-$20.00": "-20.00",
    "$-20": "-20.00",
    "+.5": "0.50",
    "7.": "7.00",
    "$99.996": "100.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "0.004999999999999999999999999999999999999999999": "0.00",
    "0" * 50 + "12": "12.00",
    "$9,999,999,999.994": "9999999999.99",
}
INVALID_AMOUNTS = [
    "",
    "$",
    ".",
    "-",
    "ask host",
    "€80",
    "inf",
    "NaN",
    "1e3",
    "12.5.0",
    "$70-$90",
    "1 2",
]
INVALID_AMOUNTS += [
    "٣",
    "5\n",
    "\t5",
    "$9,999,999,999.995",
    "9" * 60,
    "$.00.00",
    "$1x.00",
    None,
]

INVALID_DATES = [
    "2023-02-29",
    "2024-02-30",
    "2024-13-01",
    "2024-00-10",
    "0000-01-01",
    "2024-1-04",
]
INVALID_DATES += [
    "2024-01-4 ",
    "2024-01-4T",
    " 2024-1-04",
    "2024-01-04\n",
    "2024-05-17T00:00",
]
INVALID_DATES += ["03/15/2024", "20240611", "+024-01-01", "2024", "", None]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def parsed(spark, request):
    def parse(texts, parser) -> dict:
        df = to_dataframe(
            spark, "calendar", [{"price": text} for text in texts]
        ).repartition(1)
        return dict(df.select("price", parser("price")).collect())

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield parse
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parses_amounts(parsed):
    expected = {text: Decimal(amount) for text, amount in VALID_AMOUNTS.items()}
    expected |= dict.fromkeys(INVALID_AMOUNTS)
    assert parsed(expected, readable_amount) == expected


def test_parses_dates(parsed):
    days = [date(2024, 2, 29), date(1969, 12, 31), date(9999, 12, 31), date(1, 1, 2)]
    expected = {day.isoformat(): day for day in days} | dict.fromkeys(INVALID_DATES)
    assert parsed(expected, valid_date) == expected


def test_parses_numeric_csv_fields(parsed):
    integers = {"7": 7, " -3 ": -3, "4+": None, "2.5": None, "2147483648": None}
    assert parsed(integers, lambda column: parse_csv_field(column, "INT")) == integers
    doubles = {
        "1.5": 1.5,
        "1e-3": 0.001,
        "-inf": float("-inf"),
        "half": None,
        "2d": None,
    }
    assert parsed(doubles, lambda column: parse_csv_field(column, "DOUBLE")) == doubles


def test_date_filter_parses_date_only_once(spark, sample_dir):
    calendar_df = spark.read.parquet(f"{sample_dir}/calendar.parquet")
    assert get_physical_plan(filter_valid_dates(calendar_df)).count("try_cast") == 1


def test_sum_cents_is_exact_beyond_long_range(spark):
    max_price = Decimal("9999999999.99")
    row_count = 20_000_000
    price = F.when(F.col("id") > 0, F.lit(max_price)).otherwise(F.lit(Decimal("-0.07")))
    total = spark.range(row_count + 1).agg(sum_cents(to_cents(price))).first()[0]
    assert total == row_count * max_price - Decimal("0.07")


def test_equal_means_produce_identical_doubles(spark):
    count = F.col("id")
    means_df = spark.range(1, 500).select(
        mean_amount(F.lit(Decimal("0.10")) * count, count)
    )
    assert collect_sorted_tuples(means_df.toDF("mean").distinct()) == [(0.1,)]


def test_date_dimension_matches_python_datetime(spark):
    days = [date(2015, 12, 20) + timedelta(n) for n in range(1900)]
    expected = [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
            day.isoweekday(),
            f"{day:%A}",
            day.isocalendar().week,
            int(day.isoweekday() > 5),
        )
        for day in days
    ]
    calendar_df = to_dataframe(
        spark, "calendar", [{"date": day.isoformat()} for day in days]
    )
    assert collect_sorted_tuples(date_dimension(calendar_df)) == expected
