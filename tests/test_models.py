"""Model tests: agreement with exact NumPy fits, holdout accuracy and test-set leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from nightledger.models import queries
from nightledger.models.area_effects import adjusted_area_prices
from nightledger.models.bookings import forecast_booking_rates, predict_night_bookings
from nightledger.models.closures import correct_for_closures
from nightledger.models.listing_prices import predict_listing_prices
from nightledger.models.segments import FEATURES, segment_listings
from nightledger.plans.market import RawMarket
from nightledger.schemas import AREA_GROUP, NEIGHBOURHOOD
from nightledger.sources.tables import InputTableCatalog, read_table
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted_tuples
from tests.markets import to_dataframe, write_market

MODELS = [
    "mix_adjusted_area_prices",
    "listing_segments",
    "listing_price_model",
    "night_booking_model",
    "booking_rate_forecast",
    "blocked_night_inference",
    "stated_closure_correction",
]


@pytest.fixture(scope="module")
def larger_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.mark.parametrize("name", MODELS)
def test_models_handle_insufficient_training_data(spark, empty_dir, worked_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []
    assert all(
        row[-1] is not None
        for row in getattr(queries, name)(spark, worked_dir).collect()
    )


@pytest.fixture(scope="module")
def many_kinds_dir(tmp_path_factory) -> str:
    rng = random.Random(4)
    area_size_pairs = [
        (rng.choice([0, rng.randrange(40)]), rng.randrange(800)) for _ in range(3000)
    ]
    listings = [
        {
            "id": n,
            NEIGHBOURHOOD: str(area),
            "accommodates": size,
            "price": str(n % 97 + size + 1),
        }
        for n, (area, size) in enumerate(area_size_pairs)
    ]
    return write_market(tmp_path_factory.mktemp("kinds"), listings=listings)


def test_area_effects_raise_on_non_convergence(spark, many_kinds_dir):
    with pytest.raises(ArithmeticError, match="converge"):
        adjusted_area_prices(
            read_table(spark, many_kinds_dir, "listings"), max_iterations=1
        )


@pytest.mark.parametrize("market", ["awkward_dir", "many_kinds_dir"])
def test_area_effects_match_penalized_least_squares_fit(spark, request, market):
    input_dir = request.getfixturevalue(market)
    listings = (
        run_reference_sql("listing_rows", input_dir)
        .to_pandas()
        .dropna(subset=["own_price"])
    )
    listings = listings[listings.own_price > 0]
    log_prices = np.log(listings.own_price.to_numpy(float))
    area_dummies = pd.get_dummies(
        pd.Series(zip(listings[AREA_GROUP], listings[NEIGHBOURHOOD]))
    )
    type_dummies = pd.get_dummies(
        pd.Series(zip(listings.room_type, listings.accommodates))
    )
    design_matrix = np.hstack([area_dummies, type_dummies]).astype(float)
    penalty = np.diag([0] * area_dummies.shape[1] + [1] * type_dummies.shape[1])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ log_prices
    )
    mix_effect = (
        type_dummies.to_numpy(float) @ effects[area_dummies.shape[1] :]
    ).mean()
    expected = {
        area: pytest.approx(
            (mask.sum(), np.exp(log_prices[mask].mean()), np.exp(effect + mix_effect)),
            rel=1e-9,
        )
        for (area, mask), effect in zip(area_dummies.items(), effects)
    }
    actual_df = adjusted_area_prices(read_table(spark, input_dir, "listings"))
    assert {row[:2]: row[2:] for row in actual_df.collect()} == expected


@pytest.mark.parametrize("market", ["larger_dir", "sample_dir", "awkward_dir"])
def test_segments_are_compact_and_converged(spark, request, market):
    input_dir = request.getfixturevalue(market)
    actual = (
        queries.listing_segments(spark, input_dir).toPandas().sort_values("listing_id")
    )
    listings = (
        run_reference_sql("listing_rows", input_dir)
        .to_pandas()
        .dropna(subset=["own_price", "nights"])
    )
    listings = listings[listings.own_price > 0].sort_values("id")
    assert list(actual.listing_id) == list(listings.id)
    assert np.allclose(actual.booking_rate, listings.booked / listings.nights)

    points = actual[list(FEATURES)]
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(actual.segment).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(actual)), actual.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * (points.to_numpy() ** 2).sum()


def test_six_distinct_points_with_many_duplicates_yield_six_segments(spark):
    prices = ["$50"] * 300 + ["$50.01", "$50.02", "$51", "$900", "$90000"]
    listings_df = to_dataframe(
        spark, "listings", [{"id": n, "price": p} for n, p in enumerate(prices)]
    )
    calendar_df = to_dataframe(
        spark, "calendar", [{"listing_id": n} for n in range(len(prices))]
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    segment_listings(listings_df, calendar_df), "segment"
                )
            )
        )
        == 6
    )


@pytest.mark.parametrize(
    ("market", "allowed"), [("larger_dir", 0.85), ("sample_dir", 1.0)]
)
def test_price_predictions_beat_room_type_median_baseline(
    spark, request, market, allowed
):
    listings_df = read_table(spark, request.getfixturevalue(market), "listings")
    room_types_df = listings_df.selectExpr(
        "id AS listing_id", "coalesce(room_type, 'Unknown') AS room"
    )
    predictions = (
        predict_listing_prices(listings_df).join(room_types_df, "listing_id").toPandas()
    )
    predictions["price"] = predictions.price.astype(float)
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    baseline = test.room.map(train.groupby("room").price.median()).fillna(
        train.price.median()
    )
    errors = [
        np.log(y_pred / test.price).abs().mean()
        for y_pred in (test.predicted_price, baseline)
    ]
    assert errors[0] <= allowed * errors[1]


def test_price_predictions_are_finite_and_ignore_test_labels(spark, awkward_dir):
    listings_df = read_table(spark, awkward_dir, "listings")
    perturbed_df = listings_df.withColumn(
        "price", F.expr("IF(id % 5 = 0, '$7', price)")
    )
    predictions = predict_listing_prices(listings_df).drop("split", "price").toArrow()
    assert predictions.num_rows == listings_df.count()
    assert all(
        0 < price < float("inf") for price in predictions["predicted_price"].to_pylist()
    )
    assert_same_rows(
        predict_listing_prices(perturbed_df).drop("split", "price"), predictions
    )


def is_in_last_four_weeks(nights: pd.DataFrame) -> pd.Series:
    return nights.date > nights.date.max() - timedelta(28)


@pytest.mark.parametrize("days", [40, 56, 400])
def test_night_predictions_beat_overall_booking_rate_baseline(spark, sample_dir, days):
    nights = run_reference_sql("listing_days", sample_dir).to_pandas().query("known")
    first_date = nights.date.max() - timedelta(days - 1)
    catalog = InputTableCatalog(spark, sample_dir)
    nights = nights[nights.date >= first_date]
    is_holdout = is_in_last_four_weeks(nights)
    calendar_df = catalog["calendar"].where(f"date >= '{first_date}'")
    actual = predict_night_bookings(catalog["listings"], calendar_df).toPandas()
    columns = ["listing_id", "date", "booked_flag"]
    assert sorted(actual[columns].values.tolist()) == sorted(
        nights[is_holdout][columns].values.tolist()
    )
    assert actual.booked_probability.between(0, 1).all()
    predictions = (actual.booked_probability, nights[~is_holdout].booked_flag.mean())
    model_error, baseline_error = (
        ((y_pred - actual.booked_flag) ** 2).mean() for y_pred in predictions
    )
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize("market", ["larger_dir", "sample_dir"])
def test_forecast_error_is_comparable_to_trailing_mean_baseline(spark, request, market):
    input_dir = request.getfixturevalue(market)
    nights = (
        run_reference_sql("market_rows", input_dir)
        .select([AREA_GROUP, "date", "booked_flag"])
        .to_pandas()
    )
    daily_rates = nights.groupby([AREA_GROUP, "date"]).booked_flag.mean().reset_index()
    train = daily_rates[~is_in_last_four_weeks(daily_rates)]
    trailing_mean = (
        train.groupby(AREA_GROUP).tail(28).groupby(AREA_GROUP).booked_flag.mean()
    )
    actual = queries.booking_rate_forecast(spark, input_dir).toPandas()
    assert (
        len(actual)
        == daily_rates[is_in_last_four_weeks(daily_rates)][AREA_GROUP]
        .isin(trailing_mean.index)
        .sum()
    )
    assert actual.forecast_rate.between(0, 1).all()
    predictions = (actual.forecast_rate, actual[AREA_GROUP].map(trailing_mean))
    model_error, baseline_error = (
        (y_pred - actual.booking_rate).abs() @ actual.nights for y_pred in predictions
    )
    assert model_error <= 1.2 * baseline_error


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    catalog = InputTableCatalog(spark, awkward_dir)
    nights = run_reference_sql("listing_days", awkward_dir).to_pandas().query("known")
    holdout_start = nights[is_in_last_four_weeks(nights)].date.min()
    flipped_flag = F.expr(
        f"IF(date >= '{holdout_start}', IF(available = 't', 'f', 't'), available)"
    )
    calendars = (
        catalog["calendar"],
        catalog["calendar"].withColumn("available", flipped_flag),
    )
    predictions = (
        predict_night_bookings(catalog["listings"], calendar) for calendar in calendars
    )
    assert_same_rows(*(df.drop("booked_flag") for df in predictions))
    markets = (
        RawMarket({"listings": catalog["listings"], "calendar": c}) for c in calendars
    )
    assert_same_rows(
        *(forecast_booking_rates(market).drop("booking_rate") for market in markets)
    )


def test_distinguishes_closures_from_stays_on_synthetic_ground_truth(spark, tmp_path):
    rng = random.Random(8)
    start_date = date(2024, 1, 1)
    calendar = []
    reviews = []
    updates = []
    booked_nights = {}
    for listing_id in range(80):
        day_offset = booked_nights[listing_id] = 0
        while day_offset < 300:
            is_stay = rng.random() < 0.75
            length = rng.choice([2, 3, 4, 7, 25] if is_stay else [25, 45, 90])
            days = [
                str(start_date + timedelta(day_offset + n)) for n in range(length + 16)
            ]
            base_row = {"listing_id": listing_id, "date": days[0], "price": "$10"}
            flags = "f" * length + "t" * 16
            calendar += [
                {**base_row, "date": day, "available": flag}
                for day, flag in zip(days, flags)
            ]
            if rng.random() < (0.7 if is_stay else 0.02):
                reviews.append(
                    {**base_row, "id": len(reviews), "date": days[length + 2]}
                )
            if rng.random() < (0.6 if is_stay else 0.1):
                scraped_at = datetime(2023, 12, 1)
                for available in "tf":
                    metadata = {
                        "update_id": len(updates),
                        "scraped_at": scraped_at,
                        "received_at": scraped_at,
                    }
                    updates.append({**base_row, **metadata, "available": available})
            booked_nights[listing_id] += length * is_stay
            day_offset += len(days)
    tables = {"calendar": calendar, "reviews": reviews, "calendar_updates": updates}
    input_dir = write_market(
        tmp_path, listings=[{"id": n} for n in booked_nights], **tables
    )

    actual = queries.blocked_night_inference(spark, input_dir).toPandas()
    y_true = actual.listing_id.map(booked_nights)
    predictions = (actual.likely_booked_nights, actual.unavailable_nights)
    model_error, baseline_error = (
        (y_pred - y_true).abs().mean() for y_pred in predictions
    )
    assert model_error < 0.2 * baseline_error
    assert np.allclose(
        actual.corrected_revenue.astype(float), 10 * predictions[0], atol=0.1
    )


def test_host_statements_improve_closure_predictions_for_holdout_listings(
    spark, sample_dir
):
    cleaner = RawMarket.in_folder(spark, sample_dir).cleaner
    statements_df = cleaner.raw["host_statements"]
    updates_df = cleaner.raw["calendar_updates"]
    is_holdout = F.hash("listing_id") % 2 == 0
    closed_dates = {}
    for _, listing_id, start_date, end_date, reason in (
        statements_df.where(is_holdout).dropna().collect()
    ):
        nights = pd.date_range(start_date, end_date) if reason == "closure" else ()
        closed_dates.setdefault(listing_id, set()).update(nights)

    def compute_mae(train_statements_df) -> float:
        actual = correct_for_closures(
            cleaner, updates_df, train_statements_df
        ).toPandas()
        y_true = actual.listing_id.map(
            {key: len(nights) for key, nights in closed_dates.items()}
        )
        return (actual.likely_closed_nights - y_true).abs().mean()

    assert compute_mae(statements_df.where(~is_holdout)) < 0.7 * compute_mae(None)


def test_uncorrected_totals_match_reference_and_bound_corrections(spark, awkward_dir):
    nights = run_reference_sql("market_rows", awkward_dir)
    nights = nights.filter(pc.field("known") & pc.field("date").is_valid())
    aggregations = [("id", "count"), ("booked_flag", "sum"), ("revenue", "sum")]
    expected = nights.group_by("id").aggregate(aggregations)
    actual_df = queries.blocked_night_inference(spark, awkward_dir)
    uncorrected = collect_sorted_tuples(
        actual_df, "listing_id", "nights", "unavailable_nights", "estimated_revenue"
    )
    assert uncorrected == sorted(tuple(row.values()) for row in expected.to_pylist())
    assert actual_df.where(
        "NOT likely_booked_nights BETWEEN 0 AND unavailable_nights"
    ).isEmpty()
