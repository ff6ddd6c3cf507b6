"""Tests of neighbour search and clustering against brute-force distances, on dense and remote points."""

import random

import pytest

from nightledger.reports.maps import find_listing_clusters, compare_nearby_prices
from nightledger.sources.tables import read_table
from tests.compare import assert_same_rows, run_reference_sql
from tests.markets import write_market


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(6)

    def sample_points(
        latitude: float, longitude: float, stddev: float, count: int
    ) -> list[tuple]:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    coordinates = [
        *sample_points(47.6, -122.3, 0.001, 200),
        *sample_points(-33.9, 18.4, 0.00002, 60),
        *sample_points(-33.9 + 0.00097, 18.4, 0.00002, 60),
        *sample_points(-33.9 + 0.00225, 18.4, 0.00002, 60),
        *[(5.0, 5.0)] * 40,
        *((rng.uniform(89.997, 90), rng.uniform(-180, 180)) for _ in range(30)),
        *((0.0, (179.97 + 0.00089 * n + 180) % 360 - 180) for n in range(70)),
        *((20 + 0.00089 * n, 30.0) for n in range(400)),
    ]
    listings = [
        {
            "id": listing_id,
            "latitude": latitude,
            "longitude": longitude,
            "price": f"${rng.randrange(1, 500)}.25",
            "room_type": rng.choice(["Whole", "Whole", None]),
        }
        for listing_id, (latitude, longitude) in zip(
            rng.sample(range(9999), 920), coordinates
        )
    ]
    return write_market(tmp_path_factory.mktemp("crowded"), listings=listings)


def test_nearby_prices_match_reference_when_cells_are_split(spark, crowded_dir):
    actual_df = compare_nearby_prices(
        read_table(spark, crowded_dir, "listings"), crowd=3
    )
    assert_same_rows(
        actual_df, run_reference_sql("nearby_price_comparison", crowded_dir)
    )


def test_clusters_match_reference_when_cells_are_split(spark, crowded_dir):
    actual_df = find_listing_clusters(
        read_table(spark, crowded_dir, "listings"), crowd=3
    )
    assert_same_rows(actual_df, run_reference_sql("listing_clusters", crowded_dir))


def test_rejects_cluster_distance_below_grid_resolution(spark, crowded_dir):
    with pytest.raises(ValueError, match="too short"):
        find_listing_clusters(read_table(spark, crowded_dir, "listings"), metres=5)
