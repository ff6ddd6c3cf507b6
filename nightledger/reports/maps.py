"""Geospatial reports: grid aggregation, nearby price comparison and listing clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.geo import (
    AXES,
    EARTH_RADIUS_METRES,
    has_valid_coordinates,
    to_cartesian,
)
from nightledger.functions.money import ratio, to_cents
from nightledger.operators.components import connected_components
from nightledger.operators.lookup import lookup
from nightledger.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    cell_side,
    join_within_radius,
)
from nightledger.plans.cleaning import category_or_unknown, filter_valid_prices
from nightledger.plans.market import Market
from nightledger.plans.measures import evaluate_from_partial_totals
from nightledger.reports.dashboards import AREA_MEASURES, compute_map_totals
from nightledger.runtime import stage

_BITS_PER_AXIS = 21
_BLOCK_BITS_PER_AXIS = 8


def aggregate_grid_cells(market: Market, zooms: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Aggregate map measures by grid cell; at zoom ``z`` a cell is ``10 ** -z`` degrees wide."""
    scales = F.array(*(F.struct(F.lit(zoom), F.lit(10**zoom)) for zoom in zooms))
    cell_axes = {"cell_y": "latitude", "cell_x": "longitude"}
    totals = compute_map_totals(market).select(
        "*", F.inline(scales).alias("zoom", "scale")
    )
    totals = totals.withColumns(
        {
            cell: F.floor(F.col(axis) * F.col("scale")).cast("int")
            for cell, axis in cell_axes.items()
        }
    )
    return evaluate_from_partial_totals(totals, AREA_MEASURES, ["zoom", *cell_axes])


def compare_nearby_prices(
    listings: DataFrame, metres: float = 250, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Compare each listing's price with the mean of others of its room type within ``metres``.

    Only listings with a positive price and valid coordinates are included; neither is imputed.
    """
    point_keys = ["room_type", *AXES]
    priced_listings = filter_valid_prices(
        listings.where(has_valid_coordinates())
    ).where("price > 0")
    listing_points = priced_listings.select(
        F.col("id").alias("listing_id"),
        "price",
        category_or_unknown("room_type"),
        *to_cartesian(),
    )
    # Stage the coordinates: they are join keys, and sines may differ in the last bit across executors.
    listing_points = stage(
        listing_points.withColumn("cents", to_cents(F.col("price")).cast("double"))
    )
    point_totals = listing_points.groupBy(*point_keys).agg(
        F.count("*").alias("homes"), F.sum("cents").alias("cents")
    )
    aggregations = {"homes": F.sum, "cents": F.sum}
    nearby_totals = (
        join_within_radius(
            point_totals, metres, aggregations, by=["room_type"], crowd=crowd
        )
        .groupBy(*point_keys)
        .agg(
            F.sum("near_homes").alias("near_homes"),
            F.sum("near_cents").alias("near_cents"),
        )
    )
    neighbour_count = F.col("near_homes") - 1
    neighbour_price = ratio(F.col("near_cents") - F.col("cents"), neighbour_count * 100)
    return lookup(listing_points, nearby_totals, point_keys).select(
        "listing_id",
        "price",
        neighbour_count.alias("neighbour_count"),
        neighbour_price.alias("neighbour_price"),
        ratio(F.col("price"), neighbour_price).alias("price_ratio"),
    )


def find_listing_clusters(
    listings: DataFrame, metres: float = 100, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Cluster listings into connected components, linking those at most ``metres`` apart.

    Listings in the same grid cell are always connected, so the graph has one node per cell and an
    edge between two cells if any of their listings are within the radius. Each node has at most a
    few dozen edges, regardless of listing density.
    """
    cell_size = cell_side(metres, level=1)
    if EARTH_RADIUS_METRES / cell_size >= 2 ** (_BITS_PER_AXIS - 1):
        raise ValueError(
            f"steps of {metres} metres are too short for the grid; use 13 or more"
        )
    listing_points = listings.where(has_valid_coordinates()).select(
        "id", *to_cartesian()
    )
    listing_points = stage(
        listing_points.withColumn("node", _encode_cell_id(cell_size))
    )

    def build_edges(matches: DataFrame) -> DataFrame:
        endpoints = ("node", "near_node")
        pairs = matches.withColumns(
            {"a": F.least(*endpoints), "b": F.greatest(*endpoints)}
        )
        return pairs.where("a <> b")

    def filter_unlinked_pairs(
        partial_matches: DataFrame, matches: DataFrame
    ) -> DataFrame:
        known_edges = build_edges(matches).select("a", "b").distinct()
        return lookup(
            build_edges(partial_matches), known_edges, ["a", "b"], "left_anti"
        )

    distinct_points = listing_points.select(*AXES, "node").distinct()
    matches = join_within_radius(
        distinct_points,
        metres,
        {"node": F.min},
        still_open=filter_unlinked_pairs,
        crowd=crowd,
    )
    components = connected_components(
        build_edges(matches).select("a", "b").distinct(), _get_block_id
    )

    cells = listing_points.groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("homes")
    )
    cells = cells.join(components, "node", "left")
    cells = stage(cells.withColumn("component", F.coalesce("component", "node")))
    cluster_totals = cells.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.sum("homes").alias("cluster_size")
    )
    clustered_cells = lookup(
        cells.select("node", "component"), cluster_totals, "component"
    )
    return lookup(listing_points.select("id", "node"), clustered_cells, "node").select(
        F.col("id").alias("listing_id"), "cluster_id", "cluster_size"
    )


def _encode_cell_id(cell_size: float) -> Column:
    """Pack a position's three grid coordinates into a single integer cell ID."""
    cell_id = F.lit(0).cast("bigint")
    for axis in AXES:
        index = F.floor(F.col(axis) / cell_size) + 2 ** (_BITS_PER_AXIS - 1)
        cell_id = F.shiftleft(cell_id, _BITS_PER_AXIS) + index
    return cell_id


def _get_block_id(number: Column) -> Column:
    """Map a cell ID to its 256x256x256-cell block; at most about 150,000 intersect Earth's surface."""
    axis_mask = 2**_BITS_PER_AXIS - 2**_BLOCK_BITS_PER_AXIS
    return number.bitwiseAND(
        sum(axis_mask << (_BITS_PER_AXIS * i) for i in range(len(AXES)))
    )
