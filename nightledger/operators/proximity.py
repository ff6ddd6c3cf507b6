"""Fixed-radius spatial self-join that avoids enumerating all pairs in dense regions.

Space is divided into tiles twice as wide as the radius, so a point's radius overlaps at most eight,
and each tile into 4 x 4 x 4 cells. Points in sparse cells are compared individually. A dense cell
is compared by its bounding box: it matches as a whole if the box is entirely within the radius, and
is subdivided into 4 x 4 x 4 cells only if the radius boundary intersects it. This bounds the number
of matches per join key regardless of point density, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.geo import AXES, chord_length
from nightledger.operators.lookup import fits_broadcast, lookup
from nightledger.runtime import stage, union_all

DENSE_CELL_THRESHOLD = 64

_SPLIT_FACTOR = 4
_TASKS_PER_CORE = 2
_TILE_MARGIN = 1.001
_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]


def cell_side(radius_metres: float, level: int) -> float:
    """Return the width of a tile (level 0) or cell. A cell's diagonal never exceeds the radius."""
    return 2 * chord_length(radius_metres) * _TILE_MARGIN / _SPLIT_FACTOR**level


def join_within_radius(
    points_df: DataFrame,
    radius_metres: float,
    aggregations: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
    still_open: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Join each point to rows covering every point within the radius once, including itself.

    ``points_df`` must be unique on ``by``, ``x``, ``y`` and ``z``; only points with equal ``by``
    values match. ``aggregations`` maps a column to the function that aggregates it over a dense
    cell. The result has the point's columns plus ``near_<column>`` for the matched point or cell.

    ``still_open(partial_matches, matches)`` may prune partially overlapping cells that the caller
    no longer needs to search, given the matches found at the current level.
    """
    squared_radius = chord_length(radius_metres) ** 2
    keys = [*by, *_CELL_COLUMNS]
    output_cols = [*points_df.columns, *(f"near_{name}" for name in aggregations)]
    num_partitions = (
        _TASKS_PER_CORE * points_df.sparkSession.sparkContext.defaultParallelism
    )

    def assign_cells(df: DataFrame, level: int, prefix: str = "") -> DataFrame:
        side = cell_side(radius_metres, level)
        return df.withColumns(
            {f"cell_{a}": F.floor(F.col(prefix + a) / side) for a in AXES}
        )

    def join_candidates(
        probes_df: DataFrame, boxes_df: DataFrame, level: int
    ) -> DataFrame:
        """Join each probe to the bounding boxes in the parent-level cell it is searching."""
        boxes_df = assign_cells(boxes_df, level - 1, "low_")
        if fits_broadcast(boxes_df):
            # Probes are small but compute-heavy, so size-based partitioning gives too few tasks.
            probes_df = probes_df.repartition(num_partitions, *AXES)
        return lookup(probes_df, boxes_df, keys, "inner")

    probes_df, targets_df, matches = (
        _with_neighbour_tiles(points_df, cell_side(radius_metres, 0)),
        points_df,
        [],
    )
    for level in count(1):
        targets_df = assign_cells(targets_df, level)
        dense_df = stage(_find_dense_cells(targets_df, keys, aggregations, crowd))
        all_sparse = dense_df.isEmpty()
        sparse_df = (
            targets_df
            if all_sparse
            else lookup(targets_df, dense_df.select(*keys), keys, "left_anti")
        )
        boxes_df = dense_df.unionByName(
            _to_bounding_boxes(sparse_df, keys, aggregations)
        )
        matches.append(
            join_candidates(probes_df, boxes_df, level)
            .where(_max_squared_distance() <= squared_radius)
            .select(output_cols)
        )
        if all_sparse:
            break

        crosses_boundary = (_min_squared_distance() <= squared_radius) & (
            _max_squared_distance() > squared_radius
        )
        partial_df = join_candidates(probes_df, dense_df, level).where(crosses_boundary)
        if still_open:
            partial_df = still_open(partial_df, matches[-1])
        probes_df = stage(
            assign_cells(partial_df, level, "low_").select(
                *points_df.columns, *_CELL_COLUMNS
            )
        )
        targets_df = stage(
            lookup(targets_df, probes_df.select(*keys).distinct(), keys, "left_semi")
        )
    return union_all(matches)


def _with_neighbour_tiles(points_df: DataFrame, side: float) -> DataFrame:
    for axis, cell_col in zip(AXES, _CELL_COLUMNS):
        lower_tile = F.floor(F.col(axis) / side - 0.5)
        points_df = points_df.withColumn(
            cell_col, F.explode(F.array(lower_tile, lower_tile + 1))
        )
    return points_df


def _find_dense_cells(
    points_df: DataFrame,
    keys: list[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    crowd: int,
) -> DataFrame:
    cells_df = points_df.groupBy(*keys).agg(
        F.count("*").alias("members"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(agg_fn(name).alias(f"near_{name}") for name, agg_fn in aggregations.items()),
    )
    return cells_df.where(F.col("members") > crowd).drop("members")


def _to_bounding_boxes(
    points_df: DataFrame, keys: list[str], value_cols: Iterable[str]
) -> DataFrame:
    return points_df.select(
        *keys,
        *(
            F.col(axis).alias(f"{bound}_{axis}")
            for bound in ("low", "high")
            for axis in AXES
        ),
        *(F.col(name).alias(f"near_{name}") for name in value_cols),
    )


def _min_squared_distance() -> Column:
    return _squared_length("greatest(low_{0} - {0}, {0} - high_{0}, 0)")


def _max_squared_distance() -> Column:
    return _squared_length("greatest({0} - low_{0}, high_{0} - {0})")


def _squared_length(expr_template: str) -> Column:
    deltas = [F.expr(expr_template.format(axis)) for axis in AXES]
    return reduce(add, (delta * delta for delta in deltas))
