"""Area price levels adjusted for the mix of listing types (room type and capacity).

The model is ``ln price = area effect + type effect``, fitted by least squares with a unit ridge
penalty on the type effects. Given the type effects, each area's effect is its mean residual, so the
area effects can be eliminated, leaving one linear system over the listing types:

    (diag(listings per type + 1) - sum over areas of n n' / N) effects = centred log prices

where ``n`` counts an area's listings by type and ``N`` is their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.lookup import lookup
from nightledger.operators.ranking import with_surrogate_key
from nightledger.plans.cleaning import category_or_unknown, filter_valid_prices
from nightledger.runtime import stage
from nightledger.schemas import AREA_GROUP, NEIGHBOURHOOD

# The model has one coefficient per listing type, so this caps the broadcast and each area's array.
MAX_LISTING_TYPES = 2**22

_TOLERANCE = 1e-12


def adjusted_area_prices(listings: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Return each neighbourhood's geometric mean price, raw and adjusted to the market-wide mix.

    The system is solved by matrix-free conjugate gradient. Per-type aggregates are grouped by area
    once, and each iteration makes one pass over them. Raises ``ArithmeticError`` if the solver does
    not converge within ``max_iterations``.
    """
    capacity = F.coalesce("accommodates", F.lit(0)).alias("accommodates")
    area_type_stats = stage(
        filter_valid_prices(listings)
        .where("price > 0")
        .groupBy(
            F.struct(
                category_or_unknown(AREA_GROUP), category_or_unknown(NEIGHBOURHOOD)
            ).alias("area"),
            F.struct(category_or_unknown("room_type"), capacity).alias("kind"),
        )
        .agg(F.count("*").alias("homes"), F.sum(F.log("price")).alias("logs"))
    )
    type_counts = area_type_stats.groupBy("kind").agg(F.sum("homes").alias("size"))
    listing_types = stage(
        with_surrogate_key(type_counts, "kind_id", ["kind"], after=-1)
    )
    if listing_types.count() > MAX_LISTING_TYPES:
        raise ValueError(
            f"more than {MAX_LISTING_TYPES} pairs of room type and capacity"
        )
    type_mix = F.collect_list(F.struct("kind_id", "homes", "logs")).alias("mix")
    areas = stage(
        lookup(area_type_stats, listing_types, "kind").groupBy("area").agg(type_mix)
    )

    diagonal = (
        listing_types.select("kind_id", "size")
        .toArrow()
        .sort_by("kind_id")["size"]
        .to_numpy()
        + 1.0
    )
    effects = _solve_conjugate_gradient(
        lambda direction: direction
        + _sum_demeaned_values(areas, direction, log_share=0),
        _sum_demeaned_values(areas, np.zeros(len(diagonal)), log_share=1),
        diagonal,
        max_iterations,
    )
    type_effects = pa.table(
        {"kind_id": np.arange(len(effects), dtype=np.int32), "effect": effects}
    )
    type_effects = listings.sparkSession.createDataFrame(type_effects)
    return _compute_price_levels(
        lookup(areas.select("area", F.inline("mix")), type_effects, "kind_id")
    )


def _compute_price_levels(fitted: DataFrame) -> DataFrame:
    listing_count = F.sum("homes")
    total_effect = F.sum(F.col("homes") * F.col("effect"))
    market_mean_effect = fitted.agg(total_effect / listing_count).scalar()
    areas = fitted.groupBy("area").agg(
        listing_count.alias("listing_count"),
        (F.sum("logs") / listing_count).alias("level"),
        (total_effect / listing_count).alias("mix"),
    )
    return areas.select(
        "area.*",
        "listing_count",
        F.exp("level").alias("plain_price"),
        F.exp(F.col("level") - F.col("mix") + market_mean_effect).alias(
            "adjusted_price"
        ),
    )


def _sum_demeaned_values(
    areas: DataFrame, effects: np.ndarray, log_share: float
) -> np.ndarray:
    """Subtract the area mean from each listing's value and sum the results by listing type.

    A listing's value is its type effect plus ``log_share`` times its log price.
    """
    broadcast_effects = areas.sparkSession.sparkContext.broadcast(effects)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(broadcast_effects.value))
        for batch in batches:
            area_indices = batch["mix"].value_parent_indices().to_numpy()
            type_ids, counts, log_price_sums = (
                field.to_numpy() for field in batch["mix"].flatten().flatten()
            )
            totals = (
                counts * broadcast_effects.value[type_ids] + log_share * log_price_sums
            )
            area_means = np.bincount(area_indices, totals) / np.bincount(
                area_indices, counts
            )
            np.add.at(sums, type_ids, totals - counts * area_means[area_indices])
        yield pa.record_batch({"kind": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = areas.select("mix").mapInArrow(
        compute_partial_sums, "kind BIGINT, part DOUBLE"
    )
    type_ids, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("kind").sum("part").toArrow()
    )
    broadcast_effects.destroy()
    return np.bincount(type_ids, totals, len(effects)).astype(float)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Solve ``matvec(x) = rhs``, with ``diagonal`` as the preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    iterations = 0
    while not error <= _TOLERANCE**2 * initial_error:
        if (iterations := iterations + 1) > max_iterations:
            raise ArithmeticError(
                f"the kind effects did not converge in {max_iterations} steps"
            )
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / previous_error * direction
    return solution
