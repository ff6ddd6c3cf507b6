"""Find runs of consecutive days (gaps and islands) using bitmasks.

Days are packed into 64-bit masks before the first shuffle. Duplicate days are combined map-side,
and a window over one key's year of data sorts six or seven rows instead of hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_BITS = 6
_BLOCK_DAYS = 2**_BLOCK_BITS
_MASK_COLUMNS = ("block", "seen", "marked", "block_rows")


def build_day_masks(df: DataFrame, key: str, is_marked: Column) -> DataFrame:
    """Build ``seen`` and ``marked`` bitmasks and a ``block_rows`` count per ``key`` and ``block``.

    ``df`` must have a non-null ``date``. A day is marked if any of its rows matches ``is_marked``.
    """
    day = F.unix_date("date")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), day.bitwiseAND(_BLOCK_DAYS - 1)
    )
    return df.groupBy(key, F.shiftright(day, _BLOCK_BITS).alias("block")).agg(
        F.bit_or(bit).alias("seen"),
        F.bit_or(F.when(is_marked, bit).otherwise(0)).alias("marked"),
        F.count("*").alias("block_rows"),
    )


def unpack_day_masks(masks_df: DataFrame, key: str) -> DataFrame:
    """Expand bitmasks to one row per ``key`` and seen ``date``, with ``marked`` as 0 or 1."""
    days_df = _explode_days(masks_df).where(F.getbit("seen", "offset") == 1)
    marked = F.getbit("marked", "offset").alias("marked")
    return days_df.select(key, F.date_from_unix_date("day").alias("date"), marked)


def find_marked_runs(masks_df: DataFrame, key: str) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``days`` for each maximal run of marked days.

    ``enclosed`` is true if the days immediately before and after the run were both seen. Any
    additional key-level columns in ``masks_df`` are passed through.
    """
    passthrough_cols = [
        column for column in masks_df.columns if column not in _MASK_COLUMNS
    ]
    block_window = Window.partitionBy(key).orderBy("block")

    def adjacent_mask(mask: str, step: int) -> Column:
        is_adjacent = F.lead("block", step).over(block_window) == F.col("block") + step
        return F.when(is_adjacent, F.lead(mask, step).over(block_window)).otherwise(0)

    def previous_day_mask(mask: str) -> Column:
        carry_bit = F.shiftrightunsigned(adjacent_mask(mask, -1), _BLOCK_DAYS - 1)
        return F.shiftleft(mask, 1).bitwiseOR(carry_bit)

    def next_day_mask(mask: str) -> Column:
        carry_bit = F.shiftleft(adjacent_mask(mask, 1), _BLOCK_DAYS - 1)
        return F.shiftrightunsigned(mask, 1).bitwiseOR(carry_bit)

    def is_bit_set(mask: str) -> Column:
        return F.getbit(mask, "offset") == 1

    boundary_masks = {
        "starts": F.col("marked").bitwiseAND(
            F.bitwise_not(previous_day_mask("marked"))
        ),
        "ends": F.col("marked").bitwiseAND(F.bitwise_not(next_day_mask("marked"))),
        "seen_before": previous_day_mask("seen"),
        "seen_after": next_day_mask("seen"),
    }
    boundaries_df = _explode_days(masks_df.withColumns(boundary_masks)).where(
        is_bit_set("starts") | is_bit_set("ends")
    )
    boundary = F.struct("day", is_bit_set("seen_after").alias("seen_after"))
    next_boundary = F.lead(boundary).over(Window.partitionBy(key).orderBy("day"))
    runs_df = boundaries_df.withColumn(
        "end", F.when(is_bit_set("ends"), boundary).otherwise(next_boundary)
    )
    return runs_df.where(is_bit_set("starts")).select(
        *passthrough_cols,
        F.date_from_unix_date("day").alias("first_date"),
        F.date_from_unix_date("end.day").alias("last_date"),
        (F.col("end.day") - F.col("day") + 1).alias("days"),
        (is_bit_set("seen_before") & F.col("end.seen_after")).alias("enclosed"),
    )


def _explode_days(masks_df: DataFrame) -> DataFrame:
    days_df = masks_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
    )
    return days_df.withColumn("day", F.col("block") * _BLOCK_DAYS + F.col("offset"))
