"""Column expressions that interpret the calendar's ``available`` column.

``t`` means available. ``f`` means unavailable and is treated as booked, although the host may
simply have blocked the night. Null defaults to ``f``. Any other value, including ``T``, is
neither available nor booked.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.money import PRICE_TYPE

AVAILABLE = "t"
UNAVAILABLE = "f"
FLAG_COLUMNS = ("available_flag", "booked_flag")


def availability_or_default() -> Column:
    return F.coalesce("available", F.lit(UNAVAILABLE))


def is_available() -> Column:
    return availability_or_default() == AVAILABLE


def is_booked() -> Column:
    return availability_or_default() == UNAVAILABLE


def availability_flags() -> list[Column]:
    """Return ``available_flag`` and ``booked_flag`` as integers so that measures can sum them."""
    flags = (is_available(), is_booked())
    return [
        flag.cast("smallint").alias(name) for name, flag in zip(FLAG_COLUMNS, flags)
    ]


def night_revenue() -> Column:
    """Return ``price`` for a booked night and 0 otherwise, or null if the price is null."""
    return F.expr("IF(booked_flag = 1 OR price IS NULL, price, 0)").cast(PRICE_TYPE)
