"""Exact money arithmetic. Amounts are decimals; only means and ratios are doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

_LOW_BITS = 20


def to_cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("bigint")


def sum_cents(cents: Column) -> Column:
    """Sum prices in cents to an exact decimal amount; null if all inputs are null.

    Spark sums 22-digit decimals as heap objects, row by row. Summing the high and low bits as two
    separate integers is much faster and handles trillions of maximum-price rows without overflow.
    """
    high_sum = F.sum(F.shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return ((high_sum * 2**_LOW_BITS + low_sum) * F.lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )


def mean_amount(total: Column, count: Column) -> Column:
    """Return ``total / count``, scaled to whole numbers so equal means give identical doubles."""
    return ratio(total * 100, count * 100)


def ratio(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is null or zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
