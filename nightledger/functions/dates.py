"""Calendar attributes of a date. None of them depends on the session's time zone or locale."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

UNDATED_MONTH = 0


def month_id(day: Column) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def date_id(day: Column) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_id(day) * 100 + F.dayofmonth(day)


def month_of_date_id(date_key: Column) -> Column:
    """Return the month partition of a fact row; rows with a null date go to partition 0."""
    return F.coalesce(F.floor(date_key / 100).cast("int"), F.lit(UNDATED_MONTH))


def _name_at_position(names: list[str], position: Column) -> Column:
    return F.elt(position, *map(F.lit, names))


# The columns of the date dimension, followed by the periods that reports also group by.
DATE_ATTRIBUTES: dict[str, Callable[[Column], Column]] = {
    "date_id": date_id,
    "date": lambda day: day,
    "year": F.year,
    "quarter": F.quarter,
    "month": F.month,
    "month_name": lambda day: _name_at_position(MONTH_NAMES, F.month(day)),
    "day": F.dayofmonth,
    "day_of_week": lambda day: F.weekday(day) + 1,
    "day_name": lambda day: _name_at_position(DAY_NAMES, F.weekday(day) + 1),
    "week_of_year": F.weekofyear,
    "is_weekend": lambda day: (F.weekday(day) >= 5).cast("smallint"),
    "month_id": month_id,
    "week_start": lambda day: F.trunc(day, "week"),
    "month_start": lambda day: F.trunc(day, "month"),
    "quarter_start": lambda day: F.trunc(day, "quarter"),
    "year_start": lambda day: F.trunc(day, "year"),
}
# Attributes that are constant within a month.
MONTHLY_ATTRIBUTES = frozenset(
    name for name in DATE_ATTRIBUTES if name.startswith(("month", "quarter", "year"))
)


def date_attributes(names: Iterable[str]) -> list[Column]:
    """Derive the named attributes from the ``date`` column."""
    day = F.col("date")
    return [DATE_ATTRIBUTES[name](day).alias(name) for name in names]
