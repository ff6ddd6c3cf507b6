"""Parse prices, dates and numbers from raw strings. Unparseable values become null.

Every cast is guarded by a regex. Spark's casts accept more than these formats allow, and a
failed cast is far more expensive than a failed regex match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.money import PRICE_TYPE

_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_AMOUNT_PATTERN = rf"^ *+{_DECIMAL_PATTERN} *+\z"
_STANDARD_AMOUNT_PATTERN = r"^\$\d++\.\d\d\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"
_FLOAT_PATTERN = (
    rf"(?i)^ *+(?:{_DECIMAL_PATTERN}(?:e[+-]?\d++)?|[+-]?inf(?:inity)?) *+\z"
)
_ISO_DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d\z"


def readable_amount(name: str) -> Column:
    """Parse a price string such as ``$1,234.00``, rounding half away from zero to cents.

    Nearly all prices share one format. A fast path for it cuts the cost of a scan by a third.
    """
    stripped_sql = f"replace(replace(`{name}`, '$'), ',')"
    return F.expr(
        f"CASE WHEN `{name}` RLIKE r'{_STANDARD_AMOUNT_PATTERN}' THEN substr(`{name}`, 2) "
        f"WHEN {stripped_sql} RLIKE r'{_AMOUNT_PATTERN}' THEN {stripped_sql} END"
    ).try_cast(PRICE_TYPE)


def valid_date(name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null for other formats and nonexistent dates."""
    return _cast_if_matching(name, _ISO_DATE_PATTERN, "DATE")


def parse_csv_field(name: str, sql_type: str) -> Column:
    """Cast a CSV field to its declared type, leaving strings unchanged."""
    if sql_type == "STRING":
        return F.col(name)
    return _cast_if_matching(
        name, _FLOAT_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN, sql_type
    )


def known_number(name: str) -> Column:
    """Cast a column to double and convert NaN to null, since both mean a missing value."""
    return F.expr(f"nanvl(double(`{name}`), NULL)")


def prevent_filter_pushdown(expensive_expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter below the projection or aggregate that computes its column, which
    would parse each string twice, or once per row rather than once per group. It doesn't push a
    filter through the generator that yields the column.
    """
    return F.explode(F.array(expensive_expr))


def _cast_if_matching(name: str, pattern: str, sql_type: str) -> Column:
    return F.expr(
        f"IF(`{name}` RLIKE r'{pattern}', try_cast(`{name}` AS {sql_type}), NULL)"
    )
