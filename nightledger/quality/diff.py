"""Diff two warehouse builds, distinguishing data changes from renumbered surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.money import sum_cents, to_cents
from nightledger.operators.lookup import aggregate_by_key, lookup
from nightledger.runtime import union_all
from nightledger.schemas import (
    DIM_LISTING,
    FACT_AVAILABILITY,
    WAREHOUSE_TABLES,
    Table,
    Tables,
)

# These surrogate keys are assigned by sort order, so they can change even if the member does not.
_SURROGATE_KEY_DIMENSIONS = DIM_LISTING.parents


def compare_builds(old: Tables, new: Tables) -> DataFrame:
    """Return ``identity_count`` and ``revenue_change`` (fact only) per table and ``change_type``.

    Room types and locations are matched on their attribute values, and all other rows on their
    primary key. Each identity is classified as ``added``, ``removed``, ``changed`` (including a
    different number of duplicates), ``renumbered`` or ``unchanged``. Rows are compared by sums of
    64-bit hashes, so each table needs one shuffle and no sort.
    """
    return union_all(_compare_table(table, old, new) for table in WAREHOUSE_TABLES)


def _compare_table(table: Table, old: Tables, new: Tables) -> DataFrame:
    signed_df = union_all(
        _resolve_surrogate_keys(tables, table).withColumn("sign", F.lit(sign))
        for sign, tables in ((-1, old), (1, new))
    )
    value_columns = [
        name
        for name in signed_df.columns
        if name not in (*_SURROGATE_KEY_DIMENSIONS, "sign")
    ]
    change_type = (
        F.when(F.min("sign") > 0, "added")
        .when(F.max("sign") < 0, "removed")
        .when(_columns_differ(value_columns), "changed")
    )
    if surrogate_keys := [
        name for name in table.columns if name in _SURROGATE_KEY_DIMENSIONS
    ]:
        change_type = change_type.when(_columns_differ(surrogate_keys), "renumbered")

    revenue = (
        F.zeroifnull("estimated_revenue") if table is FACT_AVAILABILITY else F.lit(None)
    )
    aggregations = (
        change_type.otherwise("unchanged").alias("change_type"),
        F.sum(F.col("sign") * to_cents(revenue)).alias("cents"),
    )
    if table is FACT_AVAILABILITY:
        changes = aggregate_by_key(signed_df, table.key, *aggregations)
    else:
        identity_columns = (
            value_columns if table in _SURROGATE_KEY_DIMENSIONS.values() else table.key
        )
        changes = signed_df.groupBy(*identity_columns).agg(*aggregations)
    return changes.groupBy(F.lit(table.name).alias("table_name"), "change_type").agg(
        F.count("*").alias("identity_count"),
        sum_cents(F.col("cents")).alias("revenue_change"),
    )


def _resolve_surrogate_keys(tables: Tables, table: Table) -> DataFrame:
    """Join the table to the dimension attributes that its surrogate keys reference."""
    resolved_df = source_df = tables[table].select(*table.columns)
    for key, parent in table.parents.items():
        if key in _SURROGATE_KEY_DIMENSIONS:
            resolved_df = lookup(resolved_df, tables[parent], key, like=source_df)
    return resolved_df


def _columns_differ(columns: Sequence[str]) -> Column:
    """Return an aggregate that is true if a group's old and new rows differ in ``columns``.

    Null flags are hashed along with the values because ``xxhash64`` skips nulls.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    high_bits = F.shiftright(row_hash, 32)
    low_bits = row_hash.bitwiseAND(2**32 - 1)
    return (F.sum(F.col("sign") * high_bits) != 0) | (
        F.sum(F.col("sign") * low_bits) != 0
    )
