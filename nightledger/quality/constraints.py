"""Constraint violation reports for any set of the five warehouse tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.quality.records import with_declared_types
from nightledger.runtime import union_all
from nightledger.schemas import Field, Table, Tables


def build_primary_key_report(tables: Tables) -> DataFrame:
    """Count the null and duplicate primary keys in each table."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        row_count = F.col("count")
        has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in table.key))
        is_duplicate = ~has_null_key & (row_count > 1)
        return (
            df.groupBy(*table.key)
            .count()
            .agg(
                F.lit(table.name).alias("table_name"),
                _total(row_count).alias("checked_rows"),
                _total(F.when(has_null_key, row_count)).alias("null_key_rows"),
                F.count_if(is_duplicate).alias("repeated_keys"),
                _total(F.when(is_duplicate, row_count)).alias("repeated_rows"),
            )
        )

    return union_all(check_table(*item) for item in tables.items())


def build_foreign_key_report(tables: Tables) -> DataFrame:
    """Count orphan rows and distinct orphan keys per foreign key. Null keys are not violations."""

    def check_foreign_key(child: Table, key: str, parent: Table) -> DataFrame:
        child_key_counts = tables[child].groupBy(key).count()
        parent_keys = tables[parent].select(key, F.lit(True).alias("found")).distinct()
        has_key = F.col(key).isNotNull()
        is_orphan = has_key & F.col("found").isNull()
        return child_key_counts.join(parent_keys, key, "left").agg(
            F.lit(child.name).alias("child_table"),
            F.lit(key).alias("column_name"),
            F.lit(parent.name).alias("parent_table"),
            _total(F.when(has_key, F.col("count"))).alias("checked_rows"),
            _total(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return union_all(
        check_foreign_key(child, *foreign_key)
        for child in tables
        for foreign_key in child.parents.items()
    )


def build_not_null_report(tables: Tables) -> DataFrame:
    """Count the nulls in each required column, in a single pass over each table."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        null_counts_sql = ", ".join(
            f"'{name}', count(*) - count(`{name}`)" for name in table.required
        )
        counts = df.selectExpr(
            "count(*) AS checked_rows", f"map({null_counts_sql}) AS nulls"
        )
        column_counts = counts.select(
            "*", F.explode("nulls").alias("column_name", "null_rows")
        )
        return column_counts.select(
            F.lit(table.name).alias("table_name"),
            "column_name",
            "checked_rows",
            "null_rows",
        )

    return union_all(check_table(*item) for item in tables.items())


def get_narrowed_fields(table: Table) -> list[Field]:
    """Return the fields whose warehouse type is narrower than the type they are built with."""
    return [field for field in table.fields if field.max_length or field.built_as]


def build_type_overflow_report(dimensions: Tables) -> DataFrame:
    """Return one row per built value that overflows its warehouse column type."""

    def check_table(table: Table, df: DataFrame) -> DataFrame:
        (key_field,) = (field for field in table.fields if field.name in table.key)
        narrowed_table = replace(table, fields=(key_field, *get_narrowed_fields(table)))
        return with_declared_types(df, narrowed_table).select(
            F.lit(table.name).alias("table_name"),
            F.col(key_field.name).cast("bigint").alias("row_key"),
            F.explode(F.json_object_keys("misfit_values")).alias("column_name"),
        )

    return union_all(check_table(*item) for item in dimensions.items())


def _total(values: Column) -> Column:
    return F.zeroifnull(F.sum(values))
