"""Helpers to compare Spark and DuckDB results by column names, types and rows, in any row order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from nightledger import statements
from nightledger.schemas import INPUT_TABLES


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the reference SQL statement ``name`` in DuckDB against the input tables in ``folder``."""
    return run_duckdb_query(statements.build_sql(name), folder)


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(folder, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def plans_for_huge_inputs(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as a sorted list of tuples."""
    df = df.select(*columns or "*")
    return [tuple(row) for row in df.sort(*df.columns).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equality ignoring row order, with a tolerance for floating-point columns only."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name}: {[pair for pair in pairs if pair[0] != pair[1]][:5]}"
            )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    non_float_columns = [
        f.name for f in table.schema if not pa.types.is_floating(f.type)
    ]
    sort_keys = {name: table[name] for name in non_float_columns}
    sort_keys |= {
        n: table[n].cast(pa.float32())
        for n in table.column_names
        if n not in non_float_columns
    }
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
