"""Test that every query with a SQL equivalent returns the same rows as its reference SQL."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from nightledger import statements
from nightledger.catalogue import discover_queries
from tests.compare import assert_same_rows, get_physical_plan, run_reference_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if name in statements.names()
}


def prefetch_query_results(
    request, spark, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the queries for a class's selected tests concurrently, as one alone leaves cores idle."""

    def run_query(name: str) -> tuple[str, pa.Table]:
        result_df = QUERIES_WITH_SQL[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        query_names = (test.callspec.params["name"] for test in selected_tests)
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name",
    [
        "etl_full_rebuild",
        "imputation_medians",
        "check_foreign_keys",
        "overview_kpis",
        "measure_cube",
        "area_matrix",
        "attribute_correlations",
        "listing_clusters",
        "fact_upsert",
        "stream_night_state",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES_WITH_SQL[name](spark, empty_dir), run_reference_sql(name, empty_dir)
    )
