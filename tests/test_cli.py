"""End-to-end CLI tests, from three raw CSV files to a filtered report."""

import os

import pytest

from nightledger.cli import main
from nightledger.schemas import MARKET_TABLES
from tests.compare import collect_sorted_tuples
from tests.markets import to_csv_text, build_example_market


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command and returns its exit code and result DataFrame.

    ``@`` in the command expands to the relative path of ``tmp_path``.
    """
    result_paths = (str(tmp_path / f"result-{index}") for index in range(99))

    def run_command(command: str):
        result_path = next(result_paths)
        args = [arg.replace("@", os.path.relpath(tmp_path)) for arg in command.split()]
        return main([*args, "--save", result_path], spark), spark.read.parquet(
            result_path
        )

    return run_command


def write_raw_files(raw_dir, market) -> None:
    for table_name, columns in MARKET_TABLES.items():
        (raw_dir / f"{table_name}.csv").write_text(
            to_csv_text(columns, market[table_name]), newline=""
        )


def test_end_to_end_from_raw_files_to_reports(run, tmp_path):
    write_raw_files(tmp_path, build_example_market())
    assert run("etl --raw @ --processed @/csv --city Lyon")[1].count() == 27
    assert run("load --processed @/csv --warehouse @/store")[0] == 0
    _, checks_df = run("verify --warehouse @/store")
    assert collect_sorted_tuples(checks_df, "fact_rows", "invalid_flag_rows") == [
        (6, 0)
    ]

    _, kpis_df = run(
        "report overview_kpis --warehouse @/store --slice month_name January May"
    )
    assert collect_sorted_tuples(kpis_df, "listing_count", "estimated_revenue") == [
        (4, 1200)
    ]
    _, cities_df = run(
        "measure nights --by city --subtotals --warehouse @/store --slice year 2016"
    )
    assert collect_sorted_tuples(cities_df) == [(0, "Lyon", 3), (1, None, 3)]
    _, csv_kpis_df = run(
        "report overview_kpis --processed @/csv --slice month_name January May"
    )
    assert collect_sorted_tuples(csv_kpis_df) == collect_sorted_tuples(kpis_df)
    assert collect_sorted_tuples(
        run("measure nights --by city --processed @/csv")[1]
    ) == [("Lyon", 6)]
    _, ytd_df = run("to-date --by year --warehouse @/store")
    assert collect_sorted_tuples(ytd_df, "revenue_ytd") == [(630,), (1200,)]
    assert run("refresh --warehouse @/store --output @/pages")[1].count() == 10


def test_load_fails_on_rejected_table_unless_quarantine_is_enabled(run, tmp_path):
    market = build_example_market()
    write_raw_files(tmp_path, {**market, "calendar": market["calendar"] * 2})
    run("etl --raw @ --processed @/csv")
    assert run("load --processed @/csv --warehouse @/store")[0] == 1
    assert run("load --processed @/csv --warehouse @/store --quarantine")[0] == 0


def test_runs_query_by_name(spark, run, worked_dir, tmp_path):
    _, months_df = run(
        f"query fact_partitioned_write --tables {worked_dir} --output @/fact"
    )
    assert collect_sorted_tuples(months_df, "month_id", "estimated_revenue") == [
        (201612, 630),
        (201701, 1200),
    ]
    assert len(list(tmp_path.glob("fact/nights/*/month_id=*"))) == 2
    assert (
        main(["compact", "fact_upsert", "--output", str(tmp_path / "fact")], spark) == 0
    )


def test_publish_requires_connection_settings(run, monkeypatch):
    monkeypatch.setenv("NIGHTLEDGER_DB_USER", "someone")
    with pytest.raises(ValueError, match="url, password"):
        run("publish --warehouse @/store")
