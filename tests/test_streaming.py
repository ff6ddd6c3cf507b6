"""Test that streams match the batch result regardless of micro-batch boundaries or restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from nightledger.cli import main
from nightledger.sources.tables import read_table, stream_table
from nightledger.streaming import queries
from nightledger.streaming.area_activity import AreaActivityStream
from nightledger.streaming.fact_ingest import FactIngestStream
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted_tuples
from tests.markets import to_dataframe, build_edge_case_market

STREAM_SOURCE_TABLES = {
    "stream_fact_ingest": "calendar",
    "stream_night_state": "calendar_updates",
    "stream_daily_area_activity": "calendar_updates",
    "stream_review_summary": "reviews",
}


@pytest.mark.parametrize(
    ("name", "kind", "log"),
    [
        ("stream_fact_ingest", FactIngestStream, "table"),
        ("stream_daily_area_activity", AreaActivityStream, "seen"),
    ],
)
def test_batches_compact_into_one_directory_and_replay_is_idempotent(
    spark, awkward_dir, tmp_path, name, kind, log
):
    stream = kind(spark, str(tmp_path), read_table(spark, awkward_dir, "listings"))
    rows = build_edge_case_market()[STREAM_SOURCE_TABLES[name]]
    for batch_id in (0, 0, 1):
        stream.store(
            stream.prepare(
                to_dataframe(spark, STREAM_SOURCE_TABLES[name], rows[batch_id::2])
            ),
            batch_id,
        )
        assert main(["compact", name, "--output", str(tmp_path)], spark) == 0
    assert len(getattr(stream, log).live_folders()) == 1
    assert_same_rows(stream.read(), run_reference_sql(name, awkward_dir))


def test_rejected_rows_are_quarantined_with_raw_values(spark, worked_dir, tmp_path):
    stream = FactIngestStream(
        spark, str(tmp_path), read_table(spark, worked_dir, "listings")
    )
    stream.catch_up(stream_table(spark, worked_dir, "calendar"))
    assert collect_sorted_tuples(stream.fact(), "listing_id", "price") == [
        (1, 1000),
        (1, 1200),
        (2, 80),
        (2, 100),
    ]
    assert collect_sorted_tuples(stream.quarantine()) == [
        (3, "2016-12-31", None, None, "no_price"),
        (3, "2017-01-01", "t", "abc", "no_price"),
    ]


def test_batch_write_avoids_sorting_by_outcome(
    spark, awkward_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    original_limit = spark.conf.get(conf_key)
    writer_limits = []

    def spy_write(writer, *args, **options) -> None:
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    stream = FactIngestStream(
        spark, str(tmp_path), read_table(spark, awkward_dir, "listings")
    )
    stream.store(read_table(spark, awkward_dir, "calendar"), 0)
    assert min(writer_limits) > len(list(tmp_path.rglob("outcome=*"))) == 5
    assert spark.conf.get(conf_key) == original_limit
    assert_same_rows(
        stream.read(), run_reference_sql("stream_fact_ingest", awkward_dir)
    )


def test_ingests_batch_too_large_for_default_partition_count(
    spark, at_scale, awkward_dir, monkeypatch
):
    night_count = len(build_edge_case_market()["calendar"])
    monkeypatch.setattr("nightledger.runtime.ROWS_PER_TASK", night_count // 12)
    ingested_df = queries.stream_fact_ingest(spark, awkward_dir)
    assert_same_rows(ingested_df, run_reference_sql("stream_fact_ingest", awkward_dir))
