"""Tests that merges give the same tables when batches are split, reordered, replayed or interrupted."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from nightledger.incremental import queries
from nightledger.incremental.fact import IncrementalFactTable
from nightledger.incremental.listings import ListingStore
from nightledger.incremental.summary import MonthlySummary
from nightledger.incremental.warehouse import IncrementalWarehouse, describe_listings
from nightledger.plans.cleaning import Cleaner
from nightledger.quality.report import count_table_rows
from nightledger.schemas import DIM_DATE, FACT_AVAILABILITY
from nightledger.sources.files import Location
from nightledger.sources.tables import InputTableCatalog
from tests.compare import assert_same_rows, run_reference_sql, collect_sorted_tuples

OUT_OF_ORDER_FILTERS = ["update_id % 3 = 0", "scraped_at >= '2023-11-15'", "true"]


@pytest.fixture(scope="module")
def cleaner(spark, awkward_dir):
    return Cleaner(InputTableCatalog(spark, awkward_dir))


@pytest.fixture
def fact(spark, cleaner, tmp_path):
    fact = IncrementalFactTable(spark, str(tmp_path / "fact"))
    fact.start_from(cleaner)
    return fact


def test_fact_merge_handles_overlapping_batches(cleaner, fact, awkward_dir, tmp_path):
    for batch_filter in OUT_OF_ORDER_FILTERS:
        fact.merge(cleaner.raw["calendar_updates"].where(batch_filter))
    assert_same_rows(fact.read(), run_reference_sql("fact_upsert", awkward_dir))

    updates = run_reference_sql("night_updates", awkward_dir).to_pandas()
    assert (
        fact.set_aside.read().count()
        == updates[["listing_id", "date"]].isna().any(axis=1).sum()
    )

    files_before = set(tmp_path.rglob("*"))
    fact.merge(cleaner.raw["calendar_updates"])
    assert set(tmp_path.rglob("*")) == files_before


def count_parquet_rows(files) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def test_summary_is_correct_after_failed_merge_and_compaction(
    spark, cleaner, awkward_dir, tmp_path
):
    first_batch, second_batch, full_batch = (
        cleaner.raw["calendar_updates"].where(f) for f in OUT_OF_ORDER_FILTERS
    )
    MonthlySummary(spark, str(tmp_path)).start_from(cleaner)
    summary = MonthlySummary(spark, str(tmp_path))
    summary.merge(first_batch)
    with patch.object(summary.table, "write", side_effect=OSError), pytest.raises(
        OSError
    ):
        summary.merge(second_batch)
    summary.compact()
    summary.merge(full_batch)
    assert_same_rows(
        summary.read(), run_reference_sql("monthly_summary_refresh", awkward_dir)
    )

    files_before = set(tmp_path.rglob("*"))
    queries.monthly_summary_refresh(spark, awkward_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


def test_merge_reads_no_raw_tables_and_writes_only_changed_rows(
    spark, cleaner, fact, tmp_path
):
    batch_df = cleaner.raw["calendar_updates"].where(
        "date LIKE '2024-01-1%' AND listing_id > 0"
    )
    batch_df.write.parquet(str(tmp_path / "batch" / "calendar_updates.parquet"))
    files_before = set(tmp_path.rglob("*"))
    queries.fact_upsert(spark, str(tmp_path / "batch"), str(tmp_path / "fact"))
    key_count = batch_df.select("listing_id", "date").distinct().count()
    assert count_parquet_rows(set(tmp_path.rglob("*")) - files_before) == key_count > 0


def test_compaction_rewrites_only_changed_partitions_and_is_retryable(cleaner, fact):
    partitions_before = set(fact.table.live_folders())
    fact.merge(cleaner.raw["calendar_updates"].where("date LIKE '2024-01-%'"))
    expected = fact.read().toArrow()
    with patch.object(fact.changes, "compact", side_effect=OSError), pytest.raises(
        OSError
    ):
        fact.compact()
    assert_same_rows(fact.read(), expected)
    fact.compact()
    assert fact.changes.read().isEmpty()
    assert_same_rows(fact.read(), expected)
    rewritten_partitions = set(fact.table.live_folders()) - partitions_before
    assert [Path(partition.path).name for partition in rewritten_partitions] == [
        "month_id=202401"
    ]


def test_warehouse_refresh_commits_all_tables_atomically(
    spark, cleaner, awkward_dir, tmp_path
):
    updates = [cleaner.raw[name] for name in ("listing_updates", "calendar_updates")]
    warehouse = IncrementalWarehouse(spark, str(tmp_path))
    warehouse.start_from(cleaner.raw)
    warehouse.refresh(updates[0].limit(0), updates[1].where(OUT_OF_ORDER_FILTERS[0]))
    row_counts = collect_sorted_tuples(count_table_rows(warehouse.tables()))
    original_touch = Location.touch

    def fail_on_tables_commit(marker: Location) -> None:
        if "/tables/" in marker.path:
            raise OSError
        original_touch(marker)

    with patch.object(Location, "touch", fail_on_tables_commit), pytest.raises(OSError):
        warehouse.refresh(*updates)
    assert collect_sorted_tuples(count_table_rows(warehouse.tables())) == row_counts

    warehouse.refresh(*updates)
    warehouse.compact()
    tables = warehouse.tables()
    files_before = set(tmp_path.rglob("*"))
    expected_listings = run_reference_sql("warehouse_incremental_refresh", awkward_dir)
    assert_same_rows(describe_listings(tables), expected_listings)
    expected_fact = run_reference_sql("fact_upsert", awkward_dir).drop("update_id")
    assert_same_rows(tables[FACT_AVAILABILITY], expected_fact)
    date_ids_df = tables[FACT_AVAILABILITY].select("date_id").dropna().distinct()
    assert collect_sorted_tuples(tables[DIM_DATE], "date_id") == collect_sorted_tuples(
        date_ids_df
    )
    warehouse.refresh(*updates)
    assert set(tmp_path.rglob("*")) == files_before


def test_merge_can_be_retried_after_failed_commit(cleaner, fact, awkward_dir):
    with patch.object(Location, "touch", side_effect=OSError), pytest.raises(OSError):
        fact.merge(cleaner.raw["calendar_updates"])
    assert_same_rows(
        fact.read().drop("update_id"),
        run_reference_sql("build_fact_availability", awkward_dir),
    )
    fact.merge(cleaner.raw["calendar_updates"])
    assert_same_rows(fact.read(), run_reference_sql("fact_upsert", awkward_dir))


def test_partition_files_hold_sorted_listing_id_ranges(at_scale, fact):
    max_file_count = 0
    for partition in fact.table.live_folders():
        id_columns = [
            pq.read_table(file)["listing_id"]
            for file in Path(partition.path).glob("*.parquet")
        ]
        ids_per_file = [ids.fill_null(-99).to_pylist() for ids in id_columns]
        ids_per_file.sort(key=lambda ids: (ids[0], ids[-1]))
        listing_ids = [listing_id for ids in ids_per_file for listing_id in ids]
        assert listing_ids == sorted(listing_ids)
        max_file_count = max(max_file_count, len(id_columns))
    assert max_file_count > 1


def test_listing_merge_handles_overlapping_batches(
    spark, cleaner, awkward_dir, tmp_path
):
    store = ListingStore(spark, str(tmp_path))
    store.start_from(cleaner.raw["listings"])
    for batch_filter in OUT_OF_ORDER_FILTERS:
        store.merge(cleaner.raw["listing_updates"].where(batch_filter))
    expected = run_reference_sql("listing_upsert", awkward_dir)
    assert_same_rows(store.changes(), expected)
    assert_same_rows(store.read(), expected.drop_columns(["update_id", "change_type"]))


@pytest.mark.parametrize(
    "name",
    [
        "fact_partitioned_write",
        "listing_upsert",
        "dim_location_append",
        "listing_history",
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, name):
    job = getattr(queries, name)
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), run_reference_sql(name, awkward_dir)
    )
