"""Tests for the export, load and dashboard refresh jobs: injected faults, interruptions and reruns."""

import json

import pyarrow.compute as pc
import pytest

from nightledger.jobs import queries
from nightledger.plans.star import build_tables
from nightledger.schemas import (
    WAREHOUSE_TABLES,
)
from tests.markets import build_example_market, write_market

EXPECTED_ROW_COUNTS = dict(
    zip((table.name for table in WAREHOUSE_TABLES), (2, 3, 1, 4, 6))
)


def test_export_fails_on_duplicate_listing_id(spark, tmp_path):
    market = build_example_market()
    input_dir = write_market(
        tmp_path, **{**market, "listings": [*market["listings"], {"id": 2}]}
    )
    with pytest.raises(ValueError, match="such as 2"):
        queries.etl_full_rebuild(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
