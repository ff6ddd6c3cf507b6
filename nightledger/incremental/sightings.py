"""Helpers to validate, deduplicate and apply updates, and to filter out stale ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.parsing import valid_date
from nightledger.operators.lookup import lookup, apply_bloom_filter
from nightledger.operators.ranking import latest_per_key
from nightledger.runtime import stage, union_all
from nightledger.schemas import CALENDAR_COLUMNS, LISTING_COLUMNS, UPDATE_ORDER_COLUMNS

NIGHT_KEY = ["listing_id", "date"]


def has_valid_night_key() -> Column:
    """Check that a calendar update has the listing id and valid date required to apply it."""
    return F.col("listing_id").isNotNull() & valid_date("date").isNotNull()


def get_latest_calendar_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid calendar update for each listing and date.

    Only one date format is valid, so the raw date string is safe to use as a key.
    """
    valid = updates.where(has_valid_night_key()).select(
        *CALENDAR_COLUMNS, *UPDATE_ORDER_COLUMNS
    )
    return latest_per_key(valid, NIGHT_KEY, UPDATE_ORDER_COLUMNS)


def apply_raw_updates(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply all updates to the raw tables and materialize the updated tables for a build."""
    records = union_all([raw["listings"], raw["listing_updates"]])
    listings = latest_per_key(records, ["id"], UPDATE_ORDER_COLUMNS).select(
        *LISTING_COLUMNS
    )
    updated = stage(
        get_latest_calendar_updates(raw["calendar_updates"]).select(*CALENDAR_COLUMNS)
    )
    unchanged = lookup(
        raw["calendar"], updated.select(*NIGHT_KEY), NIGHT_KEY, "left_anti", sized=True
    )
    calendar = unchanged.unionByName(updated)
    return {
        "listings": stage(listings),
        "calendar": stage(calendar),
        "reviews": raw["reviews"],
    }


def mark_as_original(df: DataFrame) -> DataFrame:
    """Set the update ordering columns to null so that the rows rank as older than any update."""
    return df.withColumns(dict.fromkeys(UPDATE_ORDER_COLUMNS, F.lit(None)))


def filter_newer_than_stored(
    latest: DataFrame, stored: DataFrame, key: list[str]
) -> DataFrame:
    """Materialize the rows of ``latest`` that are newer than every stored update for their key."""
    update_order = F.struct(*UPDATE_ORDER_COLUMNS)
    stored_updates = apply_bloom_filter(
        stored.where(F.col("update_id").isNotNull()), latest, key
    )
    last_applied = stored_updates.groupBy(*key).agg(
        F.max(update_order).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (update_order > F.col("applied"))
    return stage(latest.join(last_applied, key, "left").where(is_newer).drop("applied"))


def get_new_invalid_updates(updates: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return deduplicated calendar updates that have an invalid key and aren't yet quarantined."""
    invalid = updates.where(~has_valid_night_key()).dropDuplicates(["update_id"])
    return stage(invalid.join(quarantined, "update_id", "left_anti"))
