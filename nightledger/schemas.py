"""Schema definitions for the raw input tables and the five warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

LISTING_COLUMNS = {
    "id": "BIGINT",
    "name": "STRING",
    "host_id": "BIGINT",
    "host_name": "STRING",
    "property_type": "STRING",
    "room_type": "STRING",
    "accommodates": "INT",
    "bathrooms": "DOUBLE",
    "bedrooms": "DOUBLE",
    "beds": "DOUBLE",
    "bed_type": "STRING",
    "price": "STRING",
    "minimum_nights": "INT",
    "maximum_nights": "INT",
    "number_of_reviews": "INT",
    "review_scores_rating": "DOUBLE",
    "reviews_per_month": "DOUBLE",
    "neighbourhood_cleansed": "STRING",
    "neighbourhood_group_cleansed": "STRING",
    "city": "STRING",
    "state": "STRING",
    "zipcode": "STRING",
    "country": "STRING",
    "latitude": "DOUBLE",
    "longitude": "DOUBLE",
}
CALENDAR_COLUMNS = {
    "listing_id": "BIGINT",
    "date": "STRING",
    "available": "STRING",
    "price": "STRING",
}
REVIEW_COLUMNS = {"listing_id": "BIGINT", "id": "BIGINT", "date": "STRING"}

# Updates to a record are ordered by these columns; the latest is the current version.
UPDATE_ORDER_COLUMNS = {"scraped_at": "TIMESTAMP_NTZ", "update_id": "BIGINT"}
_UPDATE_METADATA_COLUMNS = {**UPDATE_ORDER_COLUMNS, "received_at": "TIMESTAMP_NTZ"}

# The three source tables that make up one market snapshot.
MARKET_TABLES = {
    "listings": LISTING_COLUMNS,
    "calendar": CALENDAR_COLUMNS,
    "reviews": REVIEW_COLUMNS,
}
INPUT_TABLES = {
    **MARKET_TABLES,
    "calendar_updates": {**_UPDATE_METADATA_COLUMNS, **CALENDAR_COLUMNS},
    "listing_updates": {**_UPDATE_METADATA_COLUMNS, **LISTING_COLUMNS},
    "raw_files": {
        "file_id": "BIGINT",
        "file_path": "STRING",
        "kind": "STRING",
        "content": "STRING",
    },
    "slicer_selections": {
        "selection_id": "BIGINT",
        "month_names": "ARRAY<STRING>",
        "room_types": "ARRAY<STRING>",
        "area_groups": "ARRAY<STRING>",
    },
    "measure_questions": {
        "question_id": "BIGINT",
        "measures": "ARRAY<STRING>",
        "attributes": "ARRAY<STRING>",
        "slicers": "ARRAY<STRUCT<attribute: STRING, value: STRING>>",
    },
    "host_statements": {
        "statement_id": "BIGINT",
        "listing_id": "BIGINT",
        "first_date": "DATE",
        "last_date": "DATE",
        "reason": "STRING",
    },
}

AREA_GROUP = "neighbourhood_group_cleansed"
NEIGHBOURHOOD = "neighbourhood_cleansed"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Field:
    """A warehouse column. ``built_as`` is its wider type before it is downcast on load."""

    name: str
    sql_type: str
    comment: str
    required: bool = False
    built_as: str | None = None

    @property
    def max_length(self) -> int | None:
        varchar_match = re.fullmatch(r"VARCHAR\((\d+)\)", self.sql_type)
        return int(varchar_match[1]) if varchar_match else None

    @property
    def spark_type(self) -> str:
        return "STRING" if self.max_length else self.sql_type


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table with its constraints.

    ``parents`` maps a foreign key to the table whose primary key has the same name, and
    ``checks`` maps a constraint name to a condition in standard SQL.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    parents: Mapping[str, Table] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.fields if column.required]

    @property
    def spark_types(self) -> dict[str, str]:
        return {column.name: column.spark_type for column in self.fields}

    def as_built(self) -> Table:
        """Return a copy of this table with types wide enough to hold any pre-load value."""
        fields = (replace(f, sql_type=f.built_as or f.spark_type) for f in self.fields)
        return replace(self, fields=tuple(fields))


# Maps each warehouse table to its DataFrame, at any pipeline stage from build to storage.
Tables = Mapping[Table, DataFrame]

DIM_DATE = Table(
    "dim_date",
    "One row per date that occurs in the calendar.",
    (
        Field("date_id", "INT", "The date as the number yyyyMMdd.", required=True),
        Field("date", "DATE", "The day itself.", required=True),
        Field("year", "SMALLINT", "Calendar year.", required=True),
        Field("quarter", "SMALLINT", "Quarter, 1 to 4.", required=True),
        Field("month", "SMALLINT", "Month, 1 to 12.", required=True),
        Field("month_name", "VARCHAR(20)", "Full English month name.", required=True),
        Field("day", "SMALLINT", "Day of the month.", required=True),
        Field("day_of_week", "SMALLINT", "Monday is 1, Sunday 7.", required=True),
        Field("day_name", "VARCHAR(20)", "Full English weekday name.", required=True),
        Field("week_of_year", "SMALLINT", "ISO week number.", required=True),
        Field("is_weekend", "SMALLINT", "1 on Saturday and Sunday.", required=True),
    ),
    key=("date_id",),
)

DIM_ROOM_TYPE = Table(
    "dim_room_type",
    "One row per kind of room on offer.",
    (
        Field(
            "room_type_id",
            "INT",
            "Position of the room type in sort order.",
            required=True,
        ),
        Field(
            "room_type", "VARCHAR(100)", "The room type as advertised.", required=True
        ),
    ),
    key=("room_type_id",),
)

DIM_LOCATION = Table(
    "dim_location",
    "One row per distinct address and pair of coordinates.",
    (
        Field(
            "location_id",
            "INT",
            "Position of the location in sort order.",
            required=True,
        ),
        Field(NEIGHBOURHOOD, "VARCHAR(150)", "Neighbourhood."),
        Field(AREA_GROUP, "VARCHAR(150)", "Group of neighbourhoods."),
        Field("city", "VARCHAR(100)", "City."),
        Field("state", "VARCHAR(50)", "State."),
        Field("zipcode", "VARCHAR(30)", "Postal code, leading zeros kept."),
        Field("country", "VARCHAR(100)", "Country."),
        Field("latitude", "DECIMAL(10,6)", "Degrees north.", built_as="DOUBLE"),
        Field("longitude", "DECIMAL(10,6)", "Degrees east.", built_as="DOUBLE"),
    ),
    key=("location_id",),
)

DIM_LISTING = Table(
    "dim_listing",
    "One row per advertised home, with its host, size, price and reviews.",
    (
        Field(
            "listing_id",
            "BIGINT",
            "The id under which it is advertised.",
            required=True,
        ),
        Field("listing_name", "STRING", "Title."),
        Field("host_id", "BIGINT", "The host, 0 if unknown."),
        Field("host_name", "VARCHAR(255)", "Name of the host."),
        Field("property_type", "VARCHAR(100)", "Kind of building."),
        Field("room_type_id", "INT", "Key into dim_room_type.", required=True),
        Field("location_id", "INT", "Key into dim_location.", required=True),
        Field("accommodates", "SMALLINT", "Number of guests.", built_as="INT"),
        Field("bathrooms", "DECIMAL(5,2)", "Number of bathrooms.", built_as="DOUBLE"),
        Field("bedrooms", "DECIMAL(5,2)", "Number of bedrooms.", built_as="DOUBLE"),
        Field("beds", "DECIMAL(5,2)", "Number of beds.", built_as="DOUBLE"),
        Field("bed_type", "VARCHAR(100)", "Kind of bed."),
        Field("price", "DECIMAL(12,2)", "Advertised nightly price."),
        Field("minimum_nights", "INT", "Shortest stay allowed."),
        Field("maximum_nights", "INT", "Longest stay allowed."),
        Field("number_of_reviews", "INT", "Review count shown on the page."),
        Field("actual_review_count", "INT", "Reviews that were delivered."),
        Field("first_review_date", "DATE", "Day of the earliest review."),
        Field("last_review_date", "DATE", "Day of the latest review."),
        Field(
            "review_scores_rating",
            "DECIMAL(5,2)",
            "Score, 0 if none.",
            built_as="DOUBLE",
        ),
        Field("reviews_per_month", "DECIMAL(8,2)", "Review rate.", built_as="DOUBLE"),
    ),
    key=("listing_id",),
    parents={"room_type_id": DIM_ROOM_TYPE, "location_id": DIM_LOCATION},
)

FACT_AVAILABILITY = Table(
    "fact_availability",
    "One row per listing and night.",
    (
        Field("listing_id", "BIGINT", "Key into dim_listing.", required=True),
        Field("date_id", "INT", "Key into dim_date.", required=True),
        Field("available_flag", "SMALLINT", "1 if the night is open.", required=True),
        Field(
            "booked_flag",
            "SMALLINT",
            "1 if unavailable, taken as booked.",
            required=True,
        ),
        Field("price", "DECIMAL(12,2)", "Price of the night.", required=True),
        Field(
            "estimated_revenue",
            "DECIMAL(12,2)",
            "The price if booked, else 0.",
            required=True,
        ),
    ),
    key=("listing_id", "date_id"),
    parents={"listing_id": DIM_LISTING, "date_id": DIM_DATE},
    checks={
        "available_is_a_flag": "available_flag IN (0, 1)",
        "booked_is_a_flag": "booked_flag IN (0, 1)",
        "open_or_booked": "available_flag + booked_flag = 1",
    },
)

# Status of a successfully loaded record.
LOADED = "loaded"

# In load order: every table comes after the tables it references.
WAREHOUSE_TABLES = (
    DIM_DATE,
    DIM_ROOM_TYPE,
    DIM_LOCATION,
    DIM_LISTING,
    FACT_AVAILABILITY,
)
