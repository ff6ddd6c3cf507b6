"""Small market datasets for tests. All names, prices and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import AREA_GROUP, INPUT_TABLES, MARKET_TABLES, NEIGHBOURHOOD

Rows = Sequence[Mapping]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DATE": pa.date32(),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<STRUCT<attribute: STRING, value: STRING>>": pa.list_(
        pa.struct({"attribute": pa.string(), "value": pa.string()})
    ),
}


def to_arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in INPUT_TABLES[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def to_dataframe(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in INPUT_TABLES[name].items()
    )
    return spark.createDataFrame(to_arrow_table(name, rows), schema_ddl)


def write_market(output_dir: Path, **tables: Rows) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        # Skip statistics: Parquet min/max exclude NaN, so DuckDB would assume there are no NaNs.
        table = to_arrow_table(name, tables.get(name, []))
        pq.write_table(table, output_dir / f"{name}.parquet", write_statistics=False)
    return str(output_dir)


def rows_to_dicts(columns: Iterable[str], *rows: Sequence) -> list[dict]:
    return [dict(zip(columns, row, strict=True)) for row in rows]


def to_csv_text(columns: Iterable[str], rows: Rows, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, list(columns), extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def build_example_market() -> dict[str, Rows]:
    """Build a market of four listings and six nights, small enough to verify results by hand."""
    return {
        "listings": rows_to_dicts(
            ("id", "name", "room_type", "price", "bathrooms", "review_scores_rating"),
            (1, "Loft", "Entire home/apt", "$1,200.00", 1, 90),
            (2, None, "Private room", "$80.00", 2, None),
            (3, "Bunk", None, None, None, 60),
            (4, "Attic", "Private room", "$50.00", 2, 100),
        ),
        "calendar": rows_to_dicts(
            MARKET_TABLES["calendar"],
            (1, "2016-12-31", "t", "$1,000.00"),
            (1, "2017-01-01", "f", None),
            (2, "2016-12-31", "f", None),
            (2, "2017-01-01", "t", "$100.00"),
            (3, "2016-12-31", None, None),
            (3, "2017-01-01", "t", "abc"),
        ),
        "reviews": rows_to_dicts(
            MARKET_TABLES["reviews"],
            (1, 10, "2015-05-01"),
            (1, 11, "2015-07-09"),
            (2, 12, "junk"),
            (99, 13, "2015-01-01"),
        ),
    }


_EDGE_CASE_PRICES = [
    None,
    "",
    "$",
    "ask",
    "1e3",
    "٣",
    "\t5",
    "5\n",
    "$0.00",
    "-$20.00",
    "+.5",
    "7.",
    " $85 ",
]
_EDGE_CASE_PRICES += [
    "$99.995",
    "-0.005",
    "1,1,00.5",
    "$9,999,999,999.99",
    "$9,999,999,999.995",
]
_EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-04",
    "2024-01-4 ",
    "2024-01-04\n",
    "0000-01-01",
]
_EDGE_CASE_DATES += ["2024-01-04T00", "1969-12-31", "1970-01-01", "2020-02-29"]
_EDGE_CASE_FLAGS = [None, "", "T", " t", "no"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "All",
    "Unknown",
    " padded ",
    'a "b", c\\',
    "two\r\nlines",
    "é",
    "é",
]
_EDGE_CASE_TEXTS += ["🏠" * 100, "～", "x" * 300]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -0.0, 999.994, 999.995, 1.005]
_EDGE_CASE_COORDINATES = [
    (None, None),
    (math.nan, 3.0),
    (4711.0, 8.0),
    (47110.0, 8.0),
    (90.0, 10.0),
]
_EDGE_CASE_COORDINATES += [
    (90.0, -70.0),
    (0.0, 180.0),
    (0.0003, -179.9998),
    (-5e-7, -15e-7),
    (10.0, 20.0),
]

SKEWED_LISTING_ID = 7


def build_edge_case_market(seed: int = 3) -> dict[str, Rows]:
    """Build a market with edge-case values and skew: one (listing, date) key is 1/3 of the calendar."""
    rng = random.Random(seed)
    ids = [-5, 0, 2**62, *range(1, 58)]

    def maybe_replace(value, edge_cases: Sequence, probability: float = 0.15):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def random_price() -> str | None:
        return maybe_replace(
            f"${rng.randrange(2000, 150_000) / 100:,.2f}", _EDGE_CASE_PRICES, 0.3
        )

    def random_date(span_days: int = 160) -> str | None:
        return maybe_replace(
            str(date(2023, 11, 20) + timedelta(rng.randrange(span_days))),
            _EDGE_CASE_DATES,
            0.05,
        )

    def make_listing(listing_id: int | None) -> dict:
        coordinates = (10 + rng.random() / 150, 20 + rng.random() / 150)
        return {
            "id": listing_id,
            "name": maybe_replace(f"Home {listing_id}", _EDGE_CASE_TEXTS, 0.5),
            "host_id": maybe_replace(rng.randrange(8), [None]),
            "host_name": maybe_replace("Host", _EDGE_CASE_TEXTS),
            "property_type": maybe_replace(
                rng.choice(["Flat", "Hut"]), _EDGE_CASE_TEXTS
            ),
            "room_type": maybe_replace(rng.choice(["Whole", "Room"]), _EDGE_CASE_TEXTS),
            "accommodates": maybe_replace(
                rng.randrange(1, 4), [None, 32767, 32768, -1]
            ),
            "bathrooms": maybe_replace(rng.randrange(6) / 2, _EDGE_CASE_NUMBERS),
            "bedrooms": maybe_replace(rng.randrange(6) / 2, _EDGE_CASE_NUMBERS),
            "beds": maybe_replace(rng.randrange(6) / 2, _EDGE_CASE_NUMBERS),
            "bed_type": maybe_replace("Bed", _EDGE_CASE_TEXTS),
            "price": random_price(),
            "minimum_nights": maybe_replace(2, [None, 2**31 - 1]),
            "maximum_nights": maybe_replace(30, [None]),
            "number_of_reviews": maybe_replace(rng.randrange(5), [None, -3]),
            "review_scores_rating": maybe_replace(
                rng.randrange(20, 101), [None, math.nan]
            ),
            "reviews_per_month": maybe_replace(0.25, _EDGE_CASE_NUMBERS),
            NEIGHBOURHOOD: maybe_replace(
                rng.choice(["Quay", "Hill", "Mill"]), _EDGE_CASE_TEXTS
            ),
            AREA_GROUP: maybe_replace(rng.choice(["North", "South"]), _EDGE_CASE_TEXTS),
            **{
                n: maybe_replace("0071", _EDGE_CASE_TEXTS, 0.05)
                for n in ("city", "state", "zipcode", "country")
            },
            **dict(
                zip(
                    ("latitude", "longitude"),
                    maybe_replace(coordinates, _EDGE_CASE_COORDINATES, 0.4),
                )
            ),
        }

    def make_calendar_row(span_days: int = 160) -> dict:
        known_id = maybe_replace(rng.choice(ids[:-4]), [SKEWED_LISTING_ID], 0.3)
        return {
            "listing_id": maybe_replace(known_id, [None, 999], 0.05),
            "date": random_date(span_days),
            "available": maybe_replace(rng.choice("tf"), _EDGE_CASE_FLAGS),
            "price": random_price(),
        }

    def make_review() -> dict:
        return {**make_calendar_row(), "id": maybe_replace(rng.randrange(150), [None])}

    def make_updates(records: Rows) -> list[dict]:
        updates = []
        for update_id, record in zip(rng.sample(range(10**6), len(records)), records):
            scraped_at = datetime(2023, 11, 1) + timedelta(hours=19 * rng.randrange(40))
            delay = timedelta(
                hours=rng.choice([0, 72, 300]), microseconds=rng.randrange(2)
            )
            metadata = {
                "update_id": update_id,
                "scraped_at": scraped_at,
                "received_at": scraped_at + delay,
            }
            updates += [{**record, **metadata}] * rng.choice([1, 1, 1, 3])
        return rng.sample(updates, len(updates))

    def make_raw_file(file_id: int, kind: str, rows: Rows) -> dict:
        table_columns = MARKET_TABLES[kind]
        columns = rng.sample(
            [*table_columns, "extra"], len(table_columns) + file_id % 2
        )
        dialect = {
            "lineterminator": rng.choice(["\n", "\r\n", "\n\n"]),
            "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        }
        content = (
            rng.choice(["", "\ufeff"]) + to_csv_text(columns, rows, **dialect) + "1,2"
        )
        return {
            "file_id": file_id,
            "file_path": f"{file_id}.csv",
            "kind": kind,
            "content": content,
        }

    hot_key_row = {
        "listing_id": SKEWED_LISTING_ID,
        "date": "2023-11-22",
        "available": "f",
        "price": None,
    }
    row_factories = {
        "listings": lambda: make_listing(rng.choice([None, *ids])),
        "calendar": make_calendar_row,
        "reviews": make_review,
    }
    updated_ids = [SKEWED_LISTING_ID, 1, 2, 900, 901]
    files = [
        make_raw_file(3 * n + offset, kind, [make_row() for _ in range(40 * n)])
        for n in range(4)
        for offset, (kind, make_row) in enumerate(row_factories.items())
    ]
    files += rows_to_dicts(
        INPUT_TABLES["raw_files"],
        (90, "empty.csv", "listings", ""),
        (91, "header.csv", "calendar", "listing_id,date\r\n"),
        (92, "other.csv", "hosts", "a,b\n1\n"),
    )
    return {
        "listings": [make_listing(listing_id) for listing_id in ids],
        "calendar": [make_calendar_row() for _ in range(3000)] + [hot_key_row] * 1500,
        "reviews": [make_review() for _ in range(300)],
        "calendar_updates": make_updates(
            [make_calendar_row(rng.choice([3, 200])) for _ in range(600)]
        ),
        "listing_updates": make_updates(
            [make_listing(rng.choice(updated_ids)) for _ in range(60)]
        ),
        "raw_files": files,
        "slicer_selections": rows_to_dicts(
            INPUT_TABLES["slicer_selections"],
            (1, None, None, None),
            (2, [], [], []),
            (3, ["January", "January", None], None, None),
            (4, ["march"], ["Whole"], None),
            (5, None, ["Unknown", "", "Room"], ["North", "All"]),
            (6, None, None, [None]),
            (7, ["February", "December"], ["Whole", "Igloo"], ["South", "South"]),
        ),
    }
