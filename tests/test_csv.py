"""Tests for CSV parsing. All file contents, including malformed ones, are synthetic."""

import csv
import io
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from nightledger.jobs.etl import parse_delivered_tables
from nightledger.sources.raw_csv import (
    NULL_TOKENS,
    parse_delivered_files,
    read_raw_csv,
    read_raw_folder,
)
from tests.compare import collect_sorted_tuples
from tests.markets import to_dataframe, to_csv_text

CSV_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\\",
    " ",
    "a",
    "NA",
    "é",
    "🏠",
    "#",
    "\t",
    "\0",
]


def deliveries(spark, contents: list[str]):
    files = [
        {"file_id": n, "kind": "listings", "content": text}
        for n, text in enumerate(contents)
    ]
    return to_dataframe(spark, "raw_files", files)


def generate_random_texts(
    count: int, fragments: list[str], longest: int = 6
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(longest))) for _ in range(count)
    ]


def test_parsing_matches_python_csv_reader_on_malformed_files(spark):
    bodies = generate_random_texts(400, CSV_FRAGMENTS, longest=25)
    expected = []
    for file_id, body in enumerate(bodies):
        records = filter(None, csv.reader(io.StringIO(body, newline="")))
        for position, record in enumerate(records):
            fields = (
                None if text in NULL_TOKENS else text for text in [*record, ""][:2]
            )
            expected.append((file_id, position, *fields))
    files_df = deliveries(spark, [f"city,name\n{body}" for body in bodies])
    actual_df = parse_delivered_files(files_df, "listings")
    assert (
        collect_sorted_tuples(actual_df, "file_id", "position", "city", "name")
        == expected
    )


def test_parses_long_field_with_escaped_quotes(spark):
    name = 'say "hi",\n' * 100_000
    files_df = deliveries(
        spark, [to_csv_text(["name", "id"], [{"name": name, "id": 1}])]
    )
    assert collect_sorted_tuples(
        parse_delivered_files(files_df, "listings"), "id", "name"
    ) == [(1, name)]


@pytest.mark.parametrize("records", [0, 1, 2000, 2001, 9000])
def test_large_file_is_parsed_across_multiple_partitions(spark, at_scale, records):
    files_df = deliveries(spark, ["id\n" + "".join(f"{n}\n" for n in range(records))])
    rows = (
        parse_delivered_files(files_df, "listings")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.position, row.id) for row in rows) == [
        (n, n) for n in range(records)
    ]
    assert records < 9000 or len({row.task for row in rows}) > 1


def test_keeps_latest_record_per_listing(spark):
    files_df = deliveries(
        spark, ["id,name\n1,old\n2,kept\n,nameless", "name,id\nnewer,1\nnewest,1\n"]
    )
    listings_df = parse_delivered_tables(files_df)["listings"]
    assert collect_sorted_tuples(listings_df, "id", "name") == [
        (1, "newest"),
        (2, "kept"),
    ]


def test_reading_from_path_matches_parsing_delivered_content(spark, tmp_path):
    names = generate_random_texts(200, CSV_FRAGMENTS)
    rows = [
        {"zipcode": "07", "name": name, "id": n, "beds": "two"}
        for n, name in enumerate(names)
    ]
    content = (
        "\ufeff"
        + to_csv_text(["zipcode", "extra", "name", "id", "beds"], rows)
        + "\r\n007\r\n"
    )
    (tmp_path / "listings.csv").write_bytes(content.encode())
    path_df = read_raw_csv(spark, str(tmp_path / "listings.csv"), "listings")
    delivered_df = parse_delivered_files(deliveries(spark, [content]), "listings")
    assert path_df.dtypes == delivered_df.drop("file_id", "position").dtypes
    assert collect_sorted_tuples(path_df) == collect_sorted_tuples(
        delivered_df, *path_df.columns
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_calendar_with_crlf_and_blank_lines(spark, tmp_path, quoting):
    nights = [{"listing_id": 1, "price": "$1,000"}, {"listing_id": 2, "price": "NA"}]
    content = (
        "\ufeff"
        + to_csv_text(["listing_id", "price"], nights, quoting=quoting)
        + "\r\n3\r\n"
    )
    (tmp_path / "calendar.csv").write_bytes(content.encode())
    actual_df = read_raw_csv(spark, str(tmp_path / "calendar.csv"), "calendar")
    assert collect_sorted_tuples(actual_df, "listing_id", "price") == [
        (1, "$1,000"),
        (2, None),
        (3, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_quoted_carriage_returns_in_any_column(spark, tmp_path, line_end):
    def quote_field(text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    texts = ["\r", "a\r", "\ra", "a\r\n", "plain ", 'say "a"\r', "long\r" * 3000]
    records = list(itertools.product(texts, repeat=3))
    lines = [",".join(map(quote_field, record)) for record in records]
    content = line_end.join(["name,city,state", *lines, "", '"\r"', 'a,b,"last\r"'])
    (tmp_path / "listings.csv").write_bytes(content.encode())
    actual_df = read_raw_csv(spark, str(tmp_path / "listings.csv"), "listings")
    expected = [*records, ("\r", None, None), ("a", "b", "last\r")]
    assert Counter(
        collect_sorted_tuples(actual_df, "name", "city", "state")
    ) == Counter(expected)


def test_calendar_preserves_quoted_carriage_returns_and_rejects_multiline_fields(
    spark, tmp_path
):
    csv_path = tmp_path / "calendar.csv"
    csv_path.write_bytes(b'date,price\r\n"\r","5\r"\r\n\r\nsix"inch,"""7"""\r\n')
    actual_df = read_raw_csv(spark, str(csv_path), "calendar")
    assert collect_sorted_tuples(actual_df, "date", "price") == [
        ("\r", "5\r"),
        ('six"inch', '"7"'),
    ]
    csv_path.write_bytes(b'listing_id,price,available\n1,"$5\n2,3",t\n')
    with pytest.raises(Exception, match="ends inside quotes"):
        read_raw_csv(spark, str(csv_path), "calendar").collect()


@pytest.mark.parametrize("kind", ["reviews", "calendar"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, kind):
    (tmp_path / "a.csv").write_text("listing_id,id,date\n1,2,2024-01-01\n")
    (tmp_path / "b.csv").write_text("id,listing_id,date\n1,2,2024-01-01\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_raw_csv(spark, str(tmp_path), kind).collect()


def test_error_lists_all_missing_raw_files(spark, tmp_path):
    (tmp_path / "calendar.csv").touch()
    with pytest.raises(FileNotFoundError, match=r"listings\.csv, \S+reviews\.csv$"):
        read_raw_folder(spark, str(tmp_path))
