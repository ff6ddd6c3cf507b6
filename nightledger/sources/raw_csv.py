"""Read raw CSV data, mapping columns by header name and casting them to the declared schema.

Large exports are read by path with Spark's CSV source. Deliveries of many small files, each with
its own header, arrive as a table with one file per row. Spark's CSV source would apply the first
header it sees to all of them, so they are parsed with built-in string functions instead.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.parsing import parse_csv_field
from nightledger.schemas import MARKET_TABLES, to_ddl
from nightledger.sources.files import Location

# Tokens treated as null when they match an entire field, quoted or not.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Quotes are escaped by doubling. Without the second option, Spark also treats NUL as an escape.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long inputs.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?+(.*+)'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
_SENTINEL_DELIMITER = "\ufdd0"
_RECORDS_PER_CHUNK = 2000
_BYTE_ORDER_MARK = "\ufeff"


def read_raw_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a CSV file, or a folder of CSV files that share a header, into a typed DataFrame.

    ``kind`` is listings, calendar or reviews. Calendar files contain no free text, so they can be
    split across tasks at any line; a line with an unclosed quote fails the job. Mismatched headers
    across files also fail the job.
    """
    column_types = MARKET_TABLES[kind]
    raw_df, fields = (_read_lines if kind == "calendar" else _read_multiline_records)(
        spark, path
    )
    null_string = F.lit(None).cast("string")
    text_df = raw_df.select(
        *(fields.get(name, null_string).alias(name) for name in column_types)
    )
    cleaned_df = text_df.select(
        *(_nullify_missing(text_df[name]).alias(name) for name in column_types)
    )
    return cleaned_df.select(*_cast_columns(column_types))


def read_raw_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read ``listings.csv``, ``calendar.csv`` and ``reviews.csv`` from one folder."""
    files = {kind: Location(spark, folder) / f"{kind}.csv" for kind in MARKET_TABLES}
    missing_paths = [file.path for file in files.values() if not file.exists()]
    if missing_paths:
        raise FileNotFoundError(f"missing raw files: {', '.join(missing_paths)}")
    return {kind: read_raw_csv(spark, file.path, kind) for kind, file in files.items()}


def split_records(files_df: DataFrame, column_names: Column) -> DataFrame:
    """Explode each file's ``content`` into one row per CSV record.

    A file with no records yields one row with a null ``position``. Other input columns are passed
    through. For each name in the ``column_names`` array, ``places`` holds its zero-based header
    index (-1 if absent) and ``cells`` holds the field value (null if missing). ``ragged`` flags
    records whose field count differs from the header's.

    The task that reads a file only finds the record boundaries. Records are then repartitioned in
    chunks, so a very large file is parsed by many tasks in parallel.
    """
    passthrough_columns = [column for column in files_df.columns if column != "content"]
    content = F.regexp_replace("content", f"^{_BYTE_ORDER_MARK}", "")
    header = F.transform(split_fields(F.get("lines", 0)), _unquote_field)
    header_indices = F.transform(
        column_names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("lines") - 2, F.lit(0)), F.lit(_RECORDS_PER_CHUNK)
    )
    chunks_df = (
        files_df.select(
            *passthrough_columns,
            F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0).alias("lines"),
        )
        .withColumn("header", F.coalesce(header, F.array()))
        .withColumns({"places": header_indices, "width": F.size("header")})
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("chunk", F.slice("lines", F.col("start") + 2, _RECORDS_PER_CHUNK))
        .repartition("file_id", "start")
    )

    records_df = chunks_df.select(
        "*", F.posexplode_outer("chunk").alias("offset", "record")
    )
    field_values = F.transform(
        "places", lambda index: _unquote_field(F.get("fields", index))
    )
    return records_df.withColumn("fields", split_fields(F.col("record"))).select(
        *passthrough_columns,
        (F.col("start") + F.col("offset")).alias("position"),
        "places",
        F.transform(field_values, _nullify_missing).alias("cells"),
        (F.array_size("fields") != F.col("width")).alias("ragged"),
    )


def parse_delivered_files(files_df: DataFrame, kind: str) -> DataFrame:
    """Parse all files of one ``kind`` into typed records with ``file_id`` and ``position``."""
    column_types = MARKET_TABLES[kind]
    lineage_columns = ("file_id", "position")
    files_df = files_df.where(F.col("kind") == kind).select("file_id", "content")
    return (
        split_records(files_df, F.lit(list(column_types)))
        .where("position IS NOT NULL")
        .selectExpr(
            *lineage_columns,
            *(f"cells[{index}] AS {name}" for index, name in enumerate(column_types)),
        )
        .select(*lineage_columns, *_cast_columns(column_types))
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of raw fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def _create_csv_reader(spark: SparkSession, **options: object) -> DataFrameReader:
    """Create an LF-delimited CSV reader, as auto-detection would rewrite CRLF in quoted text."""
    return spark.read.options(header=True, enforceSchema=False, lineSep="\n").options(
        **options
    )


def _read_lines(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, Column]]:
    """Read one row per line; return the DataFrame and its field expressions by header name."""
    lines_df = _create_csv_reader(spark, sep=_SENTINEL_DELIMITER, quote="").csv(path)
    if not lines_df.columns:
        return lines_df, {}
    header = next(csv.reader(lines_df.columns))
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    quote_error = F.raise_error(F.concat(F.lit("a line ends inside quotes: "), line))
    has_unclosed_quote = line.contains('"') & ~line.rlike(_CLOSED_RECORD_PATTERN)
    fields = F.when(has_unclosed_quote, quote_error).otherwise(split_fields(record))
    fields_df = lines_df.toDF("line").select(fields.alias("fields"))
    return fields_df, {
        name: _unquote_field(F.get("fields", header.index(name))) for name in header
    }


def _read_multiline_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Read multiline records; return the DataFrame and its field expressions by header name."""
    header_df = _create_csv_reader(spark, multiLine=True, **QUOTE_OPTIONS).csv(path)
    if len(header_df.inputFiles()) > 1:
        header_df.write.format("noop").mode("append").save()
    header = [name.removesuffix("\r") for name in header_df.columns]

    # Only the raw record distinguishes a quoted CR from a CRLF line ending. Spark exposes it for
    # corrupt records, so the schema deliberately has one extra field. This rules out header
    # validation, which is why the noop write above scans multi-file inputs first.
    schema = to_ddl(
        dict.fromkeys([*map(str, range(len(header) + 1)), "record"], "STRING")
    )
    options = {
        "multiLine": True,
        "enforceSchema": True,
        "columnNameOfCorruptRecord": "record",
    }
    df = _create_csv_reader(spark, **options, **QUOTE_OPTIONS).schema(schema).csv(path)

    def get_field(index: int) -> Column:
        has_ambiguous_cr = df[index].endswith("\r") & df.record.isNotNull()
        reparsed_value = _unquote_field(F.get(split_fields(df.record), index))
        return F.when(has_ambiguous_cr, reparsed_value).otherwise(df[index])

    is_blank_line = df[0].eqNullSafe("\r") & df.record.eqNullSafe("")
    return df.where(~is_blank_line), {
        name: get_field(header.index(name)) for name in header
    }


def _unquote_field(field: Column) -> Column:
    quoted_text, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unescaped = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _nullify_missing(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)


def _cast_columns(column_types: Mapping[str, str]) -> list[Column]:
    return [
        parse_csv_field(name, sql_type).alias(name)
        for name, sql_type in column_types.items()
    ]
