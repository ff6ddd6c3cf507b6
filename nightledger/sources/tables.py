"""Read input tables stored at ``<folder>/<name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import INPUT_TABLES, to_ddl

BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; undeclared columns are never read."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{folder}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read an input table as a file stream, with about ``bytes_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    glob_pattern = f"{folder}/{{{name}}}.parquet"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(glob_pattern)


class InputTableCatalog(Mapping[str, DataFrame]):
    """Mapping of table names to a folder's input tables, loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self._spark, self._folder, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)
