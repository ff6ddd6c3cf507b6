"""Versioned Parquet storage with atomic commits.

A job writes to a new folder ``v=<version>-<attempt>``, then commits it by creating an empty marker
file of the same name with a ``.done`` suffix. Readers only see committed versions, so partial
writes are invisible, several tables can be updated atomically, and no file is ever deleted or
overwritten. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.schemas import to_ddl
from nightledger.sources.files import Location

_COMMIT_MARKER_PATTERN = re.compile(r"(v=(\d+)-[0-9a-f]+)\.done")


class VersionStore:
    """Tracks and commits the versions stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.root = Location(spark, folder)

    def finished(self) -> dict[int, Location]:
        """Return each committed version's folder, keyed by version number, oldest first."""
        markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, self.root.names()))
        return {int(marker[2]): self.root / marker[1] for marker in markers}

    def current(self) -> Location | None:
        committed = self.finished()
        return committed[max(committed)] if committed else None

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[Location]:
        """Yield a new folder and commit it on success as ``version`` (default: the next one)."""
        if version is None:
            version = max(self.finished(), default=-1) + 1
        folder_name = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
        yield self.root / folder_name
        (self.root / f"{folder_name}.done").touch()


class SnapshotTable:
    """A Parquet table in which each version is a full snapshot replacing the previous one.

    If ``by`` is set, the data is partitioned by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        by: str | None = None,
    ):
        self.spark = spark
        self.columns = dict(columns)
        self.by = by
        self.versions = VersionStore(spark, folder)

    def has_version(self, version: int) -> bool:
        return version in self.versions.finished()

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes don't affect the returned DataFrame."""
        return self._scan(self.live_folders())

    def read_touched_by(self, changes_df: DataFrame) -> DataFrame:
        """Read only the partitions that appear in ``changes_df``, pruning the rest."""
        partition_values = [
            row[self.by] for row in changes_df.select(self.by).distinct().collect()
        ]
        return self.read().where(F.col(self.by).isin(partition_values))

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written by the given version."""
        return self.read_versions([version])

    def read_versions(self, versions: Iterable[int]) -> DataFrame:
        committed = self.versions.finished()
        return self._scan([committed[version] for version in versions])

    def live_folders(self) -> list[Location]:
        """Return the folders that ``read`` scans; the others only hold historical data."""
        return list(self.versions.finished().values())[-1:]

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write ``rows`` as ``version`` (default: the next one); no-op if already committed."""
        if version is not None and self.has_version(version):
            return
        typed_df = rows.selectExpr(
            *(f"CAST(`{c}` AS {t}) AS `{c}`" for c, t in self.columns.items())
        )
        with self.versions.writing(version) as folder:
            typed_df.write.parquet(folder.path, partitionBy=self.by)

    def _scan(self, folders: Collection[Location]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.columns))
        if folders:
            reader = reader.option("basePath", self.versions.root.path)
        return reader.parquet(*(folder.path for folder in folders)).drop("v")


class AppendOnlyTable(SnapshotTable):
    """A table in which each version appends rows."""

    def live_folders(self) -> list[Location]:
        return list(self.versions.finished().values())


class ChangeLog(AppendOnlyTable):
    """An append-only table whose versions can be compacted into fewer rows and files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        by: str | None = None,
    ):
        super().__init__(spark, folder, columns, by)
        # Compacted version n supersedes all log versions below n.
        self._compacted = SnapshotTable(spark, f"{folder}/compacted", columns, by)

    def pending(self) -> list[int]:
        """Return the version numbers appended since the last compaction."""
        return self._live_versions()[1]

    def read(self) -> DataFrame:
        compacted, pending = self._live_versions()
        return self._compacted.read_versions(compacted).unionByName(
            self.read_versions(pending)
        )

    def live_folders(self) -> list[Location]:
        committed = self.versions.finished()
        return [
            *self._compacted.live_folders(),
            *(committed[version] for version in self.pending()),
        ]

    def compact(self, compact_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows with the output of ``compact_fn``; no-op if no versions are pending."""
        if pending := self.pending():
            self._compacted.write(compact_fn(self.read()), max(pending) + 1)

    def _live_versions(self) -> tuple[list[int], list[int]]:
        compacted = list(self._compacted.versions.finished())[-1:]
        return compacted, [
            n for n in self.versions.finished() if n >= max(compacted, default=0)
        ]


class PartitionedTable(SnapshotTable):
    """A table partitioned by the ``by`` column, with dynamic partition overwrite semantics.

    Each version replaces only the partitions it has rows for and leaves the others unchanged.
    """

    def live_folders(self) -> list[Location]:
        latest_partitions = {
            name: folder / name
            for folder in self.versions.finished().values()
            for name in folder.names()
            if name.startswith(f"{self.by}=")
        }
        return list(latest_partitions.values())
