"""Spark session configuration, checkpointing, staging tables and concurrent job submission."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from nightledger.sources.files import Location

K = TypeVar("K")
T = TypeVar("T")

Stage = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A task needs about 200 MB to sort or aggregate this many calendar rows.
ROWS_PER_TASK = 2**21

# Performance tuning only; results never depend on these settings.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the small side fits, to avoid sorting the calendar rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A calendar row takes about four bytes of Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # Reports share most of their generated code, but a single load exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for this library. On a cluster, let ``spark-submit`` set ``master``."""
    builder = SparkSession.builder.appName("nightledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="nightledger-", ignore_cleanup_errors=True
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a folder that lasts as long as the
    process.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def generate_run_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that is deleted when the application ends.

    Prefer this to ``materialize`` for large DataFrames or the small side of a join: it allows
    column pruning, and Catalyst uses the actual size instead of an estimate from the upstream plan.
    """
    spark = rows.sparkSession
    staging_dir = Location(spark, generate_run_path(spark, "staged"))
    staged_df = _write_and_reload(rows, staging_dir)
    staging_dir.remove_at_exit()
    return staged_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function that limits disk usage across the steps of a long job.

    Each step's shuffle files are deleted once its table is written, and the tables are deleted when
    the context exits. Write any results that are needed afterwards to another location first.
    """
    scratch_dir = Location(spark, generate_run_path(spark, "scratch"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda rows: _write_and_reload(rows, scratch_dir / uuid.uuid4().hex)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
        scratch_dir.remove_now()


def _write_and_reload(rows: DataFrame, output_dir: Location) -> DataFrame:
    rows.write.mode("errorifexists").parquet(output_dir.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir.path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count for shuffles that do not specify their own."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate partitions for narrow ``rows`` by row count, as file size is a poor predictor."""
    return math.ceil(rows.count() / ROWS_PER_TASK)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, so that small ones don't leave the cluster idle.

    Waits for all tasks to finish before returning or raising the first failure.
    """
    tasks = list(tasks)
    if len(tasks) <= 1:
        return [task() for task in tasks]
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [pool.submit(inherit_session(task)) for task in tasks]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[K], job: Callable[[K], T]
) -> dict[K, T]:
    """Apply ``job`` to all ``items`` concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, [partial(job, item) for item in items]))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
