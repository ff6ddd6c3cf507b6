"""Shared base for checkpointed streams that write one table version per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from nightledger.operators.lookup import apply_bloom_filter


class TableStream(ABC):
    """A stream whose checkpoint and tables are stored under one folder.

    Each micro-batch is written with its batch ID as the table version. On restart, Spark replays
    the last batch with the same ID and already committed versions are skipped, giving exactly-once
    semantics. No stream uses a watermark, so late rows are never dropped.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def start(self, source_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        return (
            self.prepare(source_df)
            .writeStream.foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(source_df, availableNow=True).awaitTermination()

    @abstractmethod
    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the stored tables."""


def filter_unseen_rows(df: DataFrame, seen_df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the distinct rows of ``df`` whose ``keys`` are not in ``seen_df``.

    Rows can be redelivered at any time, so keys never expire, and a table holds them more cheaply
    than a state store. A Bloom filter limits the shuffle of that table to roughly the batch's keys.
    """
    return df.distinct().join(
        apply_bloom_filter(seen_df.select(*keys), df, keys), keys, "left_anti"
    )
