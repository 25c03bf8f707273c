"""Shared logic for streaming jobs: query startup, checkpoint recovery and table locations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import suppress
from datetime import date, timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from snapmart.operators.keyed import latest_per_key, filter_by_keys
from snapmart.sources.inputs import stream_table
from snapmart.sources.tables import UpsertTable
from snapmart.sources.warehouse import DATE_COLUMN, Warehouse

# Column holding the ID of the micro-batch that ingested or wrote a row.
MICRO_BATCH = "micro_batch"


def expand_dates(dates: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return `dates` plus the given number of days before and after each one."""
    return {
        day + timedelta(offset)
        for day in dates
        for offset in range(-days_before, days_after + 1)
    }


class LiveTable(ABC):
    """Base class for a result table that is updated incrementally from one or more streams.

    Spark checkpoints the files in each micro-batch and replays an unfinished batch on restart.
    `apply` must therefore be idempotent: it may append to its own arrival log, where duplicates
    count only once, but must only overwrite or upsert results.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]

    def __init__(self, warehouse: Warehouse) -> None:
        self.store = Warehouse(warehouse.spark, warehouse.path(f"streams/{self.name}"))

    @abstractmethod
    def select(self, *streams: DataFrame) -> DataFrame:
        """Combine the streams, given in `inputs` order, into one with the columns `apply` needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def log_arrivals(
        self, batch_df: DataFrame, batch_id: int, reach: int = 0
    ) -> tuple[DataFrame, frozenset[date]]:
        """Append a batch to the arrival log and return its repos' logged rows and its dates.

        Only partitions within `reach` days of those dates are read, and the log is sorted by repo.
        """
        arrival_log = self.store.table("arrivals", DATE_COLUMN, "repo_id")
        batch_dates = arrival_log.append(
            batch_df.withColumn(MICRO_BATCH, lit(batch_id))
        ).partitions
        logged_df = arrival_log.read(expand_dates(batch_dates, reach, reach))
        return (
            filter_by_keys(logged_df, batch_df, "repo_id") if batch_id else logged_df
        ), batch_dates

    def results(self, name: str, *keys: str) -> UpsertTable:
        """Return an upsert table that keeps the row from the latest micro-batch for each key."""
        return self.store.upserted(
            name, lambda df: latest_per_key(df, keys, MICRO_BATCH)
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on the given streaming sources.

        The query stops once caught up, unless `every` sets a trigger interval such as "5 minutes".
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.select(*streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.store.path("checkpoint"))

    def follow(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream files from `input_dir` until the query terminates, then return the result."""
        spark = self.store.spark
        streams = [
            stream_table(spark, input_dir, name, files_per_batch)
            for name in self.inputs
        ]
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        with suppress(FileNotFoundError):
            return self.read()
        # No files have arrived yet, so apply an empty batch to create the tables.
        self.apply(
            self.select(
                *[spark.createDataFrame([], s.schema).limit(0) for s in streams]
            ),
            0,
        )
        return self.read()
