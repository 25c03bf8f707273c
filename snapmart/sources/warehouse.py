"""Directory layout of the warehouse shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions.dates import format_compact_timestamp, day_of
from snapmart.runtime import new_scratch_folder
from snapmart.schemas import DATE, RAW_LANGUAGES, RAW_REPOS, struct
from snapmart.sources import files
from snapmart.sources.tables import (
    HistoryTable,
    PartitionedTable,
    VersionedTableSet,
    UpsertTable,
)

REPOS = "raw_repos"
LANGUAGES = "raw_repo_languages"
RAW_SCHEMAS = {REPOS: RAW_REPOS, LANGUAGES: RAW_LANGUAGES}
# Key columns of the entity whose snapshots each history table stores.
KEYS = {REPOS: ("repo_id",), LANGUAGES: ("repo_id", "language")}

# Partition columns.
DATE_COLUMN = "snapshot_date"
RUN_COLUMN = "run"


def with_date_partition(df: DataFrame, timestamp_col: str = "snapshot_at") -> DataFrame:
    """Add the partition column for a table partitioned by date."""
    return df.withColumn(DATE_COLUMN, day_of(timestamp_col))


def with_run_partition(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the partition column for a table partitioned by run."""
    return df.withColumn(RUN_COLUMN, format_compact_timestamp(timestamp_col))


@dataclass(frozen=True)
class Warehouse:
    """Tables and metadata under one root, which may be any path or URI that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for trial runs."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def raw(self, name: str) -> HistoryTable:
        """Return one of the two date-partitioned history tables, creating it if needed."""
        table = HistoryTable(self.spark, self.path(f"raw/{name}"), DATE_COLUMN)
        table.create(struct(RAW_SCHEMAS[name], **{DATE_COLUMN: DATE}))
        return table

    def history(self) -> dict[str, DataFrame]:
        """Read both history tables, keyed by name."""
        return {name: self.raw(name).read() for name in RAW_SCHEMAS}

    def table(self, name: str, partition_by: str, *sort_by: str) -> PartitionedTable:
        """Return a partitioned table, which is created on first write."""
        return PartitionedTable(self.spark, self.path(name), partition_by, sort_by)

    def released(self, name: str) -> VersionedTableSet:
        """Return a set of tables that is replaced atomically."""
        return VersionedTableSet(self.spark, self.path(name))

    def upserted(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> UpsertTable:
        """Return an upsert table that uses `merge` to keep one row per key."""
        return UpsertTable(self.released(name), merge)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Fully overwrite a single table and read it back."""
        return self.released(name).publish({"rows": df}).read("rows")

    def published(self, name: str) -> DataFrame:
        """Read the latest version of a table written by `publish`."""
        return self.released(name).current().read("rows")

    def records(self, name: str) -> files.Records:
        """Return a store of small metadata records for tracking job progress."""
        return files.Records(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of `name` in the warehouse."""
        return files.join(self.root, name)
