"""Parquet table abstractions that keep writes safe across job reruns and failures.

All of them assume a single writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from snapmart.runtime import run_concurrently
from snapmart.sources import files

_SWAPPING, _REPLACED = "_swapping", "_replaced"


@dataclass(frozen=True)
class WriteResult:
    """The row count and affected partitions of a write."""

    rows: int
    partitions: frozenset[Any]


@dataclass(frozen=True)
class PartitionedTable:
    """A table that is written partition by partition, such as one day at a time.

    The schema is recorded on creation and enforced from then on; columns are matched by name.
    Methods identify partitions by their value in the `partition_by` column.
    """

    spark: SparkSession
    path: str
    partition_by: str
    #: Columns to sort each file by, which enables data skipping for filters on them.
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return "schema" in self._records

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._records.add("schema", schema.toNullable().jsonValue())

    def schema(self) -> StructType:
        """Return the schema the table was created with."""
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return StructType.fromJson(self._records.get("schema"))

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        return self._read(self.path, partitions)

    def fingerprints(self) -> dict[str, int]:
        """Return a fingerprint per partition that changes on every write to it.

        The fingerprint hashes the file names, which Spark never reuses. No file is opened.
        """
        return self._fingerprints([self.path])

    def replace(self, df: DataFrame, shuffle: bool = True) -> WriteResult:
        """Overwrite only the partitions present in `df`.

        Spark stages the files, so a failed task leaves every partition unchanged. An interrupted
        commit can leave a partition missing until the write is retried. `shuffle` rebalances the
        data, splitting large partitions across files and writing small ones to a single file. It
        can be disabled if the rows are already clustered by partition.
        """
        return self._write(df, self.path, "overwrite", shuffle)

    def append(self, df: DataFrame) -> WriteResult:
        """Append the rows of `df` to their partitions."""
        return self._write(df, self.path, "append", shuffle=True)

    def _read(self, base_path: str, partitions: Iterable[Any] | None) -> DataFrame:
        schema = self.schema()
        reader = self.spark.read.schema(schema)
        if partitions is None:
            return reader.parquet(base_path).select(*schema.names)
        requested_paths = {
            files.join(base_path, f"{self.partition_by}={value}")
            for value in partitions
        }
        existing_paths = [
            path for path in sorted(requested_paths) if files.exists(self.spark, path)
        ]
        if not existing_paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return (
            reader.option("basePath", base_path)
            .parquet(*existing_paths)
            .select(*schema.names)
        )

    def _fingerprints(self, paths: list[str]) -> dict[str, int]:
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        partition = regexp_extract("path", "=([^/]*)/[^/]*$", 1)
        fingerprint = bit_xor(xxhash64(substring_index("path", "/", -1)))
        return dict(files_df.groupBy(partition).agg(fingerprint).collect())

    def _write(
        self, df: DataFrame, output_path: str, mode: str, shuffle: bool
    ) -> WriteResult:
        self.create(df.schema)
        schema = self.schema()
        df = df.select(*schema.names).to(schema)
        if shuffle:
            df = df.hint("rebalance", self.partition_by)
        observation = Observation()
        metrics = count("*").alias("rows"), collect_set(self.partition_by).alias(
            "partitions"
        )
        sort_columns = self.partition_by, *self.sort_by
        df = df.observe(observation, *metrics).sortWithinPartitions(*sort_columns)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(output_path, mode=mode, partitionBy=self.partition_by)
        return WriteResult(
            observation.get["rows"], frozenset(observation.get["partitions"])
        )

    @property
    def _records(self) -> files.Records:
        return files.Records(self.spark, files.join(self.path, "_table"))


class HistoryTable(PartitionedTable):
    """A partitioned table that cannot be rebuilt, so a crash must never lose a partition.

    A partition being replaced stays in `_swapping` until its replacement is in place, and is read
    from there if the swap is interrupted. It is then archived in `_replaced` and never deleted.
    """

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        requested = None if partitions is None else set(map(str, partitions))
        df = self._read(self.path, requested)
        orphaned = {name.partition("=")[2] for name in self._stranded()}
        if requested is not None:
            orphaned &= requested
        return (
            df.unionByName(self._read(self._at(_SWAPPING), orphaned))
            if orphaned
            else df
        )

    def fingerprints(self) -> dict[str, int]:
        orphaned_paths = [self._at(_SWAPPING, name) for name in self._stranded()]
        return self._fingerprints([self.path, *orphaned_paths])

    def replace(self, df: DataFrame, shuffle: bool = True) -> WriteResult:
        self._end_swaps()
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        try:
            result = self._write(df, self._at(staging_dir), "error", shuffle)
            existing_names = set(files.list_names(self.spark, self.path))
            for name in files.list_names(self.spark, self._at(staging_dir)):
                if name.startswith(f"{self.partition_by}="):
                    if name in existing_names:
                        files.move(
                            self.spark, self._at(name), self._at(_SWAPPING, name)
                        )
                    files.move(self.spark, self._at(staging_dir, name), self._at(name))
        finally:
            filesystem, staging_path = files.resolve(self.spark, self._at(staging_dir))
            filesystem.delete(staging_path, True)
        self._end_swaps()
        return result

    def _at(self, *parts: str) -> str:
        return files.join(self.path, *parts)

    def _stranded(self) -> list[str]:
        pending_swaps = files.list_names(self.spark, self._at(_SWAPPING))
        return [
            name
            for name in pending_swaps
            if not files.exists(self.spark, self._at(name))
        ]

    def _end_swaps(self) -> None:
        orphaned = self._stranded()
        archive_path = self._at(_REPLACED, uuid.uuid4().hex)
        for name in files.list_names(self.spark, self._at(_SWAPPING)):
            target_path = self.path if name in orphaned else archive_path
            files.move(
                self.spark, self._at(_SWAPPING, name), files.join(target_path, name)
            )


@dataclass(frozen=True)
class Release:
    """A set of related tables, each in a subdirectory of `folder`, with writer metadata in `notes`."""

    spark: SparkSession
    folder: str
    schemas: dict[str, StructType] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the directory containing a table's Parquet files."""
        return files.join(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(self.schemas[name]).parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self.read(name) for name in self.schemas}

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write `tables` concurrently."""
        write_tasks = [
            partial(df.write.parquet, self.path(name), mode="overwrite")
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, *write_tasks)
        self.schemas.update({name: df.schema for name, df in tables.items()})


@dataclass(frozen=True)
class VersionedTableSet:
    """A set of tables that is fully and atomically replaced using blue-green releases.

    Releases alternate between two directories. One is written while readers still use the other,
    and a commit record switches them over only once every table is complete. A failed job leaves
    the previous release in place, and a job may read the current release to compute the next.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Whether anything has been published."""
        return bool(self._records.names())

    def current(self) -> Release:
        """Return the latest committed release."""
        version = self._records.last_number()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path} yet")
        record = self._records.get(version)
        schemas = {
            name: StructType.fromJson(value)
            for name, value in record["schemas"].items()
        }
        release_path = files.join(self.path, record["folder"])
        return Release(self.spark, release_path, schemas, record["notes"])

    @contextmanager
    def next_release(self) -> Iterator[Release]:
        """Yield a release to write to, and commit it if the block exits without error."""
        version = self._records.next_number()
        release_dir = "blue" if version % 2 else "green"
        release = Release(self.spark, files.join(self.path, release_dir))
        yield release
        schemas = {name: schema.jsonValue() for name, schema in release.schemas.items()}
        self._records.add(
            version, {"folder": release_dir, "schemas": schemas, "notes": release.notes}
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> Release:
        """Write `tables` and make them the current release."""
        with self.next_release() as release:
            release.write(tables)
        return release

    @property
    def _records(self) -> files.Records:
        return files.Records(self.spark, files.join(self.path, "_releases"))


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the input size.

    `merge` reduces rows to one per key. It must be order-independent and tolerate duplicates and
    previously merged rows, so that an interrupted upsert can be safely retried. Upserts are stored
    as delta files and compacted into the base table once they reach half its size.
    """

    releases: VersionedTableSet
    merge: Callable[[DataFrame], DataFrame]

    def exists(self) -> bool:
        """Return whether the first upsert has completed."""
        return self.releases.exists()

    def upsert(self, df: DataFrame) -> None:
        """Merge `df` into the table, creating the table if needed."""
        if self.exists():
            self.add(df)
            self.fold()
        else:
            self._rewrite(self.merge(df))

    def add(self, df: DataFrame) -> None:
        """Append `df` as delta files (upsert step 1); superseded rows remain in `versions`."""
        self.merge(df).write.parquet(
            self.releases.current().path("upserts"), mode="append"
        )

    def fold(self) -> None:
        """Compact the table if the delta files have reached half the base size (upsert step 2)."""
        release = self.releases.current()
        if 2 * _get_table_size(release, "upserts") >= _get_table_size(release, "rows"):
            self._rewrite(self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merge(self.versions())

    def versions(self) -> DataFrame:
        """Return the unmerged row versions, for callers that filter by key first."""
        release = self.releases.current()
        return release.read("rows").unionByName(release.read("upserts"))

    def _rewrite(self, df: DataFrame) -> None:
        self.releases.publish({"rows": df, "upserts": df.limit(0)})


def _get_table_size(release: Release, name: str) -> int:
    return files.get_folder_size(release.spark, release.path(name))
