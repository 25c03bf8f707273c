"""File utilities and a store for small JSON records on any file system Spark can write to."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def join(folder: str, *parts: str) -> str:
    """Join path parts with slashes, leaving a URI's scheme intact."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically on all nodes and in the metastore."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a folder."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    filesystem, target_path = resolve(spark, target)
    _, source_path = resolve(spark, source)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    filesystem, hadoop_path = resolve(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


@dataclass(frozen=True)
class Records:
    """A folder of named, immutable JSON records, each written atomically."""

    spark: SparkSession
    folder: str

    def __contains__(self, name: object) -> bool:
        return exists(self.spark, self._path(name))

    def names(self) -> list[str]:
        """Return all record names, in no particular order."""
        entries = list_names(self.spark, self.folder)
        return [
            entry.removesuffix(".json") for entry in entries if entry.endswith(".json")
        ]

    def last_number(self) -> int | None:
        """Return the highest sequence number in a folder of numbered records, or None if empty."""
        return max(map(int, self.names()), default=None)

    def next_number(self) -> int:
        """Return the next record's sequence number, starting at 1."""
        return (self.last_number() or 0) + 1

    def get(self, name: object) -> dict[str, Any]:
        """Read and parse the named record."""
        filesystem, path = resolve(self.spark, self._path(name))
        stream = filesystem.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def table(self, schema: StructType) -> DataFrame:
        """Return a DataFrame with one row per record."""
        if not self.names():
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.json(self.folder, schema)

    def add(self, name: object, content: dict[str, Any]) -> None:
        """Write a new record to a hidden temporary file, then rename it into place."""
        filesystem, target_path = resolve(self.spark, self._path(name))
        _, temp_path = resolve(
            self.spark, join(self.folder, f"_draft-{uuid.uuid4().hex}")
        )
        stream = filesystem.create(temp_path)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if filesystem.exists(target_path) or not filesystem.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self._path(name)} was written by another job")

    def _path(self, name: object) -> str:
        return join(self.folder, f"{name}.json")
