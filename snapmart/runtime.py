"""Helpers for scratch storage that survives executor loss and for concurrent Spark jobs."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from snapmart.sources import files

P = ParamSpec("P")
T = TypeVar("T")

# Subfolder of the shared folder that holds all scratch data for this process.
_PROCESS_SCRATCH_FOLDER = f"snapmart-{uuid.uuid4().hex}"
# Scratch roots used so far, mapped to the Hadoop FileSystem and Path needed for cleanup.
_scratch_folders: dict[str, tuple[JavaObject, JavaObject]] = {}
# Storage path of each DataFrame returned by `materialize`.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# DataFrames materialized so far by the current `self_contained` call.
_steps: ContextVar[list[DataFrame]] = ContextVar("steps")

MAX_PARALLEL_JOBS = 8


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = Path(tempfile.gettempdir()).as_uri()
    return files.join(shared_dir, _PROCESS_SCRATCH_FOLDER)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path not used before, inside the shared folder named by `spark.checkpoint.dir`.

    What is written there lasts until `clear_scratch` is called or the process ends.
    """
    root = _scratch_root(spark)
    if root not in _scratch_folders:
        _scratch_folders[root] = files.resolve(spark, root)
    return files.join(root, f"{prefix}-{uuid.uuid4().hex}")


def clear_scratch() -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    while _scratch_folders:
        _, (filesystem, path) = _scratch_folders.popitem()
        filesystem.delete(path, True)


@atexit.register
def _clear_scratch_if_spark_alive() -> None:
    with suppress(Py4JError, ConnectionError):
        clear_scratch()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates the lineage, lets multiple plans reuse one computation, and gives the planner
    accurate size statistics, so it broadcasts the result only if small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, "table")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    _steps.get([]).append(materialized_df)
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`, ignoring other DataFrames."""
    for df in dfs:
        if df in _materialized_paths:
            filesystem, path = files.resolve(
                df.sparkSession, _materialized_paths.pop(df)
            )
            filesystem.delete(path, True)


def self_contained(compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Wrap `compute` to delete its materialized intermediates. It must materialize its result."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        materialized_dfs, result = [], None
        token = _steps.set(materialized_dfs)
        try:
            result = compute(*args, **kwargs)
        finally:
            _steps.reset(token)
            discard_materialized(*(df for df in materialized_dfs if df is not result))
        return result

    return wrapper


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All tasks finish before the first failure is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
