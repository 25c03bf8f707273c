"""Shared DataFrame helpers for materialization, row identity and sampling."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.tasks import VOCABULARY_BATCH_BYTES
from snapmart.operators.keyed import first_per_key
from snapmart.operators.skew import fits_broadcast
from snapmart.runtime import materialize, materialize_with_metric

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(VOCABULARY_BATCH_BYTES),
}


@contextmanager
def _use_materialize_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared scratch directory and clean up its upstream shuffle files.

    A multi-step job then needs only the disk space of its largest step rather than of all steps
    combined, and losing an executor only requires recomputing its part of the current step.
    """
    with _use_materialize_conf(df.sparkSession):
        return materialize(df)


def materialize_with_count(
    df: DataFrame, weight: Column | int = 1
) -> tuple[DataFrame, int]:
    """Materialize `df` like `store` and also return its row count, or the sum of `weight`."""
    with _use_materialize_conf(df.sparkSession):
        return materialize_with_metric(df, zeroifnull(F.sum(lit(weight))))


def materialize_with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize `df` like `store`, adding a unique `id_col` that is stable across retries."""
    return store(df.withColumn(id_col, monotonically_increasing_id()))


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric DataFrame, adding a broadcast hint if it has few enough rows."""
    materialized, row_count = materialize_with_count(df)
    return broadcast(materialized) if fits_broadcast(row_count) else materialized


def identity_key(*content_cols: str) -> Column:
    """Build a non-null key that is equal for rows with the same `doc_id` and `content_cols`.

    The key sorts by `doc_id`, nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64(*content_cols).alias("content"),
    ).alias("identity")


def deduplicate_by_identity(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Keep the first `row` struct per `identity`, ordered by its non-text columns as JSON."""
    keyed_rows = docs.select(identity_key(*content_cols), struct("*").alias("row"))
    return first_per_key(
        keyed_rows, ["identity"], to_json(col("row").dropFields("text"))
    )


def select_canonical_rows(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all its columns, for each `keeper` in `dedup_results`."""
    canonical_keys = dedup_results.select(col("keeper").alias("identity")).distinct()
    return (
        deduplicate_by_identity(docs, "text")
        .join(canonical_keys, "identity", "semi")
        .select("row.*")
    )


def seeded_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) for each document, deterministic for a given seed."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53


def bounded_sample(docs: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample about `sample_size` documents (all if fewer), adding their random value as `draw`.

    The sample is independent of row order and partitioning. Rows with the same `doc_id` and
    `text` are deduplicated.
    """
    with_random = docs.withColumn("draw", seeded_uniform(seed))
    sampled = with_random.filter(col("draw") * docs.count() < sample_size)
    return first_per_key(sampled, ["draw"], *docs.drop("text").columns)
