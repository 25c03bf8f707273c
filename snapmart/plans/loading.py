"""Select the rows to load into the history tables and compute load metrics."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sort_array,
    spark_partition_id,
    when,
)

from snapmart.sources.warehouse import DATE_COLUMN, with_date_partition

# A write may produce this multiple of the minimum file count before a shuffle is worth its cost.
_MAX_FILE_AMPLIFICATION = 3


def is_clustered_by_date(df: DataFrame) -> bool:
    """Check if file-backed `df` can be written by date in parallel, in large files, with no shuffle.

    Each task writes one file per date in its partition. For a history appended in date order, that
    is about one file per task plus one per date.
    """
    if len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism:
        return False
    output_files = (
        with_date_partition(df)
        .select(spark_partition_id().alias("task"), DATE_COLUMN)
        .distinct()
    )
    ideal_file_count = F.max("task") + 1 + approx_count_distinct(DATE_COLUMN)
    return bool(
        output_files.agg(
            count("*") <= _MAX_FILE_AMPLIFICATION * ideal_file_count
        ).first()[0]
    )


def latest_load_per_day(df: DataFrame, load_column: str) -> DataFrame:
    """Keep the rows with the highest `load_column` per date, such as the latest batch or run.

    This is equivalent to each load overwriting its date partitions in order, so any number of loads
    can be applied in one write. Rows with a null timestamp have no date and are dropped.
    """
    dated = with_date_partition(df)
    # At most one row per date, so broadcast it to avoid shuffling a whole date to a single task.
    latest_loads = broadcast(
        dated.groupBy(DATE_COLUMN).agg(F.max(load_column).alias(load_column))
    )
    return dated.join(latest_loads, [DATE_COLUMN, load_column], "semi")


def preview_load(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report row counts and repos kept, added and lost per date that pending batches would overwrite.

    A batch overwrites a whole date partition, so a partial rerun deletes any repos missing from it.
    `existing` must include the date column; only the dates in the incoming batches are read.
    """
    after = latest_load_per_day(incoming, "batch_id").select(
        DATE_COLUMN, "repo_id", "batch_id"
    )
    dates = [
        row[DATE_COLUMN]
        for row in with_date_partition(incoming)
        .select(DATE_COLUMN)
        .dropna()
        .distinct()
        .collect()
    ]
    before = existing.filter(col(DATE_COLUMN).isin(dates)).select(
        DATE_COLUMN, "repo_id"
    )
    exists_before = col("before") > 0
    exists_after = col("after") > 0
    has_repo_id = col("repo_id").isNotNull()
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy(DATE_COLUMN, "repo_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            count_if(col("batch_id").isNull()).alias("before"),
            count("batch_id").alias("after"),
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            count_if(has_repo_id & exists_before & exists_after).alias("repos_kept"),
            count_if(has_repo_id & ~exists_before).alias("repos_added"),
            count_if(has_repo_id & ~exists_after).alias("repos_lost"),
        )
    )


def batch_sizes(incoming: DataFrame) -> DataFrame:
    """Return each batch's loaded row count, overwritten dates and null-timestamp row count."""
    return (
        with_date_partition(incoming)
        .groupBy("batch_id")
        .agg(
            count(DATE_COLUMN).alias("rows_loaded"),
            sort_array(collect_set(DATE_COLUMN)).alias("dates"),
            count_if(col(DATE_COLUMN).isNull()).alias("rows_quarantined"),
        )
    )


def daily_totals(
    history: DataFrame, amount_column: str, loaded_dates: Collection[date]
) -> DataFrame:
    """Return daily row, repo and `amount_column` totals, plus the latest run for `loaded_dates`."""
    return history.groupBy(DATE_COLUMN).agg(
        count("*").alias("row_count"),
        count_distinct("repo_id").alias("repo_count"),
        F.sum(amount_column).alias("amount"),
        when(col(DATE_COLUMN).isin(sorted(loaded_dates)), F.max("snapshot_at")).alias(
            "loaded_run_at"
        ),
    )
