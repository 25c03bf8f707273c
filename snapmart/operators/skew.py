"""Skew handling that keeps task sizes bounded regardless of table size or key distribution."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

# Keys with at least this many rows are considered hot and split across tasks.
HOT_KEY_ROWS = 5_000
# Any key outside this many most frequent keys holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 25
# Grouping and sorting this many narrow rows uses a few hundred megabytes per task.
ROWS_PER_TASK = 500_000
# This many rows with a few numeric columns take tens of megabytes.
MAX_BROADCAST_ROWS = 2_000_000

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_KEY_ROWS) -> list[Any]:
    """Return the values of `key` with roughly `min_rows` rows or more, scanning only that column.

    This is an estimate: use it to distribute work, never to determine query results.
    """
    return _estimate_key_stats(rows, key, min_rows)[0]


def _estimate_key_stats(
    rows: DataFrame, key: str, min_rows: int
) -> tuple[list[Any], float]:
    """Estimate the hot keys and the number of rows with a non-null key from a single sample."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    # The rollup adds the grand total as the only row with a null key.
    counts = rows.select(key).sample(fraction, seed=0).dropna().rollup(key).count()
    hot_counts = counts.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    top_counts = hot_counts.take(MAX_HOT_KEYS + 1)
    total = sum(count for value, count in top_counts if value is None) / fraction
    return [value for value, _ in top_counts if value is not None], total


def _split_hot_keys(
    rows: DataFrame, key: str, hot_keys: list[Any]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into regular and hot-key rows. The latter is None if `hot_keys` is empty."""
    if not hot_keys:
        return rows, None
    is_hot = col(key).isin(hot_keys)
    return rows.filter(~is_hot.eqNullSafe(True)), rows.filter(is_hot)


def _repartition_by_key(rows: DataFrame, key: str, row_count: float) -> DataFrame:
    """Repartition by `key`, exceeding the session's partition count if `row_count` requires it.

    Adaptive query execution coalesces small partitions but does not split large ones for
    aggregations or windows.
    """
    required_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if required_partitions <= 1:
        return rows.repartition(key)
    default_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(required_partitions, default_partitions), key)


def combine_by_key(
    rows: DataFrame,
    key: str,
    combine: Transform,
    shuffle: Transform | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Repartition `rows` by `key` and apply `combine`, so later steps can reuse the partitioning.

    Hot keys are pre-aggregated, so `combine` must be safe to apply to its own output. A custom
    `shuffle` may be passed as long as it co-locates the rows to be combined.
    """
    hot_keys, row_count = _estimate_key_stats(rows, key, hot_rows)
    shuffle_input, hot_df = _split_hot_keys(rows, key, hot_keys)
    if hot_df is not None:
        shuffle_input = shuffle_input.unionByName(combine(hot_df))
    return combine(
        shuffle(shuffle_input)
        if shuffle
        else _repartition_by_key(shuffle_input, key, row_count)
    )


def apply_by_key(
    rows: DataFrame,
    key: str,
    step: Transform,
    hot_step: Transform | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply `step` after a single shuffle by `key` that all its aggregations and windows reuse.

    Hot keys bypass that shuffle and go through `hot_step`. It defaults to `step`, whose groupings
    then aggregate map-side and shuffle by their own, finer-grained keys.
    """
    hot_keys, row_count = _estimate_key_stats(rows, key, hot_rows)
    regular_df, hot_df = _split_hot_keys(rows, key, hot_keys)
    result = step(_repartition_by_key(regular_df, key, row_count))
    return result if hot_df is None else result.unionByName((hot_step or step)(hot_df))


def skew_safe_left_join(rows: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Left-join potentially skewed `rows` to a computed `table` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A table just aggregated on the join keys does not, so a rebalance hint adds that
    shuffle. A small table is still broadcast as usual. The outer join prevents broadcasting `rows`,
    whose size the planner underestimates after an explode.
    """
    return rows.join(table.hint("rebalance"), list(keys), "left")


def fits_broadcast(row_count: int) -> bool:
    """Check whether a table with a few numeric columns is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS
