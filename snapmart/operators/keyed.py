"""Top-N, deduplication and filtering by key. Rows that cannot qualify are dropped pre-shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

# Up to this many keys are pushed down as an IN filter, so Parquet can skip data in sorted files.
MAX_IN_LIST_KEYS = 200


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle,
    so even a hot key shuffles at most `limit` rows per partition.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str = "snapshot_at"
) -> DataFrame:
    """Return the latest row per key by `time_col`. Tied rows must be exact duplicates."""
    return first_per_key(df, keys, desc(time_col))


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key. Only keys are compared, so rows sharing a key must be identical."""
    return first_per_key(df, keys, keys[0])


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` appears in `keys_df`, using predicate pushdown for small key sets."""
    keys = keys_df.select(key).dropna().distinct()
    key_values = [row[key] for row in keys.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) > MAX_IN_LIST_KEYS:
        return df.join(keys, key, "semi")
    return df.filter(col(key).isin(key_values))
