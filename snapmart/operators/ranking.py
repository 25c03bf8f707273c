"""Ranks and running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from snapmart.runtime import materialize

_SLICE = "_slice"


def rank_small_groups(group_cols: Sequence[str], *order_by: Column | str) -> Column:
    """Return 1-based row numbers within inherently small groups, such as one row per language."""
    return (
        row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group running total, including the current row, for each of `measures`.

    A plain window would process each group in one task. Instead, rows are range-partitioned, each
    partition is summed independently, and groups that span partitions are offset by their earlier
    subtotals. `order_by` must have no ties, and `group_cols` must contain no nulls.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = materialize(
        range_partitioned.withColumn(_SLICE, spark_partition_id())
    )
    partition_cols = [*group_cols, _SLICE]

    subtotals = partitioned.groupBy(*partition_cols).agg(
        *[F.sum(expr).alias(name) for name, expr in measures.items()]
    )
    group_window = Window.partitionBy(*group_cols).orderBy(_SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        *partition_cols,
        row_number().over(group_window).alias("_nth"),
        struct(
            *[F.sum(name).over(preceding_window).alias(name) for name in measures]
        ).alias("_carried"),
    )
    # Only a partition's first group can start earlier, so this has at most one row per partition.
    offsets = broadcast(offsets.filter(col("_nth") > 1).drop("_nth"))

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (
            F.sum(expr).over(running_window) + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, expr in measures.items()
    ]
    return partitioned.join(offsets, partition_cols, "left").select(
        *df.columns, *totals
    )


def rank_large_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add 1-based row numbers as `rank_col` within groups of any size."""
    return with_running_totals(df, group_cols, order_by, {rank_col: lit(1)})
