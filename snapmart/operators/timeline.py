"""Per-key time series operators: as-of joins, previous-row lookups and validity periods.

Regular keys use one window per key, which needs a single shuffle. Hot keys are split into
one-minute buckets that are processed independently, and only per-minute summaries go through a
window over the whole key. Keys and timestamps must be non-null. Duplicate rows are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from snapmart.functions.dates import epoch_minutes
from snapmart.operators.skew import HOT_KEY_ROWS, Transform, apply_by_key

_MINUTE = "_minute"
_STATE = "_state"


def _apply_skew_aware(
    df: DataFrame,
    key: str,
    time_col: str,
    hot_rows: int,
    step: Transform,
    hot_step: Transform,
) -> DataFrame:
    """Deduplicate, then apply `step` to regular keys and `hot_step` to minute-bucketed hot keys."""

    def apply_by_minute(hot_df: DataFrame) -> DataFrame:
        return hot_step(
            hot_df.distinct().withColumn(_MINUTE, epoch_minutes(time_col))
        ).drop(_MINUTE)

    return apply_by_key(
        df,
        key,
        lambda regular_df: step(regular_df.distinct()),
        apply_by_minute,
        hot_rows,
    )


def _forward_fill_state(
    events: DataFrame, key: str, time_col: str, output_col: str, hot_rows: int
) -> DataFrame:
    """Add the last preceding non-null state to each event. States sort first on timestamp ties."""
    has_state = col(_STATE).isNotNull()

    def previous_state(
        partition_cols: Sequence[str], *order_by: Column | str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return last(_STATE, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def fill_by_key(df: DataFrame) -> DataFrame:
        return df.withColumn(output_col, previous_state([key], time_col, ~has_state))

    def fill_by_minute(df: DataFrame) -> DataFrame:
        closing_states = df.groupBy(key, _MINUTE).agg(
            max_by(_STATE, when(has_state, col(time_col))).alias(_STATE)
        )
        # Seed each minute with the previous state, in a row whose null timestamp sorts first.
        opening_states = closing_states.withColumn(
            _STATE, previous_state([key], _MINUTE)
        )
        seeded = df.unionByName(opening_states, allowMissingColumns=True)
        filled = seeded.withColumn(
            output_col, previous_state([key, _MINUTE], time_col, ~has_state)
        )
        return filled.filter(col(time_col).isNotNull())

    return _apply_skew_aware(
        events, key, time_col, hot_rows, fill_by_key, fill_by_minute
    )


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the key's latest state at or before each row's timestamp as the struct `output_col`.

    Both inputs must have the columns `key` and `time_col`. Rows with no matching state get null.
    """
    state = struct(*[column for column in states.columns if column != key])
    events = df.unionByName(
        states.select(key, time_col, state.alias(_STATE)), allowMissingColumns=True
    )
    filled = _forward_fill_state(events, key, time_col, output_col, hot_rows)
    return filled.filter(col(_STATE).isNull()).drop(_STATE)


def with_previous(
    df: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add `columns` of the key's previous row as the struct `output_col`; null on its first row."""
    events = df.withColumn(_STATE, struct(*columns))
    return _forward_fill_state(events, key, time_col, output_col, hot_rows).drop(_STATE)


def build_validity_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    attributes: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a key's `attributes` are unchanged.

    Adds `version` (from 1), `valid_from`, `valid_to` (the next period's start, null for the last
    period) and `snapshot_count`. Attribute comparisons are null-safe.
    """
    snapshots = df.select(
        key, col(time_col).alias("at"), struct(*attributes).alias(_STATE)
    )
    periods = _apply_skew_aware(
        snapshots,
        key,
        "at",
        hot_rows,
        lambda regular_df: _aggregate_periods(_assign_versions(regular_df, [key]), key),
        lambda hot_df: _aggregate_periods(_assign_versions_by_minute(hot_df, key), key),
    )
    return periods.select(
        key, "version", f"{_STATE}.*", "valid_from", "valid_to", "snapshot_count"
    )


def _assign_versions(snapshots: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Add each snapshot's `version` within its group and the next snapshot's timestamp."""
    window = Window.partitionBy(*partition_cols).orderBy("at")
    with_change_flags = snapshots.withColumns(
        {
            "starts": ~col(_STATE).eqNullSafe(lag(_STATE).over(window)),
            "next_at": lead("at").over(window),
        }
    )
    return with_change_flags.withColumn("version", count_if("starts").over(window))


def _assign_versions_by_minute(snapshots: DataFrame, key: str) -> DataFrame:
    """Run `_assign_versions` per minute, then offset the versions to be consecutive per key."""
    versioned = _assign_versions(snapshots, [key, _MINUTE])
    window = Window.partitionBy(key).orderBy(_MINUTE)
    continues_previous = col("first").eqNullSafe(lag("last").over(window)).cast("long")
    minute_offsets = (
        versioned.groupBy(key, _MINUTE)
        .agg(
            F.max("version").alias("versions"),
            F.min("at").alias("first_at"),
            min_by(_STATE, "at").alias("first"),
            max_by(_STATE, "at").alias("last"),
        )
        .withColumn("new_versions", col("versions") - continues_previous)
        .select(
            key,
            _MINUTE,
            (F.sum("new_versions").over(window) - col("versions")).alias("offset"),
            lead("first_at").over(window).alias("resumes_at"),
        )
    )
    return versioned.join(minute_offsets, [key, _MINUTE]).withColumns(
        {
            "version": col("version") + col("offset"),
            "next_at": coalesce("next_at", "resumes_at"),
        }
    )


def _aggregate_periods(versioned: DataFrame, key: str) -> DataFrame:
    return versioned.groupBy(key, "version", _STATE).agg(
        F.min("at").alias("valid_from"),
        max_by("next_at", "at").alias("valid_to"),
        count("*").alias("snapshot_count"),
    )
