"""Data quality checks for the history tables and pending batches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    median,
    when,
    zeroifnull,
)

from snapmart.functions.dates import day_of, days_since, date_range
from snapmart.functions.numbers import to_basis_points
from snapmart.operators.skew import apply_by_key
from snapmart.plans.staging import current_repos
from snapmart.sources.warehouse import (
    DATE_COLUMN,
    LANGUAGES,
    REPOS,
    with_date_partition,
)

# Columns that must be non-null in each history table and its incoming batches.
REQUIRED_COLUMNS = {
    REPOS: ("repo_id", "full_name", "stars", "snapshot_at"),
    LANGUAGES: ("repo_id", "language", "pct"),
}

# The sum of rounded shares may deviate from 100 percent by this many basis points.
SHARE_TOLERANCE = 50
BASELINE_RUNS = 7


def has_any_null(required: Sequence[str]) -> Column:
    """Check whether any `required` column is null. This predicate allows Parquet file skipping."""
    return reduce(or_, (col(name).isNull() for name in required))


def null_columns(required: Sequence[str]) -> Column:
    """Return the comma-separated names of the `required` columns that are null in a row."""
    return concat_ws(",", *[when(col(name).isNull(), name) for name in required])


def _count_nulls(
    table_name: str, rows: DataFrame, required: Sequence[str]
) -> DataFrame:
    null_counts = [count_if(col(column).isNull()).alias(column) for column in required]
    return (
        rows.agg(F.count("*").alias("rows_checked"), *null_counts)
        .unpivot("rows_checked", list(required), "column_name", "failures")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "rows_checked",
            "failures",
        )
    )


def run_not_null_checks(
    tables: Iterable[tuple[str, DataFrame, Sequence[str]]],
) -> DataFrame:
    """Check each (name, rows, required) table in one scan, returning a row per required column."""
    counts = reduce(DataFrame.unionByName, (_count_nulls(*table) for table in tables))
    return counts.withColumn("passed", col("failures") == 0)


def all_passed(checks: DataFrame) -> bool:
    """Return whether all checks passed, so that callers can stop a build on failure."""
    return checks.filter(~col("passed")).isEmpty()


def _audit_repo_days(rows: DataFrame, row_weight: Column) -> DataFrame:
    """Compute audit counts for both history tables per repo and date.

    Each input row represents `row_weight` identical rows. Rows with a null language come from the
    repo table, and `known` is true if the repo appears in that table on any date.
    """
    is_repo_row = col("language").isNull()
    daily_window = Window.partitionBy("repo_id", DATE_COLUMN, "language").orderBy(
        "snapshot_at"
    )
    is_duplicate = col("seen_before").eqNullSafe(col("snapshot_at"))
    total = F.sum(when(~is_duplicate, col("share")))
    counts = {
        "repo_rows": F.sum(when(is_repo_row, row_weight).otherwise(0)),
        "language_rows": F.sum(when(is_repo_row, 0).otherwise(row_weight)),
        "languages": count_if(~is_repo_row & col("seen_before").isNull()),
        "bad_breakdowns": (
            (total != 0) & (F.abs(total - 10_000) > SHARE_TOLERANCE)
        ).cast("long"),
    }
    return (
        with_date_partition(rows)
        .withColumn("seen_before", lag("snapshot_at").over(daily_window))
        .groupBy("repo_id", DATE_COLUMN, "snapshot_at")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .groupBy("repo_id", DATE_COLUMN)
        .agg(*[zeroifnull(F.sum(name)).alias(name) for name in counts])
        .withColumn("known", F.max("repo_rows").over(Window.partitionBy("repo_id")) > 0)
    )


def _audit_hot_repo_days(rows: DataFrame) -> DataFrame:
    """Run `_audit_repo_days` with duplicates pre-aggregated, so a window holds one row per run."""
    return _audit_repo_days(rows.groupBy(*rows.columns).count(), col("count"))


def audit_history(raw_repos: DataFrame, raw_languages: DataFrame) -> DataFrame:
    """Report duplicates, orphaned language rows, missing breakdowns and invalid shares by date."""
    key = ["repo_id", "snapshot_at"]
    combined = raw_languages.select(
        *key, "language", to_basis_points("pct").alias("share")
    ).unionByName(raw_repos.select(*key), allowMissingColumns=True)
    # Keep per-repo work inside apply_by_key: after the hot-key union it would shuffle every repo.
    daily_audits = apply_by_key(
        combined,
        "repo_id",
        lambda rows: _audit_repo_days(rows, lit(1)),
        _audit_hot_repo_days,
    )
    return daily_audits.groupBy(DATE_COLUMN).agg(
        F.sum("repo_rows").alias("repo_rows"),
        F.sum("language_rows").alias("language_rows"),
        F.sum(greatest(col("repo_rows") - 1, lit(0))).alias("extra_repo_rows"),
        F.sum(col("language_rows") - col("languages")).alias("extra_language_rows"),
        count_if(~col("known")).alias("orphan_repos"),
        count_if(col("language_rows") == 0).alias("repos_without_languages"),
        F.sum("bad_breakdowns").alias("bad_breakdowns"),
    )


def check_daily_volume(
    raw_repos: DataFrame, baseline_runs: int = BASELINE_RUNS
) -> DataFrame:
    """Count repos per calendar date, flagging volume that is `missing` or `low` versus prior runs.

    The unpartitioned windows process only one row per date.
    """
    window = Window.orderBy("run_date")
    runs = (
        raw_repos.groupBy(day_of("snapshot_at").alias("run_date"))
        .agg(count_distinct("repo_id").alias("repos"))
        .withColumns(
            {
                "mean_before": avg("repos").over(
                    window.rowsBetween(-baseline_runs, -1)
                ),
                "mean_after": avg("repos").over(
                    window.rowsBetween(1 - baseline_runs, 0)
                ),
                "next_run": lead("run_date").over(window),
            }
        )
    )
    has_run = col("snapshot_date") == col("run_date")
    date_spine = explode(date_range("run_date", col("next_run")))
    counts = runs.withColumn("snapshot_date", date_spine).select(
        "snapshot_date",
        when(has_run, col("repos")).otherwise(0).alias("repo_count"),
        when(has_run, col("mean_before"))
        .otherwise(col("mean_after"))
        .alias("baseline"),
    )
    status = (
        when(col("repo_count") == 0, "missing")
        .when(col("repo_count") * 2 < col("baseline"), "low")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def freshness_by_topic(raw_repos: DataFrame, as_of: date) -> DataFrame:
    """Summarize days since the last snapshot and last push for each topic's current repos.

    The medians are exact. Spark keeps one counter per distinct day count, so the aggregation
    state is bounded by the date range rather than by the number of repos in the topic.
    """
    days_since_snapshot = days_since("snapshot_at", lit(as_of))
    return (
        current_repos(raw_repos)
        .groupBy("source_topic")
        .agg(
            F.count("*").alias("repo_count"),
            count_if(days_since_snapshot == 0).alias("seen_today"),
            median(days_since_snapshot).alias("median_days_unseen"),
            F.max(days_since_snapshot).alias("max_days_unseen"),
            median(days_since("pushed_at", lit(as_of))).alias("median_days_since_push"),
        )
    )
