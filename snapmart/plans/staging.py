"""Deduplicate the raw history to the grains used by downstream plans.

After staging, a repo has at most one row per calendar day or per language. This keeps downstream
per-repo windows and joins small regardless of how often the repo was loaded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, lag, lead, lit, row_number

from snapmart.functions.dates import day_of, days_since
from snapmart.functions.repos import is_active, popularity_tier
from snapmart.operators.keyed import latest_per_key
from snapmart.operators.skew import combine_by_key
from snapmart.schemas import RAW_LANGUAGES, RAW_REPOS


def repo_days_window() -> WindowSpec:
    """Return a window partitioned by repo and ordered by snapshot date."""
    return Window.partitionBy("repo_id").orderBy("snapshot_date")


def latest_repos(raw_repos: DataFrame) -> DataFrame:
    """Return the latest row for each repo, including stale and archived repos."""
    return latest_per_key(raw_repos.select(*RAW_REPOS.names), ["repo_id"])


def current_repos(raw_repos: DataFrame) -> DataFrame:
    """Return repos whose latest row is not archived, with no fallback to older active rows."""
    return latest_repos(raw_repos).filter(is_active())


def stg_repos(raw_repos: DataFrame, as_of: date) -> DataFrame:
    """Stage current repos with published column names, age on `as_of` and popularity tier."""
    return (
        current_repos(raw_repos)
        .withColumnsRenamed({"name": "repo_name", "pushed_at": "last_pushed_at"})
        .withColumn("repo_age_days", days_since("created_at", lit(as_of)))
        .withColumn("popularity_tier", popularity_tier())
    )


def stg_languages(raw_languages: DataFrame) -> DataFrame:
    """Return the latest size and share for each repo and language in the history.

    A language removed from a repo keeps its last row, so a repo's shares can sum to more than
    100. Use `last_breakdowns` to exclude removed languages.
    """
    history = raw_languages.select(*RAW_LANGUAGES.names)
    latest = latest_per_key(history, ["repo_id", "language"])
    return latest.withColumnRenamed("pct", "language_pct")


def flag_vanished(languages: DataFrame) -> DataFrame:
    """Flag staged languages that are missing from the repo's latest breakdown."""
    latest_snapshot_at = F.max("snapshot_at").over(Window.partitionBy("repo_id"))
    return languages.withColumn("vanished", col("snapshot_at") < latest_snapshot_at)


def last_breakdowns(raw_languages: DataFrame) -> DataFrame:
    """Return `stg_languages` filtered to the languages in each repo's latest breakdown."""
    return (
        flag_vanished(stg_languages(raw_languages))
        .filter(~col("vanished"))
        .drop("vanished")
    )


def _with_snapshot_date(raw_repos: DataFrame, columns: Sequence[str]) -> DataFrame:
    snapshot_date = day_of("snapshot_at").alias("snapshot_date")
    return raw_repos.select("repo_id", snapshot_date, "snapshot_at", *columns)


def _latest_per_day(dated: DataFrame) -> DataFrame:
    return latest_per_key(dated, ["repo_id", "snapshot_date"])


def daily_rows(raw_repos: DataFrame, *columns: str) -> DataFrame:
    """Return one row per repo and `snapshot_date`, with `columns` from that day's latest run."""
    return _latest_per_day(_with_snapshot_date(raw_repos, columns)).drop("snapshot_at")


def repo_timelines(raw_repos: DataFrame, *columns: str) -> DataFrame:
    """Return `daily_rows` partitioned by repo, so `repo_days_window` adds no shuffle."""
    snapshots = combine_by_key(
        _with_snapshot_date(raw_repos, columns), "repo_id", _latest_per_day
    )
    return snapshots.drop("snapshot_at")


def daily_gains(raw_repos: DataFrame, *columns: str) -> DataFrame:
    """Return daily snapshots with the star delta since the previous one (null on the first)."""
    gap_days = datediff("snapshot_date", "prev_date")
    return (
        repo_timelines(raw_repos, "stars", *columns)
        .withColumn("prev_date", lag("snapshot_date").over(repo_days_window()))
        .withColumn("star_delta", col("stars") - lag("stars").over(repo_days_window()))
        .withColumn("delta_per_day", col("star_delta") / gap_days)
    )


def run_calendar(raw_repos: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates with their `run_number` and previous and next run dates.

    There is at most one row per calendar day, so the result is sorted in one task and broadcast.
    """
    window = Window.orderBy("snapshot_date")
    dates = raw_repos.select(day_of("snapshot_at").alias("snapshot_date")).distinct()
    return broadcast(
        dates.select(
            "snapshot_date",
            row_number().over(window).alias("run_number"),
            lag("snapshot_date").over(window).alias("prev_run_date"),
            lead("snapshot_date").over(window).alias("next_run_date"),
        )
    )
