"""Repo history queries: star growth, retention and attribute changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs import archive
from snapmart.plans import growth, history, screening, staging
from snapmart.sources.inputs import read_languages, read_repos
from snapmart.sources.warehouse import REPOS, Warehouse


def star_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each repo's star growth between consecutive daily snapshots."""
    return staging.daily_gains(read_repos(spark, folder))


def viral_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten repos with the fastest star growth on each date."""
    return growth.viral_repos(read_repos(spark, folder))


def star_velocity_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled daily star series per repo, with its rolling seven-day gain."""
    return growth.weekly_velocity(read_repos(spark, folder))


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the repos moving between popularity tiers each week."""
    return growth.tier_transitions(read_repos(spark, folder))


def topic_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's daily top ten repos, with rank changes since the previous run."""
    return growth.topic_rank_moves(read_repos(spark, folder))


def suspicious_star_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Flag repos whose star changes suggest purchased or purged stars, with supporting evidence."""
    return screening.detect_suspicious_repos(read_repos(spark, folder))


def new_repos_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the repos first seen on each date and the cumulative number tracked."""
    return history.new_repos_per_day(read_repos(spark, folder))


def snapshot_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repos added, removed or updated between consecutive daily snapshots."""
    return history.change_feed(read_repos(spark, folder))


def repo_presence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's streaks of consecutive appearances in the search results."""
    return history.presence_streaks(read_repos(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts of repos first seen in the same week."""
    return history.cohort_retention(read_repos(spark, folder))


def repo_name_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Find repos linked by renames or reused names, which make lookups by name unreliable."""
    return history.name_lineage(read_repos(spark, folder))


def raw_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the repo history to one row per repo and date, dropping duplicate loads and reruns."""
    return archive.compact_history(
        Warehouse.scratch(spark), REPOS, read_repos(spark, folder)
    )


def repo_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of repo name, primary language, license and archived flag."""
    return archive.store_versions(Warehouse.scratch(spark), read_repos(spark, folder))


def trending_repos_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the repo mart's key metrics as of the end of each past week."""
    repos = read_repos(spark, folder)
    languages = read_languages(spark, folder)
    return archive.backfill_trending_repos(Warehouse.scratch(spark), repos, languages)
