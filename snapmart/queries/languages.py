"""Language queries: usage by repo and topic, co-occurrence and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs.archive import compact_history
from snapmart.plans import language_history, languages
from snapmart.sources.inputs import read_languages, read_repos
from snapmart.sources.warehouse import LANGUAGES, Warehouse


def current_language_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repo's latest language breakdown, with the top three as a display string."""
    return languages.current_breakdown(read_languages(spark, folder))


def language_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change in each repo's language mix to detect rewrites."""
    return language_history.mix_shift(read_languages(spark, folder))


def language_trends_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the language mart's counts and ranks as of each historical date."""
    return language_history.trends_daily(
        read_repos(spark, folder), read_languages(spark, folder)
    )


def language_trends_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top languages for each tracked topic."""
    return languages.trends_by_topic(
        read_repos(spark, folder), read_languages(spark, folder)
    )


def language_traction(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate weekly star gains to languages in proportion to each repo's language mix."""
    return language_history.weekly_language_traction(
        read_repos(spark, folder), read_languages(spark, folder)
    )


def language_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence and lift for language pairs."""
    return languages.pairs(read_repos(spark, folder), read_languages(spark, folder))


def language_history_with_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Join each historical language row to its repo's point-in-time state."""
    repos = read_repos(spark, folder)
    return language_history.with_repo_state(read_languages(spark, folder), repos)


def raw_language_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the language history to one row per repo, language and date."""
    return compact_history(
        Warehouse.scratch(spark), LANGUAGES, read_languages(spark, folder)
    )
