"""Fetch planning queries: repo selection, search coverage and refetch scheduling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans import fetching, search
from snapmart.sources.inputs import (
    CATALOG,
    TOPICS,
    read_languages,
    read_lookups,
    read_repos,
    read_searches,
    read_table,
)


def topic_search_top_repos(
    spark: SparkSession,
    folder: str,
    per_topic: int = search.REPOS_PER_TOPIC,
    min_stars: int = search.MIN_STARS,
) -> DataFrame:
    """Return the most-starred repos per tracked topic, each under the first topic to select it."""
    catalog = read_table(spark, folder, CATALOG)
    topics = read_table(spark, folder, TOPICS)
    return search.top_repos_per_topic(catalog, topics, per_topic, min_stars).select(
        "repo_id",
        "full_name",
        "owner_login",
        "license",
        "stars",
        "source_topic",
        "topic_pos",
        "topic_rank",
    )


def topic_search_coverage(
    spark: SparkSession,
    folder: str,
    per_topic: int = search.REPOS_PER_TOPIC,
    min_stars: int = search.MIN_STARS,
) -> DataFrame:
    """Report which tracked topics have truncated search results and which add no repos."""
    catalog = read_table(spark, folder, CATALOG)
    topics = read_table(spark, folder, TOPICS)
    return search.search_coverage(catalog, topics, per_topic, min_stars)


def catalog_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find repos still marked active that were removed, archived or renamed on the code host."""
    return fetching.find_outdated_repos(
        read_repos(spark, folder), read_table(spark, folder, CATALOG)
    )


def language_refetch_plan(
    spark: SparkSession, folder: str, per_hour: int = fetching.REQUESTS_PER_HOUR
) -> DataFrame:
    """Build a rate-limited refetch plan for active repos with missing or stale language data."""
    repos = read_repos(spark, folder)
    languages = read_languages(spark, folder)
    return fetching.build_refetch_plan(
        repos, languages, read_lookups(spark, folder), per_hour
    )


def response_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON fields in each run's search items to detect API schema drift."""
    return fetching.detect_schema_drift(read_searches(spark, folder))
