"""Queries for the staging models, repo and language marts, and dashboard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapmart.jobs.transform import STG_LANGUAGES, STG_REPOS
from snapmart.plans import marts, reports, staging
from snapmart.queries import REPORTING_DATE
from snapmart.sources.inputs import read_languages, read_repos
from snapmart.sources.warehouse import Warehouse


def _repos(spark: SparkSession, folder: str, as_of: date = REPORTING_DATE) -> DataFrame:
    return staging.stg_repos(read_repos(spark, folder), as_of)


def _staged_languages(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_languages(read_languages(spark, folder))


def _build_repo_mart(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return marts.trending_repos(
        _repos(spark, folder, as_of), _staged_languages(spark, folder)
    )


def _build_language_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.language_trends(
        _repos(spark, folder), _staged_languages(spark, folder)
    )


def stg_repos(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Register a temp view of each active repo's latest state, age and popularity tier."""
    repos = _repos(spark, folder, as_of)
    repos.createOrReplaceTempView(STG_REPOS)
    return repos


def stg_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Register a temp view of the latest size and share of every language a repo has ever used."""
    languages = _staged_languages(spark, folder)
    languages.createOrReplaceTempView(STG_LANGUAGES)
    return languages


def mart_trending_repos(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Write the repo mart: every active repo with its languages and engagement ratios."""
    return Warehouse.scratch(spark).publish(
        marts.TRENDING_REPOS, _build_repo_mart(spark, folder, as_of)
    )


def mart_language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Write the language mart: usage, size, star-weighted share and ranks across active repos."""
    return Warehouse.scratch(spark).publish(
        marts.LANGUAGE_TRENDS, _build_language_mart(spark, folder)
    )


def report_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the home page's summary metrics: repos, owners, stars and last update."""
    return reports.summary_stats(_repos(spark, folder))


def report_top_repos(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the top ten active repos by stars."""
    return reports.top_repos(
        marts.with_engagement_metrics(_repos(spark, folder, as_of))
    )


def report_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of active repos and their stars by popularity tier."""
    return reports.tier_distribution(_repos(spark, folder))


def report_language_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 languages by active repo count, with their shares and stars."""
    return reports.language_overview(_build_language_mart(spark, folder))


def report_all_repos(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List all active repos by stars for the explorer page."""
    return reports.all_repos(_build_repo_mart(spark, folder, as_of))


def report_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic filter options for the explorer page."""
    return reports.topics(_repos(spark, folder))


def report_filtered_repos(
    spark: SparkSession,
    folder: str,
    topic: str = reports.DEFAULT_TOPIC,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return a topic's top 50 active repos by stars, with all mart columns."""
    # Ranking needs only a few columns, so find the top 50 first and build the mart just for them.
    top_repos = (
        reports.filtered_repos(_repos(spark, folder), topic).select("repo_id").collect()
    )
    is_top_repo = col("repo_id").isin([row.repo_id for row in top_repos])
    repos = staging.stg_repos(read_repos(spark, folder).filter(is_top_repo), as_of)
    languages = staging.stg_languages(read_languages(spark, folder).filter(is_top_repo))
    return reports.filtered_repos(marts.trending_repos(repos, languages), topic)


def report_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stars and forks for active repos with more than 500 stars."""
    return reports.engagement(marts.with_engagement_metrics(_repos(spark, folder)))
