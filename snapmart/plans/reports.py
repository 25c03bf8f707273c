"""Dashboard datasets, each derived from one of the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

DEFAULT_TOPIC = "data-engineering"
ENGAGEMENT_MIN_STARS = 500


def _sort_by_stars(repos: DataFrame) -> DataFrame:
    return repos.orderBy(desc("stars"), "repo_id")


def summary_stats(repos: DataFrame) -> DataFrame:
    """Return one row with the repo, owner and star totals and the last update date."""
    return repos.agg(
        count("*").alias("total_repos"),
        count_distinct("owner_login").alias("unique_owners"),
        F.sum("stars").alias("total_stars"),
        F.max("snapshot_at").cast("date").alias("last_updated"),
    )


def top_repos(repos: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most starred repos."""
    top = _sort_by_stars(repos).limit(limit)
    return top.select(
        "repo_name",
        "owner_login",
        "primary_language",
        "stars",
        "forks",
        "stars_per_day",
        "popularity_tier",
        "html_url",
    )


def tier_distribution(repos: DataFrame) -> DataFrame:
    """Compute the repo count, total stars and average stars per popularity tier."""
    tiers = repos.groupBy("popularity_tier").agg(
        count("*").alias("repo_count"), F.sum("stars").alias("total_stars")
    )
    mean = col("total_stars") / col("repo_count")
    return tiers.withColumn("avg_stars", mean).orderBy(
        desc("total_stars"), "popularity_tier"
    )


def language_overview(languages: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top languages by repo count."""
    top_languages = languages.filter(col("rank_by_repos") <= limit).orderBy(
        "rank_by_repos"
    )
    return top_languages.select(
        "language",
        "repo_count",
        "avg_language_pct",
        "star_weighted_pct",
        "total_stars_in_repos",
        "avg_stars_per_repo",
        "top_repos_count",
        "rank_by_repos",
    )


def all_repos(repos: DataFrame) -> DataFrame:
    """Return all repos for the explorer page, most starred first."""
    return _sort_by_stars(repos).select(
        "repo_name",
        "owner_login",
        "owner_type",
        "primary_language",
        "stars",
        "forks",
        "open_issues",
        "fork_to_star_ratio",
        "stars_per_day",
        "languages_used",
        "language_count",
        "popularity_tier",
        "source_topic",
        "repo_age_days",
        "html_url",
        "description",
    )


def topics(repos: DataFrame) -> DataFrame:
    """Return the distinct topics for the explorer page's filter."""
    return repos.select(col("source_topic").alias("topic")).distinct().orderBy("topic")


def filtered_repos(
    repos: DataFrame, topic: str = DEFAULT_TOPIC, limit: int = 50
) -> DataFrame:
    """Return a topic's most starred repos. The topic is a literal, never interpolated into SQL."""
    return _sort_by_stars(repos.filter(col("source_topic") == lit(topic))).limit(limit)


def engagement(repos: DataFrame, min_stars: int = ENGAGEMENT_MIN_STARS) -> DataFrame:
    """Return star and fork metrics for repos with more than `min_stars` stars."""
    return repos.filter(col("stars") > min_stars).select(
        "repo_name",
        "stars",
        "forks",
        "fork_to_star_ratio",
        "primary_language",
        "popularity_tier",
    )


def build_page_datasets(
    repos: DataFrame, languages: DataFrame, topic: str = DEFAULT_TOPIC
) -> dict[str, DataFrame]:
    """Build all eight dashboard datasets from the repo and language marts, keyed by name."""
    return {
        "summary_stats": summary_stats(repos),
        "top_repos": top_repos(repos),
        "tier_distribution": tier_distribution(repos),
        "language_overview": language_overview(languages),
        "all_repos": all_repos(repos),
        "topics": topics(repos),
        "filtered_repos": filtered_repos(repos, topic),
        "engagement": engagement(repos),
    }
