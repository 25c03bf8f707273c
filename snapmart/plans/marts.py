"""Build the trending repos and language trends marts from the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    sort_array,
    struct,
    when,
)

from snapmart.functions.numbers import (
    to_basis_points,
    mean_percentage,
    rounded_ratio,
    weighted_percentage,
)
from snapmart.functions.repos import fork_to_star_ratio, is_very_popular, stars_per_day
from snapmart.operators.ranking import rank_small_groups

TRENDING_REPOS = "mart_trending_repos"
LANGUAGE_TRENDS = "mart_language_trends"

# Languages used by fewer repos than this are excluded from the language metrics as noise.
MIN_REPOS = 3

TRENDING_COLUMNS = (
    "repo_id",
    "repo_name",
    "full_name",
    "owner_login",
    "owner_type",
    "description",
    "primary_language",
    "stars",
    "forks",
    "open_issues",
    "watchers",
    "topics",
    "license",
    "html_url",
    "source_topic",
    "created_at",
    "last_pushed_at",
    "snapshot_at",
    "repo_age_days",
    "popularity_tier",
    "language_count",
    "languages_used",
    "fork_to_star_ratio",
    "stars_per_day",
)


def languages_by_share(condition: Column | None = None) -> Column:
    """Aggregate a repo's languages into an array sorted by descending share, then by name."""
    entry = struct((-col("language_pct")).alias("order"), "language")
    entries = collect_list(entry if condition is None else when(condition, entry))
    return sort_array(entries)["language"]


def with_engagement_metrics(repos: DataFrame) -> DataFrame:
    """Add engagement ratios to staged repos. Sufficient for reports without language columns."""
    return repos.withColumns(
        {
            "fork_to_star_ratio": fork_to_star_ratio(),
            "stars_per_day": stars_per_day(col("repo_age_days")),
        }
    )


def trending_repos(repos: DataFrame, languages: DataFrame) -> DataFrame:
    """Enrich each staged repo with its languages, fork-to-star ratio and stars per day."""
    repo_languages = languages.groupBy("repo_id").agg(
        count("*").alias("language_count"),
        array_join(languages_by_share(), ", ").alias("languages_used"),
    )
    enriched = with_engagement_metrics(repos).join(repo_languages, "repo_id", "left")
    return enriched.fillna({"language_count": 0}).select(*TRENDING_COLUMNS)


def language_trends(
    repos: DataFrame, languages: DataFrame, min_repos: int = MIN_REPOS
) -> DataFrame:
    """Compute usage, size, star-weighted share and rankings per language across staged repos."""
    repo_count = count("*")
    total_share = F.sum(to_basis_points("language_pct"))
    metrics = (
        languages.join(repos.select("repo_id", "stars"), "repo_id")
        .groupBy("language")
        .agg(
            repo_count.alias("repo_count"),
            mean_percentage(total_share, repo_count).alias("avg_language_pct"),
            F.sum("bytes").alias("total_bytes"),
            weighted_percentage("language_pct", "stars").alias("star_weighted_pct"),
            F.sum("stars").alias("total_stars_in_repos"),
            rounded_ratio(F.sum("stars"), repo_count, 0).alias("avg_stars_per_repo"),
            count_if(is_very_popular()).alias("top_repos_count"),
        )
    )
    return metrics.filter(col("repo_count") >= min_repos).withColumns(
        {
            "rank_by_repos": rank_small_groups([], desc("repo_count"), "language"),
            "rank_by_avg_pct": rank_small_groups(
                [], desc("avg_language_pct"), "language"
            ),
        }
    )
