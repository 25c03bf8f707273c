"""Language views of current repos beyond the mart: breakdowns, topic trends and co-occurrence.

Language is a low-cardinality column that does not grow with the number of repos. Windows over a
repo's languages and rankings of per-language aggregates rely on this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    when,
)

from snapmart.functions.numbers import weighted_percentage
from snapmart.operators.cooccurrence import Baskets
from snapmart.operators.ranking import rank_small_groups
from snapmart.plans.marts import MIN_REPOS, languages_by_share
from snapmart.plans.staging import current_repos, flag_vanished, stg_languages
from snapmart.runtime import materialize


def current_breakdown(raw_languages: DataFrame, top_n: int = 3) -> DataFrame:
    """Summarize each repo's latest breakdown, with its top languages as a comma-separated string."""
    is_current = ~col("vanished")
    return (
        flag_vanished(stg_languages(raw_languages))
        .groupBy("repo_id")
        .agg(
            F.max("snapshot_at").alias("snapshot_at"),
            count_if(is_current).alias("language_count"),
            F.sum(when(is_current, col("bytes"))).alias("total_bytes"),
            array_join(F.slice(languages_by_share(is_current), 1, top_n), ", ").alias(
                "top_languages"
            ),
            count_if("vanished").alias("vanished_count"),
        )
    )


def trends_by_topic(
    raw_repos: DataFrame, raw_languages: DataFrame, min_repos: int = MIN_REPOS
) -> DataFrame:
    """Rank languages per topic by current repo count, with repo share and star-weighted share."""
    repos = materialize(
        current_repos(raw_repos).select("repo_id", "source_topic", "stars")
    )
    language_usage = (
        stg_languages(raw_languages)
        .join(repos, "repo_id")
        .groupBy("source_topic", "language")
        .agg(
            count("*").alias("repo_count"),
            weighted_percentage("language_pct", "stars").alias("star_weighted_pct"),
        )
        .filter(col("repo_count") >= min_repos)
    )
    return language_usage.join(
        repos.groupBy("source_topic").count(), "source_topic"
    ).select(
        "source_topic",
        "language",
        "repo_count",
        (col("repo_count") / col("count")).alias("repo_share"),
        "star_weighted_pct",
        rank_small_groups(["source_topic"], desc("repo_count"), "language").alias(
            "rank_in_topic"
        ),
    )


def pairs(
    raw_repos: DataFrame, raw_languages: DataFrame, min_repos: int = MIN_REPOS
) -> DataFrame:
    """Return language pairs that co-occur in current repos, with their lift."""
    language_sets = (
        raw_languages.groupBy("repo_id")
        .agg(collect_set("language").alias("languages"))
        .join(current_repos(raw_repos), "repo_id", "semi")
    )
    baskets = Baskets.of(language_sets, "languages")
    total_repos = baskets.total().cast("double")
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return baskets.overlaps(min_repos).select(
        col("item_a").alias("language_a"),
        col("item_b").alias("language_b"),
        col("together").alias("repo_count"),
        col("baskets_a").alias("repos_a"),
        col("baskets_b").alias("repos_b"),
        (col("together") * total_repos / support_product).alias("lift"),
    )
