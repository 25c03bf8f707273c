"""Aggregate views of current repos: owner leaderboard, dashboard rollup and engagement sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

from snapmart.functions.repos import popularity_tier
from snapmart.operators.keyed import top_per_key
from snapmart.operators.ranking import with_running_totals
from snapmart.plans.reports import ENGAGEMENT_MIN_STARS
from snapmart.plans.staging import current_repos
from snapmart.runtime import materialize

FILTER_DIMENSIONS = ("source_topic", "primary_language", "popularity_tier")


def owner_leaderboard(raw_repos: DataFrame) -> DataFrame:
    """Rank owners by total stars across their current repos, with the cumulative share of stars."""
    owners = (
        current_repos(raw_repos)
        .filter(col("owner_login").isNotNull())
        .groupBy("owner_login")
        .agg(
            count("*").alias("repo_count"),
            F.sum("stars").alias("total_stars"),
            min_by("repo_id", struct(-col("stars"), "repo_id")).alias("top_repo_id"),
        )
    )
    ranked = with_running_totals(
        owners,
        [],
        [desc("total_stars"), "owner_login"],
        {"owner_rank": lit(1), "stars_so_far": col("total_stars")},
    )
    grand_total_stars = ranked.agg(F.sum("total_stars")).scalar()
    share = try_divide(col("stars_so_far"), grand_total_stars)
    return ranked.withColumn("cumulative_share", share).drop("stars_so_far")


def rollup(raw_repos: DataFrame) -> DataFrame:
    """Compute summary metrics over a cube of topic, primary language and popularity tier.

    `rolled_up` is the grouping ID, with one bit per aggregated dimension (4, 2 and 1 respectively).
    It distinguishes a subtotal row from a row whose primary language is null.
    """
    repos = current_repos(raw_repos).withColumn("popularity_tier", popularity_tier())
    cube = repos.cube(*FILTER_DIMENSIONS).agg(
        grouping_id().cast("long").alias("rolled_up"),
        count("*").alias("repo_count"),
        count_distinct("owner_login").alias("unique_owners"),
        F.sum("stars").alias("total_stars"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def engagement_sample(
    raw_repos: DataFrame,
    seed: int,
    per_language: int = 20,
    min_stars: int = ENGAGEMENT_MIN_STARS,
) -> DataFrame:
    """Sample the engagement chart's points, stratified by primary language, with sampling weights.

    Sampling is uniform within each stratum. Repos are selected by a hash of the seed and repo ID,
    so the sample is deterministic across reruns and retries.
    """
    points = materialize(
        current_repos(raw_repos)
        .filter(col("stars") > min_stars)
        .select("repo_id", "primary_language", "stars", "forks")
    )
    sample_hash = xxhash64(lit(seed).cast("long"), "repo_id")
    sampled = top_per_key(
        points, ["primary_language"], [sample_hash, "repo_id"], per_language, "place"
    )
    strata = points.groupBy(col("primary_language").alias("stratum")).count()
    weight = col("count") / least("count", lit(per_language))
    return sampled.join(
        strata, col("primary_language").eqNullSafe(col("stratum"))
    ).select(*points.columns, weight.alias("weight"))
