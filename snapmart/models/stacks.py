"""Find typical technology stacks by clustering current repos on their language shares."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
)

from snapmart.functions.numbers import to_basis_points
from snapmart.models.clustering import k_means, sparse_vector
from snapmart.operators.ranking import rank_small_groups
from snapmart.plans.staging import current_repos, last_breakdowns
from snapmart.runtime import materialize, materialize_with_metric

NUM_STACKS = 12
# 100% in basis points.
_SHARE_SCALE = 10_000


class StackClusters(NamedTuple):
    """Each repo's `cluster_id` and centroid `distance`, and each cluster's size and mean shares."""

    members: DataFrame
    profiles: DataFrame


def build_profile_vectors(shares: DataFrame) -> DataFrame:
    """Collect each repo's materialized `shares` into an array and a sparse `features` vector.

    The vector has one dimension per language.
    """
    indexed = (
        shares.select("language")
        .distinct()
        .withColumn("axis", rank_small_groups([], "language") - 1)
    )
    language_index, num_languages = materialize_with_metric(indexed, count("*"))
    entries = sort_array(collect_list(struct("axis", "language", "share"))).alias(
        "shares"
    )
    repos = shares.join(language_index, "language").groupBy("repo_id").agg(entries)
    vector = sparse_vector(num_languages, col("shares.axis"), col("shares.share"))
    return repos.withColumn("features", vector)


def _assign_clusters(shares: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means and return each repo with its `shares` array and `cluster_id`."""
    points, num_points = materialize_with_metric(
        build_profile_vectors(shares), count("*")
    )
    if not num_points:
        return points.withColumn("cluster_id", lit(0))
    clustered = k_means(points, "cluster_id", k=k, seed=seed, tol=_SHARE_SCALE / 100)
    return materialize(clustered.drop("features"))


def cluster_repos(
    raw_repos: DataFrame, raw_languages: DataFrame, k: int = NUM_STACKS, seed: int = 0
) -> StackClusters:
    """Cluster the current repos into at most `k` stacks by their latest language breakdown."""
    breakdowns = last_breakdowns(raw_languages).join(
        current_repos(raw_repos), "repo_id", "semi"
    )
    share = to_basis_points("language_pct").alias("share")
    assignments = _assign_clusters(
        materialize(breakdowns.select("repo_id", "language", share)), k, seed
    )
    shares = assignments.select("repo_id", "cluster_id", inline("shares"))

    # Broadcast the cluster sizes and squared norms, which have only one row per stack.
    cluster_sizes = broadcast(
        assignments.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    profiles = materialize(
        shares.groupBy("cluster_id", "language")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes, "cluster_id")
        .withColumn("mean_share", col("total") / col("cluster_size") / _SHARE_SCALE)
        .select("cluster_id", "cluster_size", "language", "mean_share")
    )
    mean = col("mean_share")
    squared_norms = broadcast(
        profiles.groupBy("cluster_id").agg(F.sum(mean * mean).alias("norm"))
    )

    # Sparse distance: start from the centroid's squared norm and correct for the repo's languages.
    diff = col("share") / _SHARE_SCALE - mean
    squared_distance = F.max("norm") + F.sum(diff * diff - mean * mean)
    members = (
        shares.join(profiles, ["cluster_id", "language"])
        .join(squared_norms, "cluster_id")
        .groupBy("repo_id", "cluster_id")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
    return StackClusters(members, profiles)
