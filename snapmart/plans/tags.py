"""Analyze the tag co-occurrence graph of current repos to find topics worth tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, size

from snapmart.functions.repos import tags
from snapmart.operators import graph
from snapmart.operators.cooccurrence import Baskets, symmetrize_pairs
from snapmart.operators.keyed import top_per_key
from snapmart.operators.similarity import find_nearest_sets
from snapmart.plans.staging import current_repos

# Two tags count as related only if at least this many repos have both.
MIN_SHARED_REPOS = 3


def repo_tags(raw_repos: DataFrame) -> DataFrame:
    """Return each current repo with its sorted `tags` array."""
    return current_repos(raw_repos).select("repo_id", tags().alias("tags"))


def _build_baskets(raw_repos: DataFrame) -> Baskets:
    return Baskets.of(repo_tags(raw_repos), "tags")


def _build_nodes(baskets: Baskets) -> DataFrame:
    return baskets.counts.select(col("item").alias("node"))


def _build_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("item_a", "item_b", "together").toDF("a", "b", "weight")


def related_topics(raw_repos: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each tag's `top_k` related tags, ranked by Jaccard similarity of their repo sets."""
    overlaps = _build_baskets(raw_repos).overlaps(MIN_SHARED_REPOS)
    pairs = overlaps.select(
        col("item_a").alias("tag"),
        col("item_b").alias("related_tag"),
        col("together").alias("shared_repos"),
        (col("together") / col("either")).alias("jaccard"),
    )
    related = symmetrize_pairs(pairs, "tag", "related_tag")
    order = [desc("jaccard"), "related_tag"]
    ranked = top_per_key(related, ["tag"], order, top_k, "related_rank")
    return ranked.select(
        "tag", "related_rank", "related_tag", "shared_repos", "jaccard"
    )


def topic_pagerank(
    raw_repos: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each tag's PageRank, with edges weighted by the number of shared repos."""
    baskets = _build_baskets(raw_repos)
    scores = graph.pagerank(
        _build_nodes(baskets), _build_edges(baskets.pairs()), iterations, damping
    )
    return scores.withColumnRenamed("node", "tag")


def topic_clusters(raw_repos: DataFrame, min_jaccard: float = 0.2) -> DataFrame:
    """Cluster tags into connected components, linking related tags that meet `min_jaccard`."""
    baskets = _build_baskets(raw_repos)
    similar_pairs = baskets.overlaps(MIN_SHARED_REPOS).filter(
        col("together") / col("either") >= min_jaccard
    )
    components = graph.connected_components(
        _build_nodes(baskets), _build_edges(similar_pairs)
    )
    return components.toDF("tag", "cluster_tag", "cluster_size")


def discovery_hops(raw_repos: DataFrame, start_tag: str) -> DataFrame:
    """Return every tag reachable from `start_tag` through related tags, with its hop count."""
    baskets = _build_baskets(raw_repos)
    start = _build_nodes(baskets).filter(col("node") == lit(start_tag))
    reachable = graph.breadth_first_search(
        start, _build_edges(baskets.pairs(MIN_SHARED_REPOS))
    )
    return reachable.toDF("tag", "hops", "via_tag")


def similar_repos(
    raw_repos: DataFrame, top_k: int = 5, min_jaccard: float = 0.6, min_tags: int = 3
) -> DataFrame:
    """Find each current repo's nearest neighbours by Jaccard similarity of their tags."""
    tag_sets = repo_tags(raw_repos).filter(size("tags") >= min_tags).toDF("id", "items")
    neighbours = find_nearest_sets(tag_sets, top_k, min_jaccard)
    return neighbours.toDF("repo_id", "similar_repo_id", "jaccard")
