"""Ecosystem-wide queries: owners, tags, similar repos and approximate historical metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans import ecosystem, growth, sketches, tags
from snapmart.plans.reports import DEFAULT_TOPIC
from snapmart.sources.inputs import read_repos


def owner_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all owners by the stars of their active repos and measure star concentration."""
    return ecosystem.owner_leaderboard(read_repos(spark, folder))


def ecosystem_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics for every combination of topic, primary language and tier."""
    return ecosystem.rollup(read_repos(spark, folder))


def engagement_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a weighted sample of stars-versus-forks points that retains rare languages."""
    return ecosystem.engagement_sample(read_repos(spark, folder), seed)


def topic_traction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly star gains per tag with a week-over-week comparison."""
    return growth.topic_traction(read_repos(spark, folder))


def related_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tag's top five co-occurring tags by Jaccard similarity."""
    return tags.related_topics(read_repos(spark, folder))


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph of active repos."""
    return tags.topic_pagerank(read_repos(spark, folder))


def topic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tags linked by frequent co-occurrence, either directly or transitively."""
    return tags.topic_clusters(read_repos(spark, folder))


def topic_discovery_hops(
    spark: SparkSession, folder: str, start_tag: str = DEFAULT_TOPIC
) -> DataFrame:
    """Return every tag reachable from `start_tag`, with its hop count."""
    return tags.discovery_hops(read_repos(spark, folder), start_tag)


def similar_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Find up to five similar repos for each active repo, by Jaccard similarity of their tags."""
    return tags.similar_repos(read_repos(spark, folder))


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct repos and owners per topic over a trailing seven-day window."""
    return sketches.rolling_reach(read_repos(spark, folder))


def approx_star_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate star quantiles per date to check whether the tier thresholds still fit."""
    return sketches.star_quantiles(read_repos(spark, folder))


def approx_frequent_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent tags in the full history without counting every rare tag."""
    return sketches.frequent_tags(read_repos(spark, folder))
