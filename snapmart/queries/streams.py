"""Streaming jobs that run until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.sources.warehouse import Warehouse
from snapmart.streaming import responses, snapshots


def stream_search_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest search responses as they arrive, without waiting for their run to complete."""
    repos = responses.SearchIngest(Warehouse.scratch(spark)).follow(folder)
    return repos.select(
        "snapshot_at",
        "repo_id",
        "full_name",
        "stars",
        "is_archived",
        "pushed_at",
        "source_topic",
    )


def stream_request_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor rate limits and failures for both fetchers in ten-minute windows."""
    return responses.RequestHealth(Warehouse.scratch(spark)).follow(folder)


def stream_current_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Update the active repos table as snapshot rows arrive."""
    return snapshots.CurrentRepos(Warehouse.scratch(spark)).follow(folder)


def stream_daily_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily repo and star totals per topic, handling reruns and late-arriving data."""
    return snapshots.DailyTopicTotals(Warehouse.scratch(spark)).follow(folder)


def stream_star_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert as soon as a snapshot shows a spike in a repo's stars."""
    return snapshots.StarSpikes(Warehouse.scratch(spark)).follow(folder)


def stream_repo_language_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join streaming repo snapshots to the language rows fetched shortly after them."""
    return snapshots.RepoLanguageJoin(Warehouse.scratch(spark)).follow(folder)
