"""Archive tables derived from the full history. The history tables are never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapmart.plans import history
from snapmart.sources.warehouse import DATE_COLUMN, Warehouse

COMPACTED = "archive/compacted"
REPO_VERSIONS = "archive/repo_versions"
WEEKLY_TRENDING_REPOS = "archive/weekly_trending_repos"


def compact_history(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write and return a history table deduplicated to one row per key and date.

    Only the date partitions in `df` are overwritten, so a long history can be compacted in chunks.
    """
    table = warehouse.table(f"{COMPACTED}/{name}", DATE_COLUMN)
    table.replace(history.compacted(df, name), shuffle=False)
    return table.read()


def store_versions(warehouse: Warehouse, raw_repos: DataFrame) -> DataFrame:
    """Publish and return the validity periods of each repo's attributes (SCD Type 2)."""
    return warehouse.publish(REPO_VERSIONS, history.attribute_history(raw_repos))


def backfill_trending_repos(
    warehouse: Warehouse, raw_repos: DataFrame, raw_languages: DataFrame
) -> DataFrame:
    """Publish and return the repo mart's main metrics as of every past Sunday."""
    weekly_df = history.weekly_trending_repos(raw_repos, raw_languages)
    return warehouse.publish(WEEKLY_TRENDING_REPOS, weekly_df)
