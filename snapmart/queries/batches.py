"""Queries that load and merge pending batches of extracted data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs import incremental, load
from snapmart.operators.stacking import union_with_label
from snapmart.plans.loading import preview_load
from snapmart.sources.inputs import (
    INCOMING,
    read_table_with_date,
    read_history,
    read_incoming,
    read_repos,
    read_table,
)
from snapmart.sources.warehouse import DATE_COLUMN, LANGUAGES, REPOS, Warehouse


def _load_and_read_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load.import_history(warehouse, {name: read_table(spark, folder, name)})
    load.load_batches(warehouse, name, read_table(spark, folder, INCOMING[name]))
    return warehouse.raw(name).read()


def batch_load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview how the pending batches would change each date partition, without writing."""
    previews = {
        name: preview_load(
            read_table_with_date(spark, folder, name, "snapshot_at", DATE_COLUMN),
            pending,
        )
        for name, pending in read_incoming(spark, folder).items()
    }
    return union_with_label(previews, "table_name")


def load_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repo history after each pending batch overwrites its date partitions."""
    return _load_and_read_history(spark, folder, REPOS)


def load_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the language history after each pending batch overwrites its date partitions."""
    return _load_and_read_history(spark, folder, LANGUAGES)


def resume_interrupted_load(
    spark: SparkSession, folder: str, stop_after: int = 1
) -> DataFrame:
    """Interrupt and resume a backlog load, then report what each batch loaded and removed.

    The first run stops after `stop_after` steps; an odd value stops it between a batch's tables.
    """
    warehouse = Warehouse.scratch(spark)
    load.import_history(warehouse, read_history(spark, folder))
    incoming = read_incoming(spark, folder)
    if load.load_backlog(warehouse, incoming, max_steps=stop_after):
        load.load_backlog(warehouse, incoming)
    return load.backlog_report(warehouse)


def merge_current_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the pending batches sequentially and return the latest state of every repo."""
    incoming = read_table(spark, folder, INCOMING[REPOS])
    warehouse = Warehouse.scratch(spark)
    return incremental.merge_current_repos(
        warehouse, read_repos(spark, folder), incoming
    )


def incremental_language_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the language totals after each pending batch without rescanning the history."""
    totals = incremental.LanguageTotals(Warehouse.scratch(spark))
    totals.update(read_history(spark, folder), read_incoming(spark, folder))
    return totals.read()
