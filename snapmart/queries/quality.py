"""Data quality checks for the history tables and incoming batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.plans import quality
from snapmart.queries import REPORTING_DATE
from snapmart.sources.inputs import INCOMING, read_languages, read_repos, read_table


def source_not_null_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven not-null checks on both the history tables and incoming batches.

    `snapmart.plans.quality.all_passed` reduces the result to a pass/fail that can block a build.
    """
    return quality.run_not_null_checks(
        (table, read_table(spark, folder, table), required_cols)
        for history_table, required_cols in quality.REQUIRED_COLUMNS.items()
        for table in (history_table, INCOMING[history_table])
    )


def raw_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each date for duplicate loads, orphaned language rows and missing or invalid breakdowns."""
    return quality.audit_history(
        read_repos(spark, folder), read_languages(spark, folder)
    )


def snapshot_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count repos per date and flag missing runs or unusually low volume."""
    return quality.check_daily_volume(read_repos(spark, folder))


def mart_freshness_by_topic(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report active repo freshness by topic, since repos no longer found keep their last row."""
    return quality.freshness_by_topic(read_repos(spark, folder), as_of)
