"""End-to-end ELT jobs: load, transform and export."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs import daily, dashboard, transform
from snapmart.jobs.load import import_history
from snapmart.operators.stacking import count_rows_per_table, union_with_label
from snapmart.plans.loading import daily_totals
from snapmart.plans.marts import TRENDING_REPOS
from snapmart.queries import REPORTING_DATE
from snapmart.sources.inputs import read_history, read_responses
from snapmart.sources.warehouse import LANGUAGES, REPOS, Warehouse

# Default as-of date for the marts built by the daily job.
RUN_DATE = date(2025, 3, 18)


def daily_elt_run(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Import the history, run the full daily job and return the repo mart's key metrics."""
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, read_history(spark, folder))
    daily.run(warehouse, *read_responses(spark, folder), as_of)
    mart = warehouse.released(transform.MARTS).current().read(TRENDING_REPOS)
    return mart.select(
        "repo_id",
        "full_name",
        "source_topic",
        "stars",
        "snapshot_at",
        "popularity_tier",
        "language_count",
        "stars_per_day",
    )


def extract_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw API responses into the history and return daily totals for both tables."""
    warehouse = Warehouse.scratch(spark)
    import_history(warehouse, read_history(spark, folder))
    summary = daily.extract_and_load(warehouse, *read_responses(spark, folder))
    totals = {
        table: daily_totals(
            warehouse.raw(table).read(), value_col, summary.dates[table]
        )
        for table, value_col in ((REPOS, "stars"), (LANGUAGES, "bytes"))
    }
    return union_with_label(totals, "table_name")


def transform_build(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Validate the history, build staging views and marts, and return test and model results."""
    warehouse = Warehouse.scratch(spark)
    with suppress(transform.SourceCheckError):
        transform.build(warehouse, as_of, read_history(spark, folder))
    return transform.read_last_build(warehouse)


def dashboard_refresh(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Export both marts and the eight dashboard datasets, and return their row counts."""
    staging = transform.staging_models(read_history(spark, folder), as_of)
    marts = transform.mart_models(transform.materialize_models(spark, staging))
    export = dashboard.refresh(Warehouse.scratch(spark), marts)
    return count_rows_per_table(export.tables(), "dataset")
