"""Extract raw rows from landed responses and report failed runs, rejects and skipped lookups."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapmart.plans import extract
from snapmart.runtime import materialize, run_concurrently
from snapmart.sources.responses import parse_language_responses, parse_search_items
from snapmart.sources.tables import PartitionedTable
from snapmart.sources.warehouse import RUN_COLUMN, Warehouse, with_run_partition

log = logging.getLogger(__name__)

FAILED_RUNS = "reports/failed_runs"
LANGUAGE_SKIPS = "reports/language_skips"
SEARCH_REJECTS = "quarantine/search_rejects"


class ExtractionResult(NamedTuple):
    """Raw rows ready to load, with counts of failed runs and skipped language lookups."""

    repos: DataFrame
    languages: DataFrame
    failed_runs: int
    skipped_lookups: int


def quarantine_rejects(
    warehouse: Warehouse, searches: DataFrame, items: DataFrame
) -> PartitionedTable:
    """Quarantine responses with rejected `items`, including the raw body, partitioned by run."""
    rejected_df = extract.with_response_bodies(
        materialize(extract.rejects(items)), searches
    )
    quarantine = warehouse.table(SEARCH_REJECTS, RUN_COLUMN)
    quarantine.replace(with_run_partition(rejected_df, "run_at"))
    return quarantine


def extract_repos(warehouse: Warehouse, searches: DataFrame) -> tuple[DataFrame, int]:
    """Return the repos from runs whose searches pass validation, and the number of failed runs."""
    items = materialize(parse_search_items(searches))
    failed_df = extract.validate_runs(items).filter(~col("passed"))
    n_failed, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_error_report(
            warehouse, FAILED_RUNS, failed_df, "runs failed and yield nothing"
        ),
        lambda: quarantine_rejects(warehouse, searches, items),
    )
    return (
        extract.extract_valid_run_repos(
            items, warehouse.published(FAILED_RUNS), n_failed
        ),
        n_failed,
    )


def extract_all(
    warehouse: Warehouse, searches: DataFrame, lookups: DataFrame
) -> ExtractionResult:
    """Extract repos and their languages. Repos without a valid lookup are reported as skipped."""

    def materialize_repos() -> tuple[DataFrame, int]:
        extracted_df, n_failed = extract_repos(warehouse, searches)
        return materialize(extracted_df), n_failed

    (repos_df, n_failed), attempts_df = run_concurrently(
        warehouse.spark,
        materialize_repos,
        lambda: materialize(parse_language_responses(lookups)),
    )
    skipped_df = extract.find_skipped_lookups(repos_df, attempts_df)
    languages_df, n_skipped = run_concurrently(
        warehouse.spark,
        lambda: materialize(extract.language_rows(repos_df, attempts_df)),
        lambda: _write_error_report(
            warehouse, LANGUAGE_SKIPS, skipped_df, "repos got no languages"
        ),
    )
    return ExtractionResult(repos_df, languages_df, n_failed, n_skipped)


def _write_error_report(
    warehouse: Warehouse, name: str, df: DataFrame, message: str
) -> int:
    count = warehouse.publish(name, df).count()
    if count:
        log.warning("%d %s: %s", count, message, warehouse.path(name))
    return count
