"""The daily job, from landed responses to the marts.

Every step overwrites its output instead of appending, so an interrupted job can be recovered by
rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from snapmart.jobs import digest, transform
from snapmart.jobs.extract import extract_all
from snapmart.plans.loading import latest_load_per_day
from snapmart.runtime import run_concurrently
from snapmart.sources.tables import WriteResult
from snapmart.sources.warehouse import LANGUAGES, REPOS, Warehouse

log = logging.getLogger(__name__)

LOAD_LEDGER = "ledgers/loads"


@dataclass(frozen=True)
class LoadSummary:
    """Loaded, failed and skipped counts, plus the date partitions overwritten in each table."""

    repos_loaded: int
    languages_loaded: int
    failed_runs: int
    skipped_lookups: int
    dates: Mapping[str, list[date]]

    def __str__(self) -> str:
        return (
            f"repos_loaded={self.repos_loaded} languages_loaded={self.languages_loaded} "
            f"failed_runs={self.failed_runs} skipped_lookups={self.skipped_lookups}"
        )


def extract_and_load(
    warehouse: Warehouse, searches: DataFrame, lookups: DataFrame
) -> LoadSummary:
    """Load landed search and language responses into the history tables.

    Each date partition is overwritten by that date's latest run with rows for the table. If all of
    a run's language lookups failed, the language rows from an earlier run are therefore retained.
    """

    def load(name: str, df: DataFrame) -> WriteResult:
        return warehouse.raw(name).replace(latest_load_per_day(df, "snapshot_at"))

    result = extract_all(warehouse, searches, lookups)
    repos, languages = run_concurrently(
        warehouse.spark,
        lambda: load(REPOS, result.repos),
        lambda: load(LANGUAGES, result.languages),
    )
    log.info("repos_loaded=%d languages_loaded=%d", repos.rows, languages.rows)
    dates = {REPOS: sorted(repos.partitions), LANGUAGES: sorted(languages.partitions)}
    ledger = warehouse.records(LOAD_LEDGER)
    ledger.add(
        ledger.next_number(), {"dates": [day.isoformat() for day in dates[REPOS]]}
    )
    return LoadSummary(
        repos.rows, languages.rows, result.failed_runs, result.skipped_lookups, dates
    )


def run(
    warehouse: Warehouse, searches: DataFrame, lookups: DataFrame, as_of: date
) -> LoadSummary:
    """Load the landed responses, validate the history and rebuild the marts as of a date.

    Also extends the digest to cover settled dates, so a daily run scans only recent partitions.
    Raises `transform.SourceCheckError`, leaving the marts unchanged, if the history fails a check.
    """
    summary = extract_and_load(warehouse, searches, lookups)
    digest.update(warehouse, as_of - timedelta(digest.SETTLED_AFTER_DAYS))
    transform.build(warehouse, as_of)
    return summary
