"""Streaming jobs over incoming code host API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from snapmart.functions.dates import epoch_hours
from snapmart.jobs.extract import SEARCH_REJECTS
from snapmart.operators.keyed import deduplicate_by_key
from snapmart.plans import extract
from snapmart.runtime import discard_materialized, materialize, run_concurrently
from snapmart.schemas import RAW_REPOS
from snapmart.sources.inputs import LOOKUPS, SEARCHES
from snapmart.sources.responses import parse_search_items
from snapmart.sources.tables import UpsertTable
from snapmart.streaming.live import LiveTable

_HOUR_COLUMN = "hour_number"


class SearchIngest(LiveTable):
    """Ingest raw repo rows from search responses without waiting for their run to finish.

    Invalid responses and items are quarantined individually and do not fail the run.
    """

    name = "search_ingest"
    inputs = (SEARCHES,)

    def select(self, searches_df: DataFrame) -> DataFrame:
        return searches_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def quarantine_rejects() -> None:
            rejected_df = materialize(extract.rejects(items_df))
            self._quarantine.upsert(extract.with_response_bodies(rejected_df, batch_df))
            discard_materialized(rejected_df)

        items_df = materialize(parse_search_items(batch_df))
        run_concurrently(
            self.store.spark, lambda: self._repos.upsert(items_df), quarantine_rejects
        )
        discard_materialized(items_df)

    def read(self) -> DataFrame:
        return self._repos.read().select(*RAW_REPOS.names)

    def rejects(self) -> DataFrame:
        """Return fully or partially quarantined responses with their rejects and bodies."""
        return self._quarantine.read()

    @property
    def _repos(self) -> UpsertTable:
        return self.store.upserted("sightings", extract.first_items)

    @property
    def _quarantine(self) -> UpsertTable:
        return self.store.upserted(
            SEARCH_REJECTS, lambda df: deduplicate_by_key(df, ["response_id"])
        )


class RequestHealth(LiveTable):
    """Rate limit, failure and retry metrics for both fetchers in ten-minute windows.

    A redelivered response keeps its original timestamp, so duplicates share an hourly partition.
    """

    name = "request_health"
    inputs = (SEARCHES, LOOKUPS)

    def select(self, searches_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
        columns = ["response_id", "fetched_at", "attempt", "status", "retry_after"]
        attempts_df = searches_df.select(
            lit("search").alias("endpoint"), *columns
        ).unionByName(lookups_df.select(lit("languages").alias("endpoint"), *columns))
        return attempts_df.withColumn(_HOUR_COLUMN, epoch_hours("fetched_at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        attempt_log = self.store.table("tries", _HOUR_COLUMN)
        windows_df = extract.request_health(
            attempt_log.read(attempt_log.append(batch_df).partitions)
        )
        hour = epoch_hours("window_start")
        self.store.table("windows", _HOUR_COLUMN).replace(
            windows_df.withColumn(_HOUR_COLUMN, hour)
        )

    def read(self) -> DataFrame:
        return self.store.table("windows", _HOUR_COLUMN).read().drop(_HOUR_COLUMN)
