"""Tables updated incrementally from each batch. The history is read only for the initial build."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapmart.jobs.daily import LOAD_LEDGER
from snapmart.jobs.load import quarantine
from snapmart.operators.keyed import filter_by_keys
from snapmart.plans import upserts
from snapmart.plans.quality import REQUIRED_COLUMNS
from snapmart.plans.staging import latest_repos
from snapmart.runtime import materialize, run_concurrently
from snapmart.sources.files import Records
from snapmart.sources.warehouse import KEYS, LANGUAGES, REPOS, Warehouse

log = logging.getLogger(__name__)

CURRENT_REPOS = "current_repos"
LANGUAGE_TOTALS = "language_totals"

_FACT_BUILDERS = {REPOS: upserts.repo_facts, LANGUAGES: upserts.language_facts}


def _get_pending_batch_ids(
    incoming: Iterable[DataFrame], finished: Records
) -> list[int]:
    ids_df = reduce(
        DataFrame.union, (df.select("batch_id") for df in incoming)
    ).distinct()
    return sorted(
        {row.batch_id for row in ids_df.collect()} - set(map(int, finished.names()))
    )


def _get_valid_rows(name: str, incoming: DataFrame, batch_id: int) -> DataFrame:
    batch_df = incoming.filter(col("batch_id") == batch_id)
    return batch_df.dropna(subset=sorted({*REQUIRED_COLUMNS[name], "snapshot_at"}))


def warn_about_untracked_loads(warehouse: Warehouse) -> None:
    """Warn about responses loaded after the initial build, as these tables only ingest batches."""
    ledger = warehouse.records(LOAD_LEDGER)
    state = warehouse.records("ledgers/state")
    if "first_build" not in state:
        state.add("first_build", {"next_load": ledger.next_number()})
    load_ids = range(state.get("first_build")["next_load"], ledger.next_number())
    if missing_dates := sorted(
        {day for load_id in load_ids for day in ledger.get(load_id)["dates"]}
    ):
        log.warning(
            "the merged tables lack the responses loaded for %s",
            ", ".join(missing_dates),
        )


def merge_current_repos(
    warehouse: Warehouse, raw_repos: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Upsert pending batches into the current repos table and return it.

    Rows that fail a not-null check are quarantined instead.
    """
    table = warehouse.upserted(f"state/{CURRENT_REPOS}", upserts.merge_repo_versions)
    finished = warehouse.records(f"ledgers/{CURRENT_REPOS}")

    def bootstrap_from_history() -> None:
        if not table.exists():
            table.upsert(
                upserts.to_repo_versions(
                    upserts.to_incoming_schema(latest_repos(raw_repos))
                )
            )

    pending_ids, *_ = run_concurrently(
        warehouse.spark,
        lambda: _get_pending_batch_ids([incoming], finished),
        lambda: quarantine(warehouse, CURRENT_REPOS, incoming, REQUIRED_COLUMNS[REPOS]),
        bootstrap_from_history,
    )
    for batch_id in pending_ids:
        table.upsert(
            upserts.to_repo_versions(_get_valid_rows(REPOS, incoming, batch_id))
        )
        finished.add(batch_id, {"batch_id": batch_id})
    return upserts.with_change_type(table.read())


class LanguageTotals:
    """Incrementally maintained per-language totals that match a full rebuild after every batch.

    Also stores the current facts for each repo and each (repo, language) pair. Facts superseded by
    a batch are retained until the batch is marked finished, so a retried batch is compared against
    the same state as its first attempt.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        prefix = f"state/{LANGUAGE_TOTALS}"
        self._spark = warehouse.spark
        self._sums = warehouse.table(f"{prefix}/sums", "batch_id")
        self._facts = {
            name: warehouse.upserted(
                f"{prefix}/{name}", partial(upserts.winning_facts, keys=keys)
            )
            for name, keys in KEYS.items()
        }
        self._started = warehouse.records(f"ledgers/{LANGUAGE_TOTALS}/started")
        self._finished = warehouse.records(f"ledgers/{LANGUAGE_TOTALS}/finished")

    def update(
        self, history: Mapping[str, DataFrame], incoming: Mapping[str, DataFrame]
    ) -> None:
        """Apply pending batches in ascending `batch_id` order."""
        self._sums.create(upserts.LANGUAGE_SUMS)
        pending_ids, *_ = run_concurrently(
            self._spark,
            partial(_get_pending_batch_ids, incoming.values(), self._finished),
            *[partial(self._first_build, name, df) for name, df in history.items()],
        )
        if not pending_ids:
            return
        pending_dfs = (
            df.filter(col("batch_id").isin(pending_ids)) for df in incoming.values()
        )
        existing = self._facts_about(
            reduce(DataFrame.union, (df.select("repo_id") for df in pending_dfs))
        )
        for batch_id in pending_ids:
            updates = {
                name: _FACT_BUILDERS[name](
                    _get_valid_rows(name, incoming[name], batch_id)
                )
                for name in existing
            }
            self._start(batch_id)
            self._apply(batch_id, existing, updates)
            self._finished.add(batch_id, {"batch_id": batch_id})
            existing = {
                name: df.unionByName(updates[name]) for name, df in existing.items()
            }
        run_concurrently(self._spark, *[table.fold for table in self._facts.values()])

    def read(self) -> DataFrame:
        """Return the totals as of each finished batch."""
        return upserts.compute_language_metrics(self._sums.read(self._finished.names()))

    def _first_build(self, name: str, df: DataFrame) -> None:
        if not self._facts[name].exists():
            self._facts[name].upsert(
                _FACT_BUILDERS[name](upserts.to_incoming_schema(df))
            )

    def _start(self, batch_id: int) -> None:
        latest_id = self._started.last_number()
        if latest_id is not None and batch_id < latest_id:
            raise ValueError(
                f"batch {batch_id} came after the totals of batch {latest_id}"
            )
        if batch_id != latest_id:
            self._started.add(batch_id, {"batch_id": batch_id})

    def _facts_about(self, repo_ids: DataFrame) -> dict[str, DataFrame]:
        """Return the stored facts for `repo_ids`, materialized once for reuse across batches."""

        def load_facts(name: str) -> DataFrame:
            return materialize(
                filter_by_keys(self._facts[name].versions(), repo_ids, "repo_id")
            )

        return dict(
            zip(
                KEYS,
                run_concurrently(
                    self._spark, *[partial(load_facts, name) for name in KEYS]
                ),
            )
        )

    def _apply(
        self,
        batch_id: int,
        existing: Mapping[str, DataFrame],
        updates: Mapping[str, DataFrame],
    ) -> None:
        def exclude_batch(facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
            is_earlier = ~col("batch_id").eqNullSafe(batch_id)
            return {name: df.filter(is_earlier) for name, df in facts.items()}

        if (previous_id := self._finished.last_number()) is None:
            all_facts = {name: table.versions() for name, table in self._facts.items()}
            previous_sums = upserts.compute_language_sums(exclude_batch(all_facts))
        else:
            previous_sums = self._sums.read([previous_id])
        new_sums = upserts.update_language_sums(
            previous_sums, exclude_batch(existing), updates
        )
        run_concurrently(
            self._spark,
            partial(
                self._sums.replace,
                new_sums.withColumn("batch_id", lit(batch_id)),
                shuffle=False,
            ),
            *[partial(table.add, updates[name]) for name, table in self._facts.items()],
        )
