"""Load rows into the two history tables. Date partitions are overwritten, never appended to."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from snapmart.plans.loading import (
    batch_sizes,
    is_clustered_by_date,
    latest_load_per_day,
)
from snapmart.plans.quality import has_any_null, null_columns
from snapmart.runtime import run_concurrently
from snapmart.schemas import LONG, STRING, struct
from snapmart.sources.warehouse import LANGUAGES, REPOS, Warehouse, with_date_partition

log = logging.getLogger(__name__)

STARTED_STEPS = "ledgers/backlog/started"
FINISHED_STEPS = "ledgers/backlog/finished"

_STEP_SCHEMA = struct(batch_id=LONG, table=STRING, loaded=LONG, removed=LONG)


def import_history(warehouse: Warehouse, history: Mapping[str, DataFrame]) -> None:
    """Import external history as is, overwriting the date partitions it covers.

    Input that is already clustered by date is copied without a shuffle.
    """

    def copy_table(name: str, df: DataFrame) -> None:
        warehouse.raw(name).replace(
            with_date_partition(df), shuffle=not is_clustered_by_date(df)
        )

    run_concurrently(
        warehouse.spark, *[partial(copy_table, *table) for table in history.items()]
    )


def quarantine(
    warehouse: Warehouse, name: str, incoming: DataFrame, required: Sequence[str]
) -> None:
    """Quarantine rows with nulls in `required` columns by batch, adding `null_columns` to each."""
    invalid_df = incoming.filter(has_any_null(required)).withColumn(
        "null_columns", null_columns(required)
    )
    table = warehouse.table(f"quarantine/{name}", "batch_id")
    result = table.replace(invalid_df)
    if result.rows:
        log.warning("%d rows were set aside: %s", result.rows, table.path)


def _quarantine_undated(warehouse: Warehouse, name: str, incoming: DataFrame) -> None:
    quarantine(warehouse, name, incoming, ["snapshot_at"])


def load_batches(warehouse: Warehouse, name: str, incoming: DataFrame) -> DataFrame:
    """Load all pending batches into one history table in a single write.

    Returns the published per-batch load report.
    """
    report_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(f"reports/batches/{name}", batch_sizes(incoming)),
        lambda: warehouse.raw(name).replace(latest_load_per_day(incoming, "batch_id")),
        lambda: _quarantine_undated(warehouse, name, incoming),
    )
    return report_df


def load_backlog(
    warehouse: Warehouse,
    incoming: Mapping[str, DataFrame],
    max_steps: int | None = None,
) -> int:
    """Load batches sequentially into both history tables, resuming after the last completed step.

    A step loads one batch into one table. The job stops after `max_steps` so that it can fit in a
    maintenance window, and returns the number of remaining steps.
    """
    names = list(incoming)
    size_rows = run_concurrently(
        warehouse.spark, *[batch_sizes(incoming[n]).collect for n in names]
    )
    stats = {
        (row.batch_id, name): row
        for name, rows in zip(names, size_rows)
        for row in rows
    }
    run_concurrently(
        warehouse.spark,
        *[partial(_quarantine_undated, warehouse, n, incoming[n]) for n in names],
    )

    finished = set(warehouse.records(FINISHED_STEPS).names())
    steps = [
        (batch_id, name) for batch_id in sorted({b for b, _ in stats}) for name in names
    ]
    pending_steps = [step for step in steps if _step_name(*step) not in finished]
    steps_to_run = pending_steps[:max_steps]
    for batch_id, name in steps_to_run:
        _load_step(
            warehouse, batch_id, name, incoming[name], stats.get((batch_id, name))
        )
    return len(pending_steps) - len(steps_to_run)


def _step_name(batch_id: int, name: str) -> str:
    return f"{batch_id}-{name}"


def _load_step(
    warehouse: Warehouse,
    batch_id: int,
    name: str,
    incoming: DataFrame,
    stats: Row | None,
) -> None:
    """Load one batch into one table.

    The number of rows to be overwritten is recorded before the write. A retried step reuses that
    count, so it never counts rows from its own earlier attempt as removed.
    """
    step = _step_name(batch_id, name)
    table = warehouse.raw(name)
    n_loaded = stats.rows_loaded if stats else 0
    started = warehouse.records(STARTED_STEPS)
    if step not in started:
        started.add(
            step, {"removed": table.read(stats.dates).count() if n_loaded else 0}
        )
    if n_loaded:
        batch_df = incoming.filter(col("batch_id") == batch_id).dropna(
            subset="snapshot_at"
        )
        table.replace(with_date_partition(batch_df))
    counts = {
        "batch_id": batch_id,
        "table": name,
        "loaded": n_loaded,
        **started.get(step),
    }
    warehouse.records(FINISHED_STEPS).add(step, counts)
    log.info(
        "batch %(batch_id)d, %(table)s: %(loaded)d rows loaded, %(removed)d removed",
        counts,
    )


def backlog_report(warehouse: Warehouse) -> DataFrame:
    """Return the loaded and removed row counts for each batch that completed for both tables."""
    aggs = [
        F.sum(when(col("table") == name, col(metric))).alias(f"{label}_{metric}")
        for metric in ("loaded", "removed")
        for label, name in (("repos", REPOS), ("languages", LANGUAGES))
    ]
    return (
        warehouse.records(FINISHED_STEPS)
        .table(_STEP_SCHEMA)
        .groupBy("batch_id")
        .agg(*aggs)
        .dropna()
    )
