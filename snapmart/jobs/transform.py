"""Validate the history tables and rebuild the marts from them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit
from pyspark.sql.types import ArrayType

from snapmart.jobs.digest import read_history_with_digests
from snapmart.operators.stacking import count_rows_per_table
from snapmart.plans import marts, quality, staging
from snapmart.runtime import materialize, run_concurrently
from snapmart.schemas import LONG, STRING, struct
from snapmart.sources.warehouse import LANGUAGES, REPOS, Warehouse

MARTS = "marts"
BUILD_LEDGER = "ledgers/builds"
STG_REPOS = "stg_repos"
STG_LANGUAGES = "stg_languages"

# Source history table for each staging model.
_SOURCES = {STG_REPOS: REPOS, STG_LANGUAGES: LANGUAGES}
_MODELS = (*_SOURCES, marts.TRENDING_REPOS, marts.LANGUAGE_TRENDS)

_NODE_SCHEMA = struct(node=STRING, kind=STRING, status=STRING, row_count=LONG)
_BUILD_SCHEMA = struct(build=LONG, nodes=ArrayType(_NODE_SCHEMA))


class NodeResult(NamedTuple):
    """Result of a test or model. `row_count` is failing rows for a test, total rows for a model."""

    node: str
    kind: str
    status: str
    row_count: int | None


class SourceCheckError(RuntimeError):
    """Raised when a history table fails a source check. The marts are left unchanged."""

    def __init__(self, nodes: Sequence[NodeResult]) -> None:
        failed = [f"{n.node} ({n.row_count} rows)" for n in nodes if n.status == "fail"]
        super().__init__(f"source checks failed: {', '.join(failed)}")


def staging_models(
    history: Mapping[str, DataFrame], as_of: date
) -> dict[str, DataFrame]:
    """Return both staging models, keyed by name."""
    return {
        STG_REPOS: staging.stg_repos(history[REPOS], as_of),
        STG_LANGUAGES: staging.stg_languages(history[LANGUAGES]),
    }


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame in `tables` as a temporary view named after its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def materialize_models(
    spark: SparkSession, models: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize the staging models so that both marts share a single scan of the history."""
    # Drop the repo name from language rows: it dominates their size and the marts never read it.
    pruned_dfs = [
        df.drop("full_name") if n == STG_LANGUAGES else df for n, df in models.items()
    ]
    materialized_dfs = run_concurrently(
        spark, *[partial(materialize, df) for df in pruned_dfs]
    )
    return dict(zip(models, materialized_dfs))


def mart_models(staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return both mart models, keyed by name."""
    repos_df = staged[STG_REPOS]
    languages_df = staged[STG_LANGUAGES]
    return {
        marts.TRENDING_REPOS: marts.trending_repos(repos_df, languages_df),
        marts.LANGUAGE_TRENDS: marts.language_trends(repos_df, languages_df),
    }


def build(
    warehouse: Warehouse, as_of: date, history: Mapping[str, DataFrame] | None = None
) -> list[NodeResult]:
    """Run the source checks, register the staging views and publish both marts together.

    `history` defaults to the warehouse's history tables. If a check fails, models downstream of the
    failing table are skipped, the existing marts are retained, and `SourceCheckError` is raised.
    """
    history = history or read_history_with_digests(warehouse)
    sources = [
        (name, df, quality.REQUIRED_COLUMNS[name]) for name, df in history.items()
    ]
    checks = quality.run_not_null_checks(sources).collect()
    failed_tables = {check.table_name for check in checks if not check.passed}

    models = staging_models(history, as_of)
    views = {
        name: df for name, df in models.items() if _SOURCES[name] not in failed_tables
    }
    register_temp_views(views)
    built_models = materialize_models(warehouse.spark, views)
    if not failed_tables:
        built_models |= (
            warehouse.released(MARTS).publish(mart_models(built_models)).tables()
        )
    row_counts = (
        dict(count_rows_per_table(built_models, "node").collect())
        if built_models
        else {}
    )

    nodes = [
        NodeResult(
            f"not_null_{table}_{column}", "test", "pass" if passed else "fail", failures
        )
        for table, column, _, failures, passed in checks
    ] + [
        NodeResult(
            name,
            "model",
            "built" if name in row_counts else "skipped",
            row_counts.get(name),
        )
        for name in _MODELS
    ]
    ledger = warehouse.records(BUILD_LEDGER)
    build_number = ledger.next_number()
    ledger.add(
        build_number,
        {"build": build_number, "nodes": [node._asdict() for node in nodes]},
    )
    if failed_tables:
        raise SourceCheckError(nodes)
    return nodes


def read_last_build(warehouse: Warehouse) -> DataFrame:
    """Return the result of each test and model in the latest build, even if that build failed."""
    ledger = warehouse.records(BUILD_LEDGER)
    latest_df = ledger.table(_BUILD_SCHEMA).filter(
        col("build") == lit(ledger.last_number())
    )
    return latest_df.select(inline("nodes"))
