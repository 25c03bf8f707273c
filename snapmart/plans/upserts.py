"""Upsert batches into latest-state tables and incrementally update the language totals.

The row with the latest `snapshot_at` is kept per key. Ties go to the highest `row_id`, with stored
rows (null `row_id`) ranked last. This makes the merge idempotent and independent of arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    desc_nulls_last,
    lit,
    max_by,
    when,
    zeroifnull,
)

from snapmart.functions.numbers import to_basis_points, mean_percentage
from snapmart.operators.keyed import first_per_key
from snapmart.plans.marts import MIN_REPOS
from snapmart.schemas import LONG, RAW_REPOS, STRING, struct
from snapmart.sources.warehouse import KEYS, LANGUAGES, REPOS

# Column aliases that distinguish the facts of the two history tables after the join.
_LABELS = {REPOS: "repo", LANGUAGES: "share"}
# Additive aggregates that support retraction. `sized` distinguishes 0 bytes from an unknown total.
_SUMS = ("repos", "bytes", "sized", "stars", "hundredths")
LANGUAGE_SUMS = struct(language=STRING, **dict.fromkeys(_SUMS, LONG), batch_id=LONG)


def _precedence() -> Column:
    return F.struct("snapshot_at", "row_id")


def to_incoming_schema(raw: DataFrame) -> DataFrame:
    """Conform history rows to the incoming schema by adding null `row_id` and `batch_id`."""
    return raw.withColumns(
        {name: lit(None).cast("long") for name in ("row_id", "batch_id")}
    )


def to_repo_versions(rows: DataFrame) -> DataFrame:
    """Convert stored or incoming repo rows to the latest-state table's schema."""
    in_history = col("batch_id").isNull().alias("in_history")
    return rows.select(*RAW_REPOS.names, "row_id", "batch_id", in_history)


def merge_repo_versions(versions: DataFrame) -> DataFrame:
    """Return each repo's latest version, flagging whether the repo exists in the history."""
    row = F.struct(*RAW_REPOS.names, "row_id", "batch_id")
    merged = versions.groupBy(*KEYS[REPOS]).agg(
        max_by(row, _precedence()).alias("winner"),
        bool_or("in_history").alias("in_history"),
    )
    return merged.select("winner.*", "in_history")


def with_change_type(merged: DataFrame) -> DataFrame:
    """Select the published latest-state columns and add each repo's `change_type`."""
    change = (
        when(~col("in_history"), "inserted")
        .when(col("batch_id").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return merged.select(
        *RAW_REPOS.names,
        col("batch_id").alias("last_batch_id"),
        change.alias("change_type"),
    )


def repo_facts(rows: DataFrame) -> DataFrame:
    """Project stored or incoming repo rows to the state needed for the language totals."""
    facts = F.struct("stars", "is_archived").alias("facts")
    return rows.select(*KEYS[REPOS], "snapshot_at", "row_id", "batch_id", facts)


def language_facts(rows: DataFrame) -> DataFrame:
    """Project stored or incoming language rows to the state needed for the language totals."""
    facts = F.struct("bytes", to_basis_points("pct").alias("hundredths")).alias("facts")
    return rows.select(*KEYS[LANGUAGES], "snapshot_at", "row_id", "batch_id", facts)


def winning_facts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest facts for each key, breaking ties by highest `row_id`."""
    return first_per_key(facts, keys, desc("snapshot_at"), desc_nulls_last("row_id"))


def _get_old_and_new_facts(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    combined = existing.withColumn("known", lit(True)).unionByName(
        batch, allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        max_by("facts", when(col("known"), _precedence())).alias(f"old_{label}"),
        max_by("facts", _precedence()).alias(f"new_{label}"),
    )


def _contribution(repo_col: str, share_col: str) -> list[Column]:
    """Return a repo-language pair's contribution to each sum, given its two facts columns."""
    is_included = ~col(f"{repo_col}.is_archived") & col(share_col).isNotNull()
    size_bytes = col(f"{share_col}.bytes")
    measures = (
        lit(1),
        size_bytes,
        size_bytes.isNotNull().cast("long"),
        col(f"{repo_col}.stars"),
        col(f"{share_col}.hundredths"),
    )
    return [zeroifnull(when(is_included, measure)) for measure in measures]


def _sum_by_language(rows: DataFrame, measures: Sequence[Column | str]) -> DataFrame:
    return rows.groupBy("language").agg(
        *[F.sum(m).alias(name) for name, m in zip(_SUMS, measures)]
    )


def compute_language_sums(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Fully recompute the per-language sums from the facts of both history tables."""
    repos, shares = (
        winning_facts(facts[name], KEYS[name]).select(
            *KEYS[name], col("facts").alias(label)
        )
        for name, label in _LABELS.items()
    )
    return _sum_by_language(
        shares.join(repos, "repo_id"), _contribution("repo", "share")
    )


def update_language_sums(
    sums: DataFrame, existing: Mapping[str, DataFrame], new: Mapping[str, DataFrame]
) -> DataFrame:
    """Update `sums` by retracting the affected repos' old contributions and adding the new ones."""
    affected_ids = (
        new[REPOS].select("repo_id").union(new[LANGUAGES].select("repo_id")).distinct()
    )
    repos, shares = (
        _get_old_and_new_facts(
            existing[name].join(affected_ids, "repo_id", "semi"),
            new[name],
            KEYS[name],
            label,
        )
        for name, label in _LABELS.items()
    )
    added = _contribution("new_repo", "new_share")
    removed = _contribution("old_repo", "old_share")
    deltas = shares.join(repos, "repo_id").select(
        "language",
        *[(after - before).alias(n) for n, after, before in zip(_SUMS, added, removed)],
    )
    return _sum_by_language(sums.select(*deltas.columns).unionByName(deltas), _SUMS)


def compute_language_metrics(sums: DataFrame, min_repos: int = MIN_REPOS) -> DataFrame:
    """Derive the published metrics per batch and language from the stored sums."""
    return sums.filter(col("repos") >= min_repos).select(
        "batch_id",
        "language",
        col("repos").alias("repo_count"),
        when(col("sized") > 0, col("bytes")).alias("total_bytes"),
        col("stars").alias("total_stars_in_repos"),
        mean_percentage(col("hundredths"), col("repos")).alias("avg_language_pct"),
    )
