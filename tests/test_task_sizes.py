"""Test that large histories scale past the session's eight partitions to keep task sizes bounded."""

import pytest

from snapmart.operators import skew
from snapmart.plans.language_history import with_repo_state
from snapmart.plans.quality import audit_history
from snapmart.plans.staging import repo_timelines
from tests.costs import task_metrics
from tests.support import collect_sorted_tuples

REPOS, DAYS, ROWS_PER_TASK = 20_000, 5, 6_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def repos(spark):
    """Return daily snapshots of repos that start with zero stars and gain one per day."""
    return spark.range(REPOS * DAYS).selectExpr(
        f"id % {REPOS} AS repo_id",
        f"id div {REPOS} AS stars",
        f"make_timestamp_ntz(2025, 3, int(1 + id div {REPOS}), 8, 0, 0) AS snapshot_at",
        "'etl' AS source_topic",
        "false AS is_archived",
    )


@pytest.fixture
def languages(repos):
    return repos.selectExpr(
        "repo_id",
        "snapshot_at + INTERVAL 5 MINUTES AS snapshot_at",
        "explode(array('Go', 'Rust')) AS language",
        "50D AS pct",
    )


def max_shuffle_records_read(tasks):
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def test_repo_state_join_has_bounded_task_size(spark, repos, languages):
    with task_metrics(spark) as tasks:
        counts = collect_sorted_tuples(
            with_repo_state(languages, repos).groupBy("stars").count()
        )
    assert counts == [(stars, 2 * REPOS) for stars in range(DAYS)]
    assert max_shuffle_records_read(tasks) < 1.5 * ROWS_PER_TASK


def test_repo_timelines_have_bounded_task_size(spark, repos):
    with task_metrics(spark) as tasks:
        counts = collect_sorted_tuples(
            repo_timelines(repos, "stars").groupBy("stars").count()
        )
    assert counts == [(stars, REPOS) for stars in range(DAYS)]
    assert max_shuffle_records_read(tasks) < 1.5 * ROWS_PER_TASK


def test_history_audit_has_bounded_task_size(spark, repos, languages):
    with task_metrics(spark) as tasks:
        daily_counts = collect_sorted_tuples(
            audit_history(repos, languages).drop("snapshot_date")
        )
    assert daily_counts == [(REPOS, 2 * REPOS, 0, 0, 0, 0, 0)] * DAYS
    assert max_shuffle_records_read(tasks) < 1.5 * ROWS_PER_TASK


def test_history_audit_has_bounded_task_size_with_hot_keys(spark, repos, languages):
    num_copies = 2 * skew.HOT_KEY_ROWS
    duplicates_df = (
        repos.filter("repo_id = 0 AND stars = 0")
        .crossJoin(spark.range(num_copies))
        .drop("id")
    )
    orphan_df = languages.filter("repo_id = 1").withColumn(
        "repo_id", -languages["repo_id"]
    )
    hot_orphan_df = orphan_df.crossJoin(spark.range(num_copies)).drop("id")
    with task_metrics(spark) as tasks:
        audit_df = audit_history(
            repos.union(duplicates_df), languages.union(hot_orphan_df)
        )
        daily_counts = collect_sorted_tuples(audit_df.drop("snapshot_date"))
    assert daily_counts == [
        (
            REPOS + num_duplicates,
            2 * (REPOS + num_copies),
            num_duplicates,
            2 * (num_copies - 1),
            1,
            0,
            0,
        )
        for num_duplicates in [0] * (DAYS - 1) + [num_copies]
    ]
    assert max_shuffle_records_read(tasks) < 1.5 * ROWS_PER_TASK
