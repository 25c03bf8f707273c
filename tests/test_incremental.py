"""Test that incremental updates match a full rebuild, including after crashes and reruns."""

from functools import partial

import pytest
from pyspark.sql.functions import col, raise_error

from snapmart.jobs.incremental import CURRENT_REPOS, LanguageTotals, merge_current_repos
from snapmart.sources.inputs import read_history, read_incoming
from snapmart.sources.warehouse import REPOS
from tests.costs import counting_rows
from tests.stops import run_with_injected_crashes
from tests.support import (
    assert_matches_reference_sql,
    make_batch_rows,
    language,
    make_repo_row,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Batch 1 archives repo 1 and has an invalid row; batch 2 unarchives repo 1 and adds repo 5."""
    repos_by_batch = {
        1: [
            make_repo_row(1, "2025-03-17", is_archived=True),
            make_repo_row(2, stars=200),
            make_repo_row(3, stars=None),
        ],
        2: [
            make_repo_row(1, "2025-03-18", stars=7),
            make_repo_row(4, "2025-01-01", stars=0),
            make_repo_row(5, "2025-03-18"),
        ],
    }
    return write_tables(
        tmp_path_factory.mktemp("batches"),
        raw_repos=[make_repo_row(n) for n in range(1, 5)],
        raw_repo_languages=[language(n, "Go") for n in range(1, 5)],
        incoming_repos=make_batch_rows(repos_by_batch),
        incoming_languages=make_batch_rows({1: [language(5, "Go", bytes=1, pct=50.0)]}),
    )


def filter_to_batch(incoming, batch_id):
    return {
        name: df.filter(col("batch_id") == batch_id) for name, df in incoming.items()
    }


def inject_read_failure(history):
    error_expr = raise_error("the history was read again").cast("long")
    return {name: df.withColumn("repo_id", error_expr) for name, df in history.items()}


def test_merge_recovers_from_crash_at_every_write(spark, warehouse, folder):
    history_df = read_history(spark, folder)[REPOS]
    incoming_df = read_incoming(spark, folder)[REPOS]
    job = partial(merge_current_repos, warehouse, history_df, incoming_df)
    merged_df, _ = run_with_injected_crashes(job, warehouse.root)
    assert collect_sorted_tuples(
        merged_df, "repo_id", "stars", "last_batch_id", "change_type"
    ) == [
        (1, 7, 2, "updated"),
        (2, 200, 1, "updated"),
        (3, 100, None, "unchanged"),
        (4, 100, None, "unchanged"),
        (5, 100, 2, "inserted"),
    ]
    quarantine_df = warehouse.table(f"quarantine/{CURRENT_REPOS}", "batch_id").read()
    assert collect_sorted_tuples(quarantine_df, "repo_id", "null_columns") == [
        (3, "stars")
    ]


def test_merge_handles_out_of_order_batches_without_rereading_history(
    spark, warehouse, folder
):
    history = read_history(spark, folder)
    incoming = read_incoming(spark, folder)
    merge_current_repos(warehouse, history[REPOS], filter_to_batch(incoming, 2)[REPOS])
    merged_df = merge_current_repos(
        warehouse, inject_read_failure(history)[REPOS], incoming[REPOS]
    )
    assert_matches_reference_sql(merged_df, folder, "merge_current_repos")


def test_language_totals_recover_from_crash_at_every_write(spark, warehouse, folder):
    history = read_history(spark, folder)
    incoming = read_incoming(spark, folder)
    run_with_injected_crashes(
        lambda: LanguageTotals(warehouse).update(history, incoming), warehouse.root
    )
    assert collect_sorted_tuples(LanguageTotals(warehouse).read()) == [
        (1, "Go", 3, 300, 400, 100.0),
        (2, "Go", 5, 401, 507, 90.0),
    ]


def test_language_totals_read_history_only_on_initial_build(spark, warehouse, folder):
    history = read_history(spark, folder)
    incoming = read_incoming(spark, folder)
    LanguageTotals(warehouse).update(history, filter_to_batch(incoming, 1))
    totals = LanguageTotals(warehouse)
    totals.update(inject_read_failure(history), incoming)
    assert_matches_reference_sql(totals.read(), folder, "incremental_language_trends")


def test_language_totals_reject_out_of_order_batch(spark, warehouse, folder):
    history = read_history(spark, folder)
    incoming = read_incoming(spark, folder)
    LanguageTotals(warehouse).update(history, filter_to_batch(incoming, 2))
    with pytest.raises(ValueError, match="batch 1 came after"):
        LanguageTotals(warehouse).update(history, incoming)


def test_single_repo_batch_shuffles_and_writes_few_rows(
    spark, warehouse, tmp_path, many_partitions
):
    folder = write_tables(
        tmp_path,
        raw_repos=[make_repo_row(n) for n in range(20_000)],
        raw_repo_languages=[language(n, "Go") for n in range(20_000)],
        incoming_repos=make_batch_rows(
            {n: [make_repo_row(n, "2025-03-17", stars=101)] for n in (1, 2)}
        ),
    )
    history = read_history(spark, folder)
    incoming = read_incoming(spark, folder)
    totals = LanguageTotals(warehouse)
    totals.update(history, filter_to_batch(incoming, 1))
    with counting_rows(spark) as row_counts:
        totals.update(history, incoming)
    assert 0 < row_counts["shuffled"] < 100 and 0 < row_counts["written"] < 20
    assert collect_sorted_tuples(totals.read(), "total_stars_in_repos") == [
        (2_000_001,),
        (2_000_002,),
    ]
