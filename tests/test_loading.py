"""Test that date partition overwrites never lose or duplicate rows on rerun or failure."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from snapmart.jobs import archive, load
from snapmart.plans.loading import is_clustered_by_date
from snapmart.queries.batches import batch_load_preview
from snapmart.schemas import RAW_REPOS
from snapmart.sources import files
from snapmart.sources.inputs import read_repos
from snapmart.sources.warehouse import LANGUAGES, REPOS, with_date_partition
from tests.costs import counting_rows
from tests.stops import SimulatedCrash, run_with_injected_crashes
from tests.support import (
    make_batch_rows,
    make_input_df,
    append_input_file,
    language,
    make_repo_row,
    collect_sorted_tuples,
)

DAY_1, DAY_2, DAY_3 = (date(2025, 3, day) for day in (1, 2, 3))
STORED_KEYS = [(DAY_1, 1), (DAY_1, 1), (DAY_2, 1), (DAY_2, 2)]
STORED = [make_repo_row(repo_id, day.isoformat()) for day, repo_id in STORED_KEYS]


@pytest.fixture
def stocked(spark, warehouse):
    languages_df = make_input_df(spark, LANGUAGES, [language(1, "Go", "2025-03-02")])
    load.import_history(
        warehouse, {REPOS: make_input_df(spark, REPOS, STORED), LANGUAGES: languages_df}
    )
    return warehouse


def keys(warehouse, table_name=REPOS):
    return collect_sorted_tuples(
        warehouse.raw(table_name).read(), "snapshot_date", "repo_id"
    )


def test_new_table_is_empty_with_expected_schema(warehouse):
    df = warehouse.raw(REPOS).read()
    assert df.columns == [*RAW_REPOS.names, "snapshot_date"]
    assert df.isEmpty()


def test_batch_load_overwrites_its_partitions_idempotently(spark, stocked):
    untouched_files = set(Path(stocked.raw(REPOS).path).glob("*=2025-03-01/*"))
    incoming_df = make_input_df(
        spark,
        "incoming_repos",
        make_batch_rows({7: [make_repo_row(3, "2025-03-02 23:59:59")]}),
    )
    for _ in range(2):
        report_df = load.load_batches(stocked, REPOS, incoming_df)
        assert collect_sorted_tuples(report_df) == [(7, 1, [DAY_2], 0)]
        assert keys(stocked) == [(DAY_1, 1), (DAY_1, 1), (DAY_2, 3)]
    assert set(Path(stocked.raw(REPOS).path).glob("*=2025-03-01/*")) == untouched_files


def test_empty_batch_preserves_existing_rows(spark, stocked):
    write_result = stocked.raw(REPOS).replace(
        with_date_partition(make_input_df(spark, REPOS, []))
    )
    assert (write_result.rows, write_result.partitions) == (0, frozenset())
    assert keys(stocked) == STORED_KEYS


def test_rows_with_null_snapshot_timestamp_are_quarantined(spark, stocked):
    incoming_df = make_input_df(
        spark,
        "incoming_repos",
        make_batch_rows({7: [make_repo_row(3, None), make_repo_row(4, "2025-03-03")]}),
    )
    assert collect_sorted_tuples(load.load_batches(stocked, REPOS, incoming_df)) == [
        (7, 1, [DAY_3], 1)
    ]
    quarantine_df = stocked.table(f"quarantine/{REPOS}", "batch_id").read()
    assert collect_sorted_tuples(
        quarantine_df, "batch_id", "repo_id", "null_columns"
    ) == [(7, 3, "snapshot_at")]


def test_failed_write_leaves_existing_partition_intact(spark, stocked):
    df = make_input_df(
        spark, REPOS, [make_repo_row(n, "2025-03-02") for n in range(10, 30)]
    ).repartition(4)
    failing_stars = when(col("repo_id") == 29, raise_error("disk full")).otherwise(
        col("stars")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        stocked.raw(REPOS).replace(
            with_date_partition(df.withColumn("stars", failing_stars)), shuffle=False
        )
    assert keys(stocked) == STORED_KEYS


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_crash_during_swap_leaves_partition_readable(
    spark, stocked, monkeypatch, moves
):
    def move_or_crash(*args):
        if not next(allowed_moves, False):
            raise SimulatedCrash
        original_move(*args)

    original_move = files.move
    allowed_moves = iter([True] * moves)
    raw_table = stocked.raw(REPOS)
    df = with_date_partition(
        make_input_df(spark, REPOS, [make_repo_row(3, "2025-03-02")])
    )
    original_fingerprints = raw_table.fingerprints()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", move_or_crash)
        raw_table.replace(df)

    updated_keys = [*STORED_KEYS[:2], (DAY_2, 3)]
    assert keys(stocked) == (STORED_KEYS if moves < 2 else updated_keys)
    assert (
        collect_sorted_tuples(raw_table.read([DAY_2]), "snapshot_date", "repo_id")
        == keys(stocked)[2:]
    )
    assert (raw_table.fingerprints() == original_fingerprints) == (moves < 2)
    raw_table.replace(df)
    assert keys(stocked) == updated_keys


def test_load_preview_reads_only_affected_partitions(spark, stocked):
    older_rows = [make_repo_row(n, "2025-02-01") for n in range(500)]
    load.import_history(stocked, {REPOS: make_input_df(spark, REPOS, older_rows)})
    pending_batches = {
        1: [make_repo_row(9, "2025-03-02")],
        2: [make_repo_row(n, "2025-03-02") for n in (2, 3, 3)],
    }
    append_input_file(
        stocked.path("raw"), "incoming_repos", make_batch_rows(pending_batches)
    )
    append_input_file(
        stocked.path("raw"),
        "incoming_languages",
        make_batch_rows({1: [language(1, "C", "2025-03-03")]}),
    )
    with counting_rows(spark) as row_counts:
        assert collect_sorted_tuples(
            batch_load_preview(spark, stocked.path("raw"))
        ) == [
            (LANGUAGES, DAY_3, 1, 0, 1, 0, 1, 0),
            (REPOS, DAY_2, 2, 2, 3, 1, 1, 1),
        ]
    assert 0 < row_counts["read"] < 50


def test_columns_are_matched_by_name(spark, warehouse):
    df = with_date_partition(
        make_input_df(spark, REPOS, [make_repo_row(2**40, stars=7, forks=3)])
    )
    warehouse.raw(REPOS).replace(
        df.select(lit("x").alias("extra"), *reversed(df.columns))
    )
    assert collect_sorted_tuples(warehouse.raw(REPOS).read()) == collect_sorted_tuples(
        df
    )


@pytest.mark.parametrize("in_order", [True, False])
def test_import_skips_shuffle_only_when_history_is_clustered_by_date(
    spark, warehouse, tmp_path, in_order
):
    num_files = max(spark.sparkContext.defaultParallelism, 12)
    rows = [
        make_repo_row(n, f"2025-03-{day:02}")
        for day in range(1, 29)
        for n in range(num_files)
    ]
    for n in range(num_files):
        append_input_file(
            tmp_path,
            REPOS,
            rows[n * 28 : (n + 1) * 28] if in_order else rows[n::num_files],
        )
    spark.conf.set("spark.sql.files.minPartitionNum", num_files)
    try:
        history_df = read_repos(spark, str(tmp_path))
        assert is_clustered_by_date(history_df) == in_order
        load.import_history(warehouse, {REPOS: history_df})
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert collect_sorted_tuples(warehouse.raw(REPOS).read()) == collect_sorted_tuples(
        with_date_partition(history_df)
    )
    assert len(list(Path(warehouse.root).rglob("*.parquet"))) <= num_files + 28


@pytest.fixture
def backlog(spark):
    repos_by_batch = {
        9: [make_repo_row(5, "2025-03-02"), make_repo_row(6, None)],
        10: [make_repo_row(7, "2025-03-02")] * 3,
    }
    languages_by_batch = {
        9: [language(5, "C", "2025-03-02"), language(5, "Go", "2025-03-03 00:01")]
    }
    return {
        REPOS: make_input_df(spark, "incoming_repos", make_batch_rows(repos_by_batch)),
        LANGUAGES: make_input_df(
            spark, "incoming_languages", make_batch_rows(languages_by_batch)
        ),
    }


def test_backlog_load_resumes_without_repeating_completed_steps(stocked, backlog):
    assert load.load_backlog(stocked, backlog, max_steps=1) == 3
    assert (keys(stocked)[2:], keys(stocked, LANGUAGES)) == ([(DAY_2, 5)], [(DAY_2, 1)])
    assert collect_sorted_tuples(load.backlog_report(stocked)) == []

    assert load.load_backlog(stocked, backlog) == 0
    written_paths = set(Path(stocked.path("raw")).rglob("*"))
    assert load.load_backlog(stocked, backlog) == 0
    assert set(Path(stocked.path("raw")).rglob("*")) == written_paths
    assert collect_sorted_tuples(load.backlog_report(stocked)) == [
        (9, 1, 2, 2, 1),
        (10, 3, 0, 1, 0),
    ]


def test_backlog_load_recovers_from_crash_at_every_write(stocked, backlog):
    _, crash_count = run_with_injected_crashes(
        lambda: load.load_backlog(stocked, backlog), stocked.root
    )
    assert crash_count >= 10
    assert collect_sorted_tuples(load.backlog_report(stocked)) == [
        (9, 1, 2, 2, 1),
        (10, 3, 0, 1, 0),
    ]
    assert keys(stocked) == [(DAY_1, 1)] * 2 + [(DAY_2, 7)] * 3
    assert keys(stocked, LANGUAGES) == [(DAY_2, 5), (DAY_3, 5)]


def test_history_compaction_is_idempotent(spark, warehouse):
    rerun_row = make_repo_row(1, "2025-03-02 09:00", stars=101)
    compacted_df = archive.compact_history(
        warehouse, REPOS, make_input_df(spark, REPOS, [*STORED, rerun_row])
    )
    compacted_rows = collect_sorted_tuples(compacted_df)
    assert collect_sorted_tuples(
        compacted_df, "snapshot_date", "repo_id", "stars", "rows_merged"
    ) == [
        (DAY_1, 1, 100, 2),
        (DAY_2, 1, 101, 2),
        (DAY_2, 2, 100, 1),
    ]
    assert (
        collect_sorted_tuples(archive.compact_history(warehouse, REPOS, compacted_df))
        == compacted_rows
    )
