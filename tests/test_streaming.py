"""Test that streaming results are correct regardless of arrival order, batching and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from snapmart.jobs.load import import_history
from snapmart.plans.extract import explode_rejects
from snapmart.sources.inputs import SEARCHES, stream_table
from snapmart.sources.warehouse import LANGUAGES, REPOS
from snapmart.streaming.responses import RequestHealth, SearchIngest
from snapmart.streaming.snapshots import (
    CurrentRepos,
    DailyTopicTotals,
    RepoLanguageJoin,
    StarSpikes,
)
from tests.awkward import generate_edge_case_tables
from tests.costs import counting_rows
from tests.support import (
    parse_timestamp,
    run_reference_sql,
    make_input_df,
    item,
    append_input_file,
    language,
    make_repo_row,
    make_search_response,
    sort_rows,
    collect_sorted_tuples,
)

LIVE_TABLES = [
    SearchIngest,
    RequestHealth,
    CurrentRepos,
    DailyTopicTotals,
    StarSpikes,
    RepoLanguageJoin,
]


@pytest.fixture
def arrive(tmp_path):
    """Provide a helper that writes rows to a new input file, runs the stream and returns its result."""

    def append_and_process(stream, *rows):
        append_input_file(tmp_path, stream.inputs[0], rows)
        return stream.follow(str(tmp_path))

    return append_and_process


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_result_is_unaffected_by_out_of_order_input_and_batch_replay(
    warehouse, tmp_path, live_table
):
    folder = str(tmp_path)
    tables = generate_edge_case_tables(seed=2)
    for name in live_table.inputs:
        random.Random(5).shuffle(tables[name])
        for part in range(3):
            append_input_file(folder, name, tables[name][part::3])

    class CrashingTable(live_table):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError(
                    "stopped after writing, before Spark noted the micro-batch"
                )

    with pytest.raises(StreamingQueryException, match="stopped after writing"):
        CrashingTable(warehouse).follow(folder, files_per_batch=1)
    result = live_table(warehouse).follow(folder, files_per_batch=1)

    expected = run_reference_sql(folder, f"stream_{live_table.name}")
    assert collect_sorted_tuples(result, *expected[0]) == sort_rows(
        tuple(row.values()) for row in expected
    )


@pytest.mark.parametrize("live_table", LIVE_TABLES)
def test_stream_starts_with_empty_input_directory(warehouse, tmp_path, live_table):
    for name in live_table.inputs:
        (tmp_path / f"{name}.parquet").mkdir()
    assert live_table(warehouse).follow(str(tmp_path)).isEmpty()


def test_stream_reads_from_warehouse_history(spark, warehouse):
    for day in (1, 2):
        import_history(
            warehouse,
            {
                REPOS: make_input_df(
                    spark, REPOS, [make_repo_row(day, f"2025-03-0{day}")]
                )
            },
        )
        assert DailyTopicTotals(warehouse).follow(warehouse.path("raw")).count() == day


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    stream = CurrentRepos(warehouse)
    append_input_file(tmp_path, REPOS, [make_repo_row(1)])
    query = stream.start(stream_table(spark, str(tmp_path), REPOS), every="1 second")
    try:
        query.processAllAvailable()
        staged_file = append_input_file(
            tmp_path / "elsewhere", REPOS, [make_repo_row(2)]
        )
        staged_file.rename(tmp_path / f"{REPOS}.parquet" / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(stream.read(), "repo_id") == [(1,), (2,)]


def test_stale_snapshot_does_not_restore_archived_repo(warehouse, arrive):
    stream = CurrentRepos(warehouse)
    arrive(stream, make_repo_row(1, "2025-03-02", is_archived=True))
    assert collect_sorted_tuples(arrive(stream, make_repo_row(1, "2025-03-01"))) == []
    restored_df = arrive(stream, make_repo_row(1, "2025-03-03"))
    assert collect_sorted_tuples(restored_df, "first_seen_at", "snapshot_at") == [
        (parse_timestamp("2025-03-01"), parse_timestamp("2025-03-03"))
    ]


def test_same_day_rerun_can_remove_totals_for_topic_or_date(warehouse, arrive):
    stream = DailyTopicTotals(warehouse)
    arrive(stream, make_repo_row(1, "2025-03-01 08:00", source_topic="etl"))
    totals_df = arrive(stream, make_repo_row(1, "2025-03-01 09:00", source_topic="sql"))
    assert collect_sorted_tuples(totals_df, "source_topic", "repo_count") == [
        ("sql", 1)
    ]
    assert (
        collect_sorted_tuples(
            arrive(stream, make_repo_row(1, "2025-03-01 10:00", is_archived=True))
        )
        == []
    )


def test_late_snapshot_retracts_invalidated_alert(warehouse, arrive):
    stream = StarSpikes(warehouse)
    alerts_df = arrive(
        stream,
        make_repo_row(1, "2025-03-01", stars=100),
        make_repo_row(1, "2025-03-04", stars=250),
    )
    assert collect_sorted_tuples(alerts_df, "star_delta") == [(150,)]
    assert (
        collect_sorted_tuples(arrive(stream, make_repo_row(1, "2025-03-02", stars=180)))
        == []
    )
    assert collect_sorted_tuples(stream.withdrawn(), "snapshot_at", "star_delta") == [
        (parse_timestamp("2025-03-04"), 70)
    ]


def test_invalid_item_is_quarantined_and_earlier_topic_takes_precedence(
    warehouse, arrive
):
    stream = SearchIngest(warehouse)
    arrive(
        stream,
        make_search_response(
            1, [item(1), item(2), item(3, owner=None)], topic="sql", topic_pos=9
        ),
    )
    repos_df = arrive(
        stream, make_search_response(2, [item(1)], topic="etl", topic_pos=1)
    )
    assert collect_sorted_tuples(repos_df, "repo_id", "source_topic") == [
        (1, "etl"),
        (2, "sql"),
    ]
    rejects_df = explode_rejects(stream.rejects())
    assert collect_sorted_tuples(rejects_df, "item_pos", "bad_fields") == [
        (3, "owner.login,owner.type")
    ]


def test_stream_reads_new_file_with_old_modification_time(warehouse, tmp_path, arrive):
    stream = CurrentRepos(warehouse)
    arrive(stream, make_repo_row(1))
    old_mtime = parse_timestamp("2020-01-01").timestamp()
    os.utime(
        append_input_file(tmp_path, REPOS, [make_repo_row(2)]), (old_mtime, old_mtime)
    )
    assert collect_sorted_tuples(stream.follow(str(tmp_path)), "repo_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize(
    "live_table", [SearchIngest, DailyTopicTotals, StarSpikes, RepoLanguageJoin]
)
def test_single_repo_batch_shuffles_and_writes_few_rows(
    spark, warehouse, tmp_path, live_table
):
    def ingest_batch(repo_ids, hour):
        snapshot_at = f"2025-03-16 {hour}:00"
        tables = {
            REPOS: [make_repo_row(n, snapshot_at, stars=hour**3) for n in repo_ids],
            LANGUAGES: [language(n, "Go", snapshot_at) for n in repo_ids],
            SEARCHES: [make_search_response(hour, map(item, repo_ids))],
        }
        for name in live_table.inputs:
            append_input_file(tmp_path, name, tables[name])
        live_table(warehouse).follow(str(tmp_path))

    for hour in (10, 11):
        ingest_batch(range(2000), hour)
    with counting_rows(spark) as row_counts:
        ingest_batch([7], 12)
    assert 0 < row_counts["shuffled"] < 100 and 0 < row_counts["written"] < 20
