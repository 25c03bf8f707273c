"""End-to-end CLI tests covering scheduler and analyst workflows."""

import csv
from pathlib import Path

import pytest

from snapmart import cli
from snapmart.runtime import new_scratch_folder
from tests.support import (
    make_batch_rows,
    item,
    append_input_file,
    language,
    make_language_response,
    make_repo_row,
    make_search_response,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def landing(tmp_path):
    return write_tables(
        tmp_path / "landing",
        raw_repos=[
            make_repo_row(1, source_topic="a'b"),
            make_repo_row(2, created_at=None),
        ],
        raw_repo_languages=[language(1, "Go")],
        search_responses=[make_search_response(1, [item(3)])],
        language_responses=[make_language_response(1, 3, {"C": 5})],
        incoming_repos=make_batch_rows({1: [make_repo_row(4, "2025-03-18")]}),
    )


@pytest.fixture
def snapmart(spark, capsys, landing, warehouse):
    """Return a CLI runner that expands IN and WH to the folder options and returns the output."""
    placeholders = {"IN": ["--input", landing], "WH": ["--warehouse", warehouse.root]}

    def run(*args, status=0):
        argv = [part for arg in args for part in placeholders.get(arg, [str(arg)])]
        assert cli.main(argv, spark) == status
        return "".join(capsys.readouterr())

    return run


def read_csv_rows(folder):
    files = sorted(Path(folder).glob("*.csv"))
    return [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_end_to_end_from_history_import_to_dashboard_and_sql(
    snapmart, warehouse, tmp_path
):
    snapmart("adopt", "IN", "WH")
    snapmart("condense", "WH")
    assert "repos_loaded=1 languages_loaded=1" in snapmart("run", "IN", "WH")
    assert "filtered_repos: 1 rows" in snapmart("export", "WH", "--topic", "a'b")

    statement = "SELECT repo_id FROM mart_trending_repos WHERE source_topic = :topic"
    for index, (topic, expected_rows) in enumerate(
        [("a'b", [{"repo_id": "1"}]), ("a' OR '1'='1", [])]
    ):
        output = tmp_path / f"result{index}"
        options = ["--set", f"topic={topic}", "--output", output, "--format", "csv"]
        snapmart("sql", statement, "WH", *options)
        assert read_csv_rows(output) == expected_rows
    assert "a'b" in snapmart("query", "report_topics", "--input", warehouse.path("raw"))


@pytest.mark.parametrize(("since", "loaded"), [("2025-03-17", 1), ("2025-03-18", 0)])
def test_extract_since_skips_earlier_runs(snapmart, since, loaded):
    assert f"repos_loaded={loaded} " in snapmart(
        "extract", "IN", "WH", "--since", since
    )


def test_registered_tables_reflect_later_loads_and_builds(spark, snapmart):
    for command, expected_ids in (
        ("adopt", [(1,), (2,)]),
        ("extract", [(1,), (2,), (3,)]),
    ):
        snapmart(command, "IN", "WH")
        assert f"mart_trending_repos: built, {len(expected_ids)} rows" in snapmart(
            "build", "WH"
        )
        snapmart("register", "WH", "--database", "trends")
        for name in ("raw_repos", "mart_trending_repos"):
            assert (
                collect_sorted_tuples(spark.table(f"trends.{name}"), "repo_id")
                == expected_ids
            )


def test_batches_are_merged_loaded_and_archived(snapmart, warehouse):
    snapmart("adopt", "IN", "WH")
    snapmart("merge", "IN", "WH")
    assert "steps_left=1" in snapmart("backlog", "IN", "WH", "--max-steps", 1)
    assert "steps_left=0" in snapmart("backlog", "IN", "WH")
    snapmart("backfill", "WH")
    assert collect_sorted_tuples(
        warehouse.published("archive/repo_versions"), "repo_id"
    ) == [(1,), (2,), (4,)]


def test_merge_warns_when_loaded_responses_are_missing_from_merged_tables(
    snapmart, caplog
):
    snapmart("merge", "IN", "WH")
    snapmart("extract", "IN", "WH")
    assert "merged tables lack" not in caplog.text
    snapmart("merge", "IN", "WH")
    assert "merged tables lack the responses loaded for 2025-03-17" in caplog.text


def test_stream_processes_available_input_and_prints_table(snapmart):
    assert "owner/repo2" in snapmart("stream", "current_repos", "IN", "WH")


def test_failed_check_or_missing_table_exits_with_status_one(snapmart, landing):
    append_input_file(landing, "raw_repos", [make_repo_row(5, stars=None)])
    snapmart("adopt", "IN", "WH")
    assert "not_null_raw_repos_stars" in snapmart("build", "WH", status=1)
    assert "nothing has been published" in snapmart("export", "WH", status=1)


def test_check_validates_pending_batches_before_load(snapmart, landing):
    snapmart("check", "IN")
    append_input_file(
        landing, "incoming_languages", make_batch_rows({2: [language(1, None)]})
    )
    assert "false" in snapmart("check", "IN", status=1)


def test_query_accepts_typed_options_and_cleans_up_scratch_folder(
    spark, snapmart, tmp_path
):
    options = [
        "--set",
        "as_of=2024-01-11",
        "--output",
        tmp_path / "mart",
        "--format",
        "csv",
    ]
    snapmart("query", "mart_trending_repos", "IN", *options)
    assert sorted(row["stars_per_day"] for row in read_csv_rows(tmp_path / "mart")) == [
        "",
        "10.0",
    ]
    assert not Path(
        new_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent.exists()


@pytest.mark.parametrize("option", ["as_of", "as_of=soon", "colour=red"])
def test_invalid_option_exits_with_usage_error(snapmart, option):
    with pytest.raises(SystemExit, match="2"):
        snapmart("query", "stg_repos", "IN", "--set", option)
