"""Daily job tests from raw responses to the dashboard, covering reruns, crashes and failed checks."""

from contextlib import suppress
from datetime import date

import pytest

from snapmart.jobs import daily, dashboard, extract, transform
from snapmart.jobs.load import import_history
from snapmart.plans import reports
from snapmart.plans.marts import LANGUAGE_TRENDS, TRENDING_REPOS
from snapmart.queries import REPORTING_DATE
from snapmart.sources.inputs import LOOKUPS, SEARCHES, read_history
from snapmart.sources.warehouse import LANGUAGES, REPOS, RUN_COLUMN
from tests.stops import SimulatedCrash, stopping_after
from tests.support import (
    assert_matches_reference_sql,
    parse_timestamp,
    make_input_df,
    item,
    language,
    make_language_response,
    make_repo_row,
    make_search_response,
    collect_sorted_tuples,
)

AS_OF = date(2025, 3, 18)
MART_ROWS = [(1, 100, "Go, C"), (2, 100, None), (9, 50, None)]


@pytest.fixture
def landed(spark, warehouse):
    """Return responses for a complete run (one retry, one failed lookup) and a later failed run."""
    import_history(
        warehouse, {REPOS: make_input_df(spark, REPOS, [make_repo_row(9, stars=50)])}
    )
    searches = [
        make_search_response(1, status=429, body="slow down"),
        make_search_response(2, [item(1), item(2)], request_id=1),
        make_search_response(3, [item(1, stargazers_count=999)], "2025-03-17 20:00"),
        make_search_response(4, run="2025-03-17 20:00", status=None, body=None),
    ]
    lookups = [
        make_language_response(1, 1, {"C": 1, "Go": 2}),
        make_language_response(2, 2, {}, status=404),
    ]
    return make_input_df(spark, SEARCHES, searches), make_input_df(
        spark, LOOKUPS, lookups
    )


def read_mart_rows(warehouse):
    mart_df = warehouse.released(transform.MARTS).current().read(TRENDING_REPOS)
    return collect_sorted_tuples(mart_df, "repo_id", "stars", "languages_used")


def test_job_reports_loaded_skipped_and_rejected_records(warehouse, landed):
    for _ in range(2):
        summary = daily.run(warehouse, *landed, AS_OF)
        assert (
            str(summary)
            == "repos_loaded=2 languages_loaded=2 failed_runs=1 skipped_lookups=1"
        )
    assert read_mart_rows(warehouse) == MART_ROWS
    languages_df = warehouse.raw(LANGUAGES).read()
    assert collect_sorted_tuples(languages_df, "language", "pct") == [
        ("C", 33.33),
        ("Go", 66.67),
    ]

    failed_df, skipped_df = map(
        warehouse.published, (extract.FAILED_RUNS, extract.LANGUAGE_SKIPS)
    )
    assert collect_sorted_tuples(failed_df, "run_at", "failed_requests") == [
        (parse_timestamp("2025-03-17 20:00"), 1)
    ]
    assert collect_sorted_tuples(skipped_df, "full_name", "reason") == [
        ("owner/repo2", "http_error")
    ]
    rejects_df = warehouse.table(extract.SEARCH_REJECTS, RUN_COLUMN).read()
    assert collect_sorted_tuples(rejects_df, "rejects.reason", "body") == [
        (["rate_limited"], "slow down"),
        (["timeout"], None),
    ]


def test_response_body_is_stored_once_for_multiple_rejected_items(spark, warehouse):
    response = make_search_response(1, [item(n, name=None) for n in range(50)])
    extract.extract_repos(
        warehouse, make_input_df(spark, SEARCHES, [response, response])
    )
    rejects_df = warehouse.table(extract.SEARCH_REJECTS, RUN_COLUMN).read()
    assert collect_sorted_tuples(rejects_df, "rejects.item_pos", "body") == [
        (list(range(1, 51)), response["body"])
    ]


def test_rerun_recovers_from_crashes(warehouse, landed):
    for max_writes in range(1, 13, 2):
        with stopping_after(max_writes, warehouse.root), suppress(SimulatedCrash):
            daily.run(warehouse, *landed, AS_OF)
    daily.run(warehouse, *landed, AS_OF)
    assert read_mart_rows(warehouse) == MART_ROWS
    assert [df.count() for df in warehouse.history().values()] == [3, 2]


def test_failed_runs_are_excluded_above_broadcast_limit(warehouse, landed, monkeypatch):
    monkeypatch.setattr("snapmart.operators.skew.MAX_BROADCAST_ROWS", 0)
    repos_df, num_failed_runs = extract.extract_repos(warehouse, landed[0])
    assert (collect_sorted_tuples(repos_df, "repo_id", "stars"), num_failed_runs) == (
        [(1, 100), (2, 100)],
        1,
    )


def test_extract_and_load_does_not_build_marts(warehouse, landed):
    assert daily.extract_and_load(warehouse, *landed).dates[REPOS] == [
        date(2025, 3, 17)
    ]
    assert not warehouse.released(transform.MARTS).exists()


def test_failed_check_skips_downstream_models_and_keeps_previous_marts(
    spark, warehouse
):
    import_history(warehouse, {REPOS: make_input_df(spark, REPOS, [make_repo_row(1)])})
    transform.build(warehouse, AS_OF)
    invalid_df = make_input_df(spark, LANGUAGES, [language(1, "Go", pct=None)] * 2)
    import_history(
        warehouse,
        {
            REPOS: make_input_df(spark, REPOS, [make_repo_row(2), make_repo_row(3)]),
            LANGUAGES: invalid_df,
        },
    )

    with pytest.raises(
        transform.SourceCheckError, match=r"raw_repo_languages_pct \(2 rows\)"
    ):
        transform.build(warehouse, AS_OF)
    assert read_mart_rows(warehouse) == [(1, 100, None)]
    assert collect_sorted_tuples(
        transform.read_last_build(warehouse).filter("status != 'pass'")
    ) == [
        (LANGUAGE_TRENDS, "model", "skipped", None),
        (TRENDING_REPOS, "model", "skipped", None),
        ("not_null_raw_repo_languages_pct", "test", "fail", 2),
        ("stg_languages", "model", "skipped", None),
        ("stg_repos", "model", "built", 2),
    ]


def test_views_and_exported_datasets_match_reference_sql(
    spark, warehouse, awkward_folder
):
    transform.build(warehouse, REPORTING_DATE, read_history(spark, awkward_folder))
    marts = warehouse.released(transform.MARTS).current().tables()
    for name in ("stg_repos", "stg_languages"):
        assert_matches_reference_sql(spark.table(name), awkward_folder, name)
    for name, df in dashboard.refresh(warehouse, marts).tables().items():
        assert_matches_reference_sql(
            df, awkward_folder, name if name in marts else f"report_{name}"
        )


def test_dashboard_refresh_is_atomic(spark, warehouse):
    def build_marts(*rows):
        history = {
            REPOS: make_input_df(spark, REPOS, rows),
            LANGUAGES: make_input_df(spark, LANGUAGES, []),
        }
        return transform.mart_models(transform.staging_models(history, AS_OF))

    def read_current_export():
        export = warehouse.released(dashboard.DASHBOARD).current()
        return collect_sorted_tuples(
            export.read(TRENDING_REPOS), "repo_id"
        ), collect_sorted_tuples(export.read("topics"))

    dashboard.refresh(warehouse, build_marts(make_repo_row(1)))
    new_marts = build_marts(make_repo_row(2, source_topic="etl"))
    with stopping_after(5, warehouse.root), pytest.raises(SimulatedCrash):
        dashboard.refresh(warehouse, new_marts)
    assert read_current_export() == ([(1,)], [(reports.DEFAULT_TOPIC,)])
    dashboard.refresh(warehouse, new_marts)
    assert read_current_export() == ([(2,)], [("etl",)])
