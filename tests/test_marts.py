"""Test staging model and mart business rules on small inputs with hand-calculated results."""

from datetime import date

import pytest

from snapmart.jobs import transform
from snapmart.plans import quality, reports
from snapmart.plans.marts import LANGUAGE_TRENDS, TRENDING_REPOS
from snapmart.sources.warehouse import LANGUAGES, REPOS
from tests.support import (
    parse_timestamp,
    make_input_df,
    language,
    make_repo_row,
    collect_sorted_tuples,
)

DAY_1, DAY_2 = "2025-03-01", "2025-03-02"


@pytest.fixture
def models(spark):
    def build_models(repos, languages=()):
        history = {
            REPOS: make_input_df(spark, REPOS, repos),
            LANGUAGES: make_input_df(spark, LANGUAGES, languages),
        }
        staging_models = transform.staging_models(history, date(2025, 3, 16))
        return staging_models | transform.mart_models(staging_models)

    return build_models


def test_latest_snapshot_determines_whether_repo_is_active(models):
    archived = [make_repo_row(1, DAY_1), make_repo_row(1, DAY_2, is_archived=True)]
    unarchived = [make_repo_row(2, DAY_1, is_archived=True), make_repo_row(2, DAY_2)]
    null_status = [make_repo_row(3, DAY_1), make_repo_row(3, DAY_2, is_archived=None)]
    staging_df = models(
        [*archived, *unarchived, *null_status, make_repo_row(4, DAY_1)]
    )["stg_repos"]
    assert collect_sorted_tuples(staging_df, "repo_id", "snapshot_at") == [
        (2, parse_timestamp(DAY_2)),
        (4, parse_timestamp(DAY_1)),
    ]


def test_age_uses_calendar_days_and_ratios_are_null_for_zero_or_null_denominator(
    models,
):
    repos = [
        make_repo_row(
            1, created_at=parse_timestamp("2025-03-15 23:59"), stars=3, forks=1
        ),
        make_repo_row(
            2, created_at=parse_timestamp("2025-03-16 00:00"), stars=0, forks=5
        ),
        make_repo_row(3, created_at=parse_timestamp("2025-03-24"), stars=1, forks=None),
        make_repo_row(4, created_at=None),
    ]
    mart_df = models(repos)[TRENDING_REPOS]
    assert collect_sorted_tuples(
        mart_df, "repo_id", "repo_age_days", "stars_per_day", "fork_to_star_ratio"
    ) == [
        (1, 1, 3.0, 0.3333),
        (2, 0, None, None),
        (3, -8, -0.13, None),
        (4, None, None, 0.1),
    ]


def test_languages_used_lists_all_historical_languages_by_share_then_name(models):
    languages = [
        language(1, "Gone", DAY_1, pct=40.0),
        language(1, "Go", DAY_1, pct=60.0),
        *[language(1, name, DAY_2, pct=25.0) for name in ("a", "Go", "C", "R")],
    ]
    mart_df = models([make_repo_row(1), make_repo_row(2)], languages)[TRENDING_REPOS]
    assert collect_sorted_tuples(mart_df, "language_count", "languages_used") == [
        (0, None),
        (5, "Gone, C, Go, R, a"),
    ]


def test_language_trends_require_three_active_repos_and_round_half_up(models):
    stars_by_repo = {1: 10_000, 2: 1, 3: 1, 4: 0, 5: 0, 6: 0}
    repos = [make_repo_row(n, stars=count) for n, count in stars_by_repo.items()] + [
        make_repo_row(7, is_archived=True)
    ]
    languages = [
        *[
            language(n, "Go", pct=pct)
            for n, pct in ((1, 1.0), (2, 1.01), (3, 1.0), (4, 1.01))
        ],
        *[language(n, "C", bytes=None) for n in (4, 5, 6)],
        *[language(n, "Rare") for n in (1, 2, 7, 99)],
    ]
    assert collect_sorted_tuples(models(repos, languages)[LANGUAGE_TRENDS]) == [
        ("C", 3, 100.0, None, None, 0, 0.0, 0, 2, 1),
        ("Go", 4, 1.01, 400, 1.0, 10_002, 2501.0, 1, 1, 2),
    ]


def test_topic_filter_is_safe_from_sql_injection(models):
    mart_df = models([make_repo_row(1), make_repo_row(2, source_topic="it's")])[
        TRENDING_REPOS
    ]
    assert collect_sorted_tuples(
        reports.filtered_repos(mart_df, "it's"), "repo_id"
    ) == [(2,)]
    assert collect_sorted_tuples(reports.filtered_repos(mart_df, "x' or 1=1 --")) == []


@pytest.mark.parametrize(("full_name", "verdict"), [("", True), (None, False)])
def test_all_passed_requires_every_not_null_check_to_pass(spark, full_name, verdict):
    df = make_input_df(
        spark, REPOS, [make_repo_row(1), make_repo_row(2, full_name=full_name, stars=0)]
    )
    check_results = quality.run_not_null_checks(
        [(REPOS, df, quality.REQUIRED_COLUMNS[REPOS])]
    )
    assert quality.all_passed(check_results) == verdict
