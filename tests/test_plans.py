"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from snapmart.plans import reports
from snapmart.queries.registry import all_queries


@pytest.fixture
def plan_of(spark, capsys, sample_folder, many_partitions):
    def explain(query):
        df = (
            all_queries()[query](spark, sample_folder)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle in a plan."""
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return sorted(re.sub(r"#\w+", "", columns) for columns in keys)


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_older_snapshots_are_dropped_before_single_shuffle(plan_of):
    plan = plan_of("stg_repos")
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert get_shuffle_keys(plan) == ["repo_id"]
    assert "PushedFilters" not in plan


def test_reports_prune_unused_columns(plan_of):
    required_columns = {"repo_id", "snapshot_at", "is_archived", "stars"}
    assert get_scanned_columns(plan_of("report_tier_distribution")) == [
        required_columns
    ]


def test_top_n_avoids_global_sort(plan_of):
    plan = plan_of("report_top_repos")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_report_filters_are_pushed_down_to_mart_scan(spark, sample_folder, plan_of):
    mart_df = all_queries()["mart_trending_repos"](spark, sample_folder)
    assert "EqualTo(source_topic,etl)" in plan_of(
        reports.filtered_repos(mart_df, "etl")
    )
    assert "GreaterThan(stars,500)" in plan_of(reports.engagement(mart_df))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("star_growth", ["repo_id"]),
        ("star_velocity_7d", ["repo_id"]),
        ("suspicious_star_activity", ["repo_id"]),
        ("language_history_with_stars", ["repo_id"]),
        ("raw_history_audit", ["repo_id", "snapshot_date"]),
        ("language_traction", ["repo_id", "week_start", "week_start, language"]),
    ],
)
def test_shuffles_history_once_then_only_aggregates(plan_of, query, expected):
    assert get_shuffle_keys(plan_of(query)) == expected


@pytest.mark.parametrize(
    ("query", "tables"), [("search_run_validation", 1), ("language_fetch_skips", 2)]
)
def test_response_bodies_are_parsed_once_and_never_shuffled(plan_of, query, tables):
    plan = plan_of(query)
    assert plan.count("from_json(") == tables
    assert not re.search(r"\) Exchange\nInput .*\bbody#", plan)


def test_rank_moves_use_top_n_per_topic_without_global_sort(plan_of):
    plan = plan_of("topic_rank_moves")
    assert re.search(r"row_number\(\), 10, Partial", plan) and "partial_count" in plan
    assert "rangepartitioning" not in plan and "snapmart-" not in plan


def test_popular_tags_use_scalar_subquery_instead_of_join(plan_of):
    plan = plan_of("topic_suggestions")
    assert "TakeOrderedAndProject" in plan.partition("Subqueries")[2]
