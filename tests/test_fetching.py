"""Test fetch planning and monitoring against hand-calculated results."""

import pytest

from snapmart.queries import ecosystem, extraction, fetching, streams
from tests.support import (
    parse_timestamp,
    item,
    language,
    make_language_response,
    make_repo_row,
    make_search_response,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    """Write repos 1-120 with stars = 200 - id. All are tagged etl; 1, 2, 3 and 99 also have sql."""
    records = [
        item(
            n,
            stargazers_count=200 - n,
            topics=["etl", "sql"] if n in (1, 2, 3, 99) else ["etl"],
        )
        for n in range(1, 121)
    ]
    topics = [
        {"topic_pos": n, "topic": name} for n, name in enumerate([" etl", "sql", "ETL"])
    ]
    folder = tmp_path_factory.mktemp("catalog")
    return write_tables(
        folder, repo_catalog=records + records[:5], tracked_topics=topics
    )


def test_topic_search_applies_limit_before_deduplicating_across_topics(spark, catalog):
    selected_df = fetching.topic_search_top_repos(spark, catalog, per_topic=3)
    assert collect_sorted_tuples(selected_df, "repo_id", "source_topic") == [
        (1, "etl"),
        (2, "etl"),
        (3, "etl"),
    ]
    selected_df = fetching.topic_search_top_repos(spark, catalog, per_topic=4)
    assert collect_sorted_tuples(
        selected_df.filter("source_topic = 'sql'"), "repo_id", "topic_rank"
    ) == [(99, 4)]


@pytest.mark.parametrize(
    ("per_topic", "min_stars", "last"), [(500, 0, 100), (50, 190, 10)]
)
def test_topic_search_respects_max_page_size_and_min_stars(
    spark, catalog, per_topic, min_stars, last
):
    selected_df = fetching.topic_search_top_repos(spark, catalog, per_topic, min_stars)
    assert collect_sorted_tuples(selected_df, "repo_id") == [
        (n,) for n in range(1, last + 1)
    ]


def test_coverage_shows_saturated_and_redundant_topics(spark, catalog):
    columns = [
        "source_topic",
        "matching_repos",
        "selected_repos",
        "credited_repos",
        "lowest_stars",
    ]
    assert collect_sorted_tuples(
        fetching.topic_search_coverage(spark, catalog), *columns
    ) == [
        ("ETL", 0, 0, 0, None),
        ("etl", 100, 50, 50, 150),
        ("sql", 4, 4, 1, 101),
    ]


def test_catalog_reconciliation_detects_missing_archived_and_renamed_repos(
    spark, tmp_path
):
    records = [item(1), item(3, archived=True), item(4, full_name="new/name")]
    repos = [make_repo_row(n, is_archived=n == 5) for n in range(1, 6)]
    folder = write_tables(tmp_path, raw_repos=repos, repo_catalog=records)
    findings = collect_sorted_tuples(
        fetching.catalog_reconciliation(spark, folder), "repo_id", "finding"
    )
    assert findings == [(2, "gone"), (3, "archived"), (4, "renamed")]


def test_empty_language_response_counts_as_fetched(spark, tmp_path):
    push_dates = {
        1: "2025-01-01",
        2: "2025-03-17",
        3: None,
        4: "2025-01-01",
        5: "2025-01-01",
    }
    folder = write_tables(
        tmp_path,
        raw_repos=[
            make_repo_row(n, stars=n, pushed_at=parse_timestamp(push_date))
            for n, push_date in push_dates.items()
        ],
        raw_repo_languages=[language(n, "Go") for n in (1, 2, 3)],
        language_responses=[
            make_language_response(1, 4, {}),
            make_language_response(2, 5, {}, status=500),
        ],
    )
    plan_df = fetching.language_refetch_plan(spark, folder, per_hour=2)
    assert collect_sorted_tuples(
        plan_df, "priority", "repo_id", "reason", "fetch_hour"
    ) == [
        (1, 5, "never_fetched", 1),
        (2, 3, "push_unknown", 1),
        (3, 2, "pushed_since", 2),
    ]


def test_field_drift_detects_renamed_nested_field_and_removed_field(spark, tmp_path):
    baseline_items = [
        item(1, license={"spdx_id": "MIT"}, topics=["a"]),
        item(2, license=None, topics=[]),
    ]
    drifted_response = make_search_response(
        2, [item(1, license={"code": "MIT"})], "2025-03-18 08:00"
    )
    folder = write_tables(
        tmp_path,
        search_responses=[
            make_search_response(1, baseline_items),
            drifted_response,
            drifted_response,
        ],
    )
    drift_df = fetching.response_field_drift(spark, folder).filter(
        "field RLIKE 'license|topics'"
    )
    assert [
        (run_at.day, *rest) for run_at, *rest in collect_sorted_tuples(drift_df)
    ] == [
        (17, "license", 2, 2, 1, True),
        (17, "license.spdx_id", 2, 1, 1, True),
        (17, "topics", 2, 2, 2, True),
        (18, "license", 1, 1, 1, True),
        (18, "license.code", 1, 1, 1, False),
        (18, "license.spdx_id", 1, 0, 0, True),
        (18, "topics", 1, 0, 0, True),
    ]


def test_search_rejects_include_every_item_missing_required_fields(spark, tmp_path):
    response = make_search_response(
        1, [item(1), item(2, name=None), item(3, owner=None, fork=None)]
    )
    rejects_df = extraction.search_rejects(
        spark, write_tables(tmp_path, search_responses=[response] * 2)
    )
    assert collect_sorted_tuples(rejects_df, "item_pos", "bad_fields") == [
        (2, "name"),
        (3, "fork,owner.login,owner.type"),
    ]


def test_request_health_aggregates_in_ten_minute_windows(spark, tmp_path):
    def make_attempt(request_id, minute, **overrides):
        return make_search_response(
            request_id,
            fetched_at=parse_timestamp(f"2025-03-17 08:{minute:02}"),
            **overrides,
        )

    responses = [
        make_attempt(1, 0, status=429, retry_after=7),
        make_attempt(1, 0, status=429, retry_after=7),
        make_attempt(2, 9, status=403, attempt=2),
        make_attempt(3, 10, status=None, attempt=3),
    ]
    folder = write_tables(
        tmp_path,
        search_responses=responses,
        language_responses=[make_language_response(1, 1, {})],
    )
    assert collect_sorted_tuples(streams.stream_request_health(spark, folder)) == [
        ("languages", parse_timestamp("2025-03-17 08:00"), 1, 0, 0, 0, 0),
        ("search", parse_timestamp("2025-03-17 08:00"), 2, 2, 0, 1, 67),
        ("search", parse_timestamp("2025-03-17 08:10"), 1, 0, 1, 1, 0),
    ]


def test_topic_discovery_counts_hops_from_start_tag(spark, tmp_path):
    edges = ["a,b", "b,c", "c,d"] * 3 + ["d,e"] * 2
    folder = write_tables(
        tmp_path,
        raw_repos=[make_repo_row(n, topics=tags) for n, tags in enumerate(edges)],
    )
    reachable_tags = collect_sorted_tuples(
        ecosystem.topic_discovery_hops(spark, folder, start_tag="b")
    )
    assert reachable_tags == [
        ("a", 1, "b"),
        ("b", 0, None),
        ("c", 1, "b"),
        ("d", 2, "c"),
    ]


def test_stream_join_matches_languages_to_snapshots_within_preceding_hour(
    spark, tmp_path
):
    timestamps = {
        "early": "01 23:29",
        "at once": "01 23:30",
        "last": "02 00:30",
        "late": "02 00:31",
    }
    languages = [
        language(1, name, f"2025-03-{timestamp}")
        for name, timestamp in timestamps.items()
    ]
    repos = [make_repo_row(n, "2025-03-01 23:30") for n in (1, 1, 2)]
    folder = write_tables(tmp_path, raw_repos=repos, raw_repo_languages=languages)
    joined_df = streams.stream_repo_language_join(spark, folder)
    assert collect_sorted_tuples(joined_df, "repo_id", "language") == [
        (1, "at once"),
        (1, "last"),
    ]
