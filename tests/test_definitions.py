"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from snapmart.queries.definitions import list_defined_queries
from snapmart.queries.registry import all_queries
from tests.support import assert_matches_reference_sql

ORDERED_QUERIES = {
    "report_all_repos",
    "report_filtered_repos",
    "report_language_overview",
    "report_tier_distribution",
    "report_top_repos",
    "report_topics",
}
# These queries use a separate code path for hot repo keys.
SKEW_AWARE_QUERIES = [
    "language_history_with_stars",
    "language_traction",
    "language_trends_daily",
    "raw_history_audit",
    "raw_history_compaction",
    "repo_attribute_history",
    "repo_presence_streaks",
    "star_growth",
    "stream_repo_language_join",
    "stream_star_spikes",
]


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_reference_sql(spark, any_folder, name):
    result_df = all_queries()[name](spark, any_folder)
    assert_matches_reference_sql(result_df, any_folder, name, name in ORDERED_QUERIES)


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_query_matches_reference_sql_on_skewed_data(
    spark, many_partitions, skewed_folder, name
):
    assert_matches_reference_sql(
        all_queries()[name](spark, skewed_folder), skewed_folder, name
    )
