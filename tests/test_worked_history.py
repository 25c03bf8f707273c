"""Test queries against hand-calculated results for a small snapshot history in March 2025.

stars    Mon 3   Tue 4   Mon 10   Sun 16
repo 1      90     110      170     1000   earlier snapshot on the 4th has 95 stars
repo 2     500     480        -      500   duplicate row on the 3rd
repo 3     200     200        -        -
repo 4       -      50        -       62   archived on the 16th
"""

from datetime import date

import pytest

from snapmart.queries.registry import all_queries
from tests.support import (
    parse_timestamp,
    language,
    make_repo_row,
    sort_rows,
    collect_sorted_tuples,
    write_tables,
)

REPO_ATTRIBUTES = {
    1: {
        "owner_login": "ann",
        "source_topic": "etl",
        "topics": "a,b",
        "primary_language": "Go",
    },
    2: {"owner_login": "bob", "source_topic": "etl", "topics": "a"},
    3: {"owner_login": "ann", "source_topic": "etl"},
    4: {"owner_login": "cy", "source_topic": "sql", "topics": "b"},
}
STAR_HISTORY = {
    1: [("03 08", 90), ("04 08", 95), ("04 20", 110), ("10 08", 170), ("16 08", 1000)],
    2: [("03 08", 500), ("03 08", 500), ("04 08", 480), ("16 08", 500)],
    3: [("03 08", 200), ("04 08", 200)],
    4: [("04 08", 50), ("16 08", 62)],
}
# (repo_id, day, language, pct, bytes). Repo 9 has no matching row in raw_repos.
LANGUAGE_SHARES = [
    (1, 3, "Go", 60, 600),
    (1, 3, "C", 40, 400),
    (1, 10, "Go", 75, 750),
    (1, 10, "Zig", 25, 250),
    (2, 3, "Go", 100, 100),
    (2, 3, "Go", 100, 100),
    (3, 4, "Go", 50, 10),
    (9, 4, "Go", 100, 5),
]

# Query name -> ("columns | optional filter", expected rows). Dates are given as days of March.
EXPECTED_RESULTS = {
    "star_growth": (
        "repo_id snapshot_date prev_date star_delta delta_per_day | repo_id < 3",
        [
            (1, 3, None, None, None),
            (1, 4, 3, 20, 20),
            (1, 10, 4, 60, 10),
            (1, 16, 10, 830, 830 / 6),
            (2, 3, None, None, None),
            (2, 4, 3, -20, -20),
            (2, 16, 4, 20, 20 / 12),
        ],
    ),
    "new_repos_per_day": (
        "*",
        [(3, 3, 3, 3), (4, 4, 1, 4), (10, 1, 0, 4), (16, 3, 0, 4)],
    ),
    "viral_repos": (
        "snapshot_date viral_rank repo_id star_delta",
        [
            (4, 1, 1, 20),
            (10, 1, 1, 60),
            (16, 1, 1, 830),
            (16, 2, 2, 20),
            (16, 3, 4, 12),
        ],
    ),
    "report_summary_stats": ("*", [(3, 2, 1700, 16)]),
    "report_top_repos": (
        "repo_name stars_per_day popularity_tier",
        [
            ("repo1", 58.82, "popular"),
            ("repo2", 29.41, "growing"),
            ("repo3", 11.76, "growing"),
        ],
    ),
    "report_tier_distribution": (
        "*",
        [("popular", 1, 1000, 1000), ("growing", 2, 700, 350)],
    ),
    "report_language_overview": ("*", [("Go", 3, 75, 79.41, 1700, 567, 0, 1)]),
    "report_all_repos": (
        "repo_name stars languages_used",
        [("repo1", 1000, "Go, C, Zig"), ("repo2", 500, "Go"), ("repo3", 200, "Go")],
    ),
    "report_engagement": ("*", [("repo1", 1000, 10, 0.01, "Go", "popular")]),
    "snapshot_volume_check": (
        "*",
        [
            (3, 3, None, "ok"),
            (4, 4, 3, "ok"),
            *[(day, 0, 3.5, "missing") for day in range(5, 10)],
            (10, 1, 3.5, "low"),
            *[(day, 0, 8 / 3, "missing") for day in range(11, 16)],
            (16, 3, 8 / 3, "ok"),
        ],
    ),
    "mart_freshness_by_topic": ("*", [("etl", 3, 2, 0, 12, 74)]),
    "raw_history_audit": (
        "*",
        [
            (3, 4, 4, 1, 1, 0, 1, 0),
            (4, 5, 2, 1, 0, 1, 3, 1),
            (10, 1, 2, 0, 0, 0, 0, 0),
            (16, 3, 0, 0, 0, 0, 3, 0),
        ],
    ),
    "star_velocity_7d": (
        "snapshot_date observed stars gain_7d"
        " | repo_id = 1 AND day(snapshot_date) IN (9, 10, 11, 16)",
        [
            (9, False, 110, None),
            (10, True, 170, 80),
            (11, False, 170, 60),
            (16, True, 1000, 890),
        ],
    ),
    "tier_transitions": (
        "*",
        [(3, "niche", "growing", 1, 1), (10, "growing", "popular", 1, 1)],
    ),
    "topic_rank_moves": (
        "snapshot_date repo_id topic_rank prev_rank rank_change | day(snapshot_date) > 3",
        [
            (4, 1, 3, 3, 0),
            (4, 2, 1, 1, 0),
            (4, 3, 2, 2, 0),
            (4, 4, 1, None, None),
            (10, 1, 1, 3, 2),
            (16, 1, 1, 1, 0),
            (16, 2, 2, None, None),
        ],
    ),
    "snapshot_change_feed": (
        "* | repo_id IN (2, 3)",
        [
            (4, 2, "changed", "stars", 500, 480),
            (10, 2, "left", None, 480, None),
            (10, 3, "left", None, 200, None),
            (16, 2, "entered", None, None, 500),
        ],
    ),
    "repo_presence_streaks": (
        "* | repo_id < 4",
        [
            (1, 3, 16, 4, 1000, True),
            (2, 3, 4, 2, 500, False),
            (2, 16, 16, 1, 500, True),
            (3, 3, 4, 2, 200, False),
        ],
    ),
    "cohort_retention": ("*", [(3, 0, 4, 4, 1), (3, 1, 4, 3, 0.75)]),
    "trending_repos_backfill": (
        "as_of repo_id popularity_tier language_count stars_per_day | repo_id IN (1, 4)",
        [(9, 1, "growing", 2, 11), (9, 4, "niche", 0, 5), (16, 1, "popular", 3, 58.82)],
    ),
    "current_language_breakdown": (
        "repo_id language_count total_bytes top_languages vanished_count",
        [
            (1, 2, 1000, "Go, Zig", 1),
            (2, 1, 100, "Go", 0),
            (3, 1, 10, "Go", 0),
            (9, 1, 5, "Go", 0),
        ],
    ),
    "language_mix_shift": ("*", [(1, 3, 10, 1, 1, 40, "Go", "Go")]),
    "language_trends_daily": (
        "*",
        [
            (4, "Go", 3, 710, 790, 1),
            (10, "Go", 3, 860, 850, 1),
            (16, "Go", 3, 860, 1700, 1),
        ],
    ),
    "language_trends_by_topic": ("*", [("etl", "Go", 3, 1, 79.41, 1)]),
    "language_traction": (
        "*",
        [
            (3, "C", 1, 8, 1),
            (3, "Go", 3, -8, 2),
            (10, "Go", 2, 687.5, 1),
            (10, "Zig", 1, 222.5, 2),
        ],
    ),
    "topic_traction": (
        "*",
        [
            (3, "a", 2, 0, None, 2),
            (3, "b", 1, 20, None, 1),
            (10, "a", 2, 910, 0, 1),
            (10, "b", 2, 902, 20, 2),
        ],
    ),
    "owner_leaderboard": (
        "*",
        [("ann", 2, 1200, 1, 1, 12 / 17), ("bob", 1, 500, 2, 2, 1)],
    ),
    "ecosystem_rollup": (
        "rolled_up primary_language repo_count unique_owners total_stars | rolled_up IN (5, 7)",
        [(5, None, 2, 2, 700), (5, "Go", 1, 1, 1000), (7, None, 3, 2, 1700)],
    ),
    "raw_language_compaction": (
        "repo_id snapshot_date rows_merged | language = 'Go'",
        [(1, 3, 1), (1, 10, 1), (2, 3, 2), (3, 4, 1), (9, 4, 1)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    repo_rows = [
        make_repo_row(
            repo_id,
            f"2025-03-{day_hour}:00",
            stars=stars,
            is_archived=stars == 62,
            **REPO_ATTRIBUTES[repo_id],
        )
        | {"created_at": parse_timestamp("2025-02-27")}
        for repo_id, snapshots in STAR_HISTORY.items()
        for day_hour, stars in snapshots
    ]
    language_rows = [
        language(
            repo_id, name, f"2025-03-{day:02} 08:05", pct=float(pct), bytes=byte_count
        )
        for repo_id, day, name, pct, byte_count in LANGUAGE_SHARES
    ]
    data_dir = tmp_path_factory.mktemp("worked")
    return write_tables(data_dir, raw_repos=repo_rows, raw_repo_languages=language_rows)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, query):
    selection, expected_rows = EXPECTED_RESULTS[query]
    columns, _, condition = selection.partition(" | ")
    rows = collect_sorted_tuples(
        all_queries()[query](spark, folder).filter(condition or "true"),
        *columns.split(),
    )
    actual_rows = [
        tuple(v.day if isinstance(v, date) else v for v in row) for row in rows
    ]
    assert actual_rows == sort_rows(expected_rows)
