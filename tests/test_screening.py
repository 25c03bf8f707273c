"""Test on synthetic series that bought and purged stars are flagged and organic spikes are not."""

from datetime import timedelta
from itertools import accumulate

import pytest

from snapmart.plans.screening import detect_suspicious_repos
from snapmart.queries.history import suspicious_star_activity
from tests.support import (
    parse_timestamp,
    run_reference_sql,
    make_input_df,
    make_repo_row,
    collect_sorted_tuples,
)

BASELINE_GAINS = [(3, 0)] * 4
DECAYING_GAINS = [(800, 80), (400, 40), (200, 20), (90, 9)]

# Daily (star, fork) gains, with the expected verdict and signals.
CASES = {
    "steady": (BASELINE_GAINS * 3, None),
    "viral": (BASELINE_GAINS + DECAYING_GAINS + BASELINE_GAINS, None),
    "viral_with_forks_a_day_late": (
        BASELINE_GAINS + [(800, 0), (400, 120)] + BASELINE_GAINS,
        None,
    ),
    "viral_in_the_latest_snapshot": (BASELINE_GAINS + DECAYING_GAINS[:1], None),
    "bought_in_the_latest_snapshot": (
        BASELINE_GAINS + [(50_000, 0)],
        ("bought", "forks_flat"),
    ),
    "bought_at_once": (
        BASELINE_GAINS + [(800, 0)] + BASELINE_GAINS,
        ("bought", "forks_flat,abrupt"),
    ),
    "bought_over_days": (
        BASELINE_GAINS + [(300, 0)] * 3 + BASELINE_GAINS,
        ("bought", "forks_flat"),
    ),
    "bought_and_taken_back": (
        BASELINE_GAINS + DECAYING_GAINS[:2] + [(-500, 0)] * 2 + BASELINE_GAINS,
        ("bought", "reversed"),
    ),
    "bought_with_forks": (
        BASELINE_GAINS + [(800, 80)] + BASELINE_GAINS + [(-700, 0)],
        ("bought", "abrupt,reversed"),
    ),
    "purged": (
        BASELINE_GAINS + [(-300, 0)] + BASELINE_GAINS,
        ("purged", "mass_removal"),
    ),
}


@pytest.fixture(scope="module")
def findings(spark):
    rows = []
    for repo_id, (name, (gains, _)) in enumerate(CASES.items()):
        totals = accumulate(
            gains,
            lambda acc, gain: (acc[0] + gain[0], acc[1] + gain[1]),
            initial=(1000, 100),
        )
        for day, (stars, forks) in enumerate(totals):
            snapshot_at = parse_timestamp("2025-03-01 08:00") + timedelta(day)
            rows.append(
                make_repo_row(
                    repo_id, snapshot_at, full_name=name, stars=stars, forks=forks
                )
            )
    flagged_df = detect_suspicious_repos(make_input_df(spark, "raw_repos", rows * 2))
    return {
        row[0]: row[1:]
        for row in collect_sorted_tuples(flagged_df, "full_name", "verdict", "signals")
    }


@pytest.mark.parametrize("case", CASES)
def test_verdict(findings, case):
    assert findings.get(case) == CASES[case][1]


def test_provisional_verdict_is_cleared_when_forks_increase(spark):
    counts = [
        (1000, 100),
        (1003, 100),
        (1006, 100),
        (1009, 100),
        (1900, 100),
        (2300, 220),
    ]
    rows = [
        make_repo_row(1, f"2025-03-0{n}", stars=s, forks=f)
        for n, (s, f) in enumerate(counts, 1)
    ]
    before_df, after_df = (
        detect_suspicious_repos(make_input_df(spark, "raw_repos", rows[:n]))
        for n in (5, 6)
    )
    assert (
        collect_sorted_tuples(before_df, "verdict", "provisional"),
        collect_sorted_tuples(after_df),
    ) == ([("bought", True)], [])


def test_repo_without_forks_is_checked_against_typical_fork_rate(spark):
    counts = [100] * 5 + [5100, 10_100] + [15_100] * 5
    rows = [
        make_repo_row(1, f"2025-03-{day:02}", stars=n, forks=0)
        for day, n in enumerate(counts, 1)
    ]
    flagged_df = detect_suspicious_repos(make_input_df(spark, "raw_repos", rows))
    assert collect_sorted_tuples(
        flagged_df, "signals", "provisional", "star_delta"
    ) == [("forks_flat", False, 5000)]


def test_each_flagged_repo_appears_once_with_an_observed_star_delta(spark, any_folder):
    growth_rows = run_reference_sql(any_folder, "star_growth")
    observed_deltas = {
        (row["repo_id"], row["snapshot_date"], row["star_delta"]) for row in growth_rows
    }
    flagged_df = suspicious_star_activity(spark, any_folder)
    reported_deltas = collect_sorted_tuples(
        flagged_df, "repo_id", "jump_date", "star_delta"
    )
    assert set(reported_deltas) <= observed_deltas
    assert len({repo_id for repo_id, _, _ in reported_deltas}) == len(reported_deltas)
