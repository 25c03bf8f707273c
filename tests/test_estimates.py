"""Validate sketches, sampling and similarity search against exact results computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr, lit

from snapmart.operators import similarity
from snapmart.operators.similarity import generate_candidate_pairs, find_nearest_sets
from snapmart.plans import sketches
from snapmart.plans.ecosystem import engagement_sample
from snapmart.queries import ecosystem
from tests.support import (
    run_reference_sql,
    collect_dicts,
    make_input_df,
    make_repo_row,
    table,
    collect_sorted_tuples,
)


def make_repo_snapshot(spark, count, **column_exprs):
    """Build a snapshot of `count` repos, adding columns from the given SQL expressions."""
    snapshot_at = lit("2025-03-16 08:00").cast("timestamp_ntz")
    ids_df = spark.range(count, numPartitions=6).select(col("id").alias("repo_id"))
    return ids_df.withColumns(
        {"snapshot_at": snapshot_at, **{k: expr(v) for k, v in column_exprs.items()}}
    )


def test_rolling_reach_approximates_seven_day_distinct_counts(spark, any_folder):
    rows_by_date_topic = defaultdict(list)
    for row in run_reference_sql(any_folder, "repo_rows"):
        rows_by_date_topic[row["snapshot_date"], row["source_topic"]].append(row)
    estimates = collect_sorted_tuples(ecosystem.approx_rolling_reach(spark, any_folder))
    assert [estimate[:2] for estimate in estimates] == sorted(rows_by_date_topic)
    for day, topic, repo_count, owner_count in estimates:
        window_rows = [
            row
            for offset in range(7)
            for row in rows_by_date_topic.get((day - timedelta(offset), topic), [])
        ]
        for estimate, column in ((repo_count, "repo_id"), (owner_count, "owner_login")):
            assert estimate == pytest.approx(
                len({row[column] for row in window_rows} - {None}), rel=0.02
            )


def test_rolling_reach_is_within_tolerance_at_high_cardinality(spark):
    df = make_repo_snapshot(
        spark, 400_000, source_topic="'etl'", owner_login="string(repo_id % 90000)"
    )
    [(_, _, repo_count, owner_count)] = collect_sorted_tuples(
        sketches.rolling_reach(df.union(df))
    )
    assert (repo_count, owner_count) == pytest.approx((400_000, 90_000), rel=0.03)


def assert_quantiles(row, sorted_stars):
    assert row["repo_count"] == len(sorted_stars)
    rank_tolerance = 1 + 0.001 * len(sorted_stars)
    for name, quantile in sketches.QUANTILES.items():
        min_rank = bisect_left(sorted_stars, row[name]) + 1
        max_rank = bisect_right(sorted_stars, row[name])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= quantile * len(sorted_stars)
            <= max_rank + rank_tolerance
        )


def test_star_quantiles_are_within_rank_tolerance(spark, any_folder):
    stars_by_date = defaultdict(list)
    for row in run_reference_sql(any_folder, "daily_rows"):
        stars_by_date[row["snapshot_date"]].append(row["stars"])
    rows = collect_dicts(ecosystem.approx_star_quantiles(spark, any_folder))
    assert sorted(row["snapshot_date"] for row in rows) == sorted(stars_by_date)
    for row in rows:
        assert_quantiles(row, sorted(stars_by_date[row["snapshot_date"]]))


def test_star_quantiles_are_within_tolerance_after_sketch_compression(spark):
    df = make_repo_snapshot(spark, 300_000, stars="repo_id * 7919 % 300000")
    assert_quantiles(collect_dicts(sketches.star_quantiles(df))[0], range(300_000))


def assert_frequent_tags(rows, exact_counts):
    total = exact_counts.total()
    assert {tag for tag, count in exact_counts.items() if count >= 0.005 * total} <= {
        r[0] for r in rows
    }
    for tag, estimate, occurrences in rows:
        assert occurrences == total
        assert exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= 0.0005 * total


def test_frequent_tags_approximate_exact_counts(spark, any_folder):
    exact_counts = Counter(
        tag for row in run_reference_sql(any_folder, "repo_rows") for tag in row["tags"]
    )
    assert_frequent_tags(
        collect_sorted_tuples(ecosystem.approx_frequent_topics(spark, any_folder)),
        exact_counts,
    )


def test_frequent_tags_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    topics_expr = "concat('rare', repo_id, ',level', length(bin(repo_id)))"
    exact_counts = Counter(
        tag for n in range(200_000) for tag in (f"rare{n}", f"level{len(f'{n:b}')}")
    )
    rows = collect_sorted_tuples(
        sketches.frequent_tags(make_repo_snapshot(spark, 200_000, topics=topics_expr))
    )
    assert_frequent_tags(rows, exact_counts)


def test_stratified_sample_returns_up_to_twenty_weighted_repos_per_language(
    spark, any_folder
):
    columns = ("repo_id", "primary_language", "stars", "forks")
    repos = [
        row
        for row in run_reference_sql(any_folder, "current_repos")
        if row["stars"] > 500
    ]
    stratum_sizes = Counter(row["primary_language"] for row in repos)
    sample = collect_sorted_tuples(ecosystem.engagement_sample(spark, any_folder))

    assert len({row[0] for row in sample}) == len(sample)
    assert {row[:4] for row in sample} <= {
        tuple(row[name] for name in columns) for row in repos
    }
    assert Counter(row[1] for row in sample) == {
        name: min(n, 20) for name, n in stratum_sizes.items()
    }
    assert all(
        row[4] == stratum_sizes[row[1]] / min(stratum_sizes[row[1]], 20)
        for row in sample
    )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    rows = [
        make_repo_row(n, stars=501 + n, primary_language=f"L{n // 100}")
        for n in range(20_000)
    ]

    def sample_repo_ids(history, seed):
        sample_df = engagement_sample(make_input_df(spark, "raw_repos", history), seed)
        return [repo_id for (repo_id,) in collect_sorted_tuples(sample_df, "repo_id")]

    sampled_ids = sample_repo_ids(rows, 1)
    assert (
        sampled_ids
        == sample_repo_ids(rows[::-1] + rows[::3], 1)
        != sample_repo_ids(rows, 2)
    )
    counts_by_decile = Counter(repo_id % 100 // 10 for repo_id in sampled_ids)
    assert all(abs(counts_by_decile[decile] - 400) < 70 for decile in range(10))


def assert_nearest_neighbours(actual, sets, count=5, threshold=0.6):
    """Assert that each set is paired with its nearest neighbours and exact Jaccard similarities."""

    def jaccard(left_id, right_id):
        return len(sets[left_id] & sets[right_id]) / len(sets[left_id] | sets[right_id])

    similarities = defaultdict(list)
    for key, neighbour, score in actual:
        assert key != neighbour and score == jaccard(key, neighbour)
        similarities[key].append(score)
    assert len({pair[:2] for pair in actual}) == len(actual)
    for key in sets:
        neighbours = [
            other for other in sets if other != key and jaccard(key, other) >= threshold
        ]
        assert (
            sorted(similarities[key])
            == sorted(jaccard(key, other) for other in neighbours)[-count:]
        )


def test_similar_repos_match_exact_nearest_neighbours(spark, any_folder):
    repos = run_reference_sql(any_folder, "current_repos")
    sets = {row["repo_id"]: set(row["tags"]) for row in repos if len(row["tags"]) >= 3}
    assert_nearest_neighbours(
        collect_sorted_tuples(ecosystem.similar_repos(spark, any_folder)), sets
    )


@pytest.mark.parametrize(("count", "threshold"), [(5, 0.6), (2, 0.3)])
def test_find_nearest_sets_handles_near_duplicates_and_large_sets(
    spark, many_partitions, count, threshold
):
    rng = random.Random(3)
    sets = {n: set(rng.sample(range(22), rng.randrange(1, 20))) for n in range(250)}
    sets |= {n: {1, 2, 3} for n in range(300, 400)} | {
        n: {1, 2, 3, n} for n in range(400, 450)
    }
    sets |= {n: {*range(30, 42), 1000 + n // 2, 2000 + n % 20} for n in range(500, 560)}
    df = table(spark, "id long, items array<long>", sets.items())
    assert_nearest_neighbours(
        collect_sorted_tuples(find_nearest_sets(df, count, threshold)),
        sets,
        count,
        threshold,
    )


def test_find_nearest_sets_handles_large_sets_with_skewed_items(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_SIDE", 16)
    rng = random.Random(5)
    sets = {n: set(rng.sample(range(12), 7)) for n in range(400)}
    sets |= {
        n: {*rng.sample(range(12), 9), *rng.sample(range(12, 60), 4)}
        for n in range(400, 900)
    }
    df = table(spark, "id long, items array<long>", sets.items())
    assert_nearest_neighbours(
        collect_sorted_tuples(find_nearest_sets(df, 5, 0.6)), sets
    )


@pytest.mark.parametrize("threshold", [0.1, 0.6, 1.0])
def test_find_nearest_sets_matches_across_all_key_lengths(spark, threshold):
    rng = random.Random(7)
    sets = {n: set(range(n)) for n in range(1, 130)}
    sets |= {-n: set(rng.sample(range(n + n // 4), n)) for n in range(1, 130)}
    df = table(spark, "id long, items array<long>", sets.items())
    assert_nearest_neighbours(
        collect_sorted_tuples(find_nearest_sets(df, len(sets), threshold)),
        sets,
        len(sets),
        threshold,
    )


def long_sets(count):
    """Generate 12-item sets from a 500-item vocabulary, in pairs that share 10 items."""
    rng = random.Random(count)
    samples = [rng.sample(range(500), 14) for _ in range(count // 2)]
    return dict(
        enumerate(items for sample in samples for items in (sample[:12], sample[2:]))
    )


def test_candidate_pairs_scale_linearly_with_fixed_vocabulary(spark):
    def count_candidates(count):
        rows = [(key, 12, items) for key, items in long_sets(count).items()]
        classes_df = table(spark, "class_id long, size int, core array<long>", rows)
        return generate_candidate_pairs(classes_df, keep=6, threshold=0.6).count()

    assert count_candidates(8000) <= 5 * count_candidates(2000)
    neighbours_df = find_nearest_sets(
        table(spark, "id long, items array<long>", long_sets(8000).items()), 5, 0.6
    )
    assert neighbours_df.filter("id DIV 2 = neighbour_id DIV 2").count() >= 0.99 * 8000


def near_copies(count):
    """Generate pairs of sets with 12 items common to all sets and one unique to each pair."""
    return {n: [-1 - n // 2, *range(12)] for n in range(count)}


@pytest.mark.parametrize("make_sets", [long_sets, near_copies])
def test_comparison_pairs_scale_linearly(spark, make_sets):
    def count_comparisons(count):
        rows = [
            (key, len(items), sorted(items)) for key, items in make_sets(count).items()
        ]
        classes_df = table(spark, "class_id long, size int, core array<long>", rows)
        return similarity.generate_comparison_pairs(
            classes_df, keep=6, threshold=0.6
        ).count()

    assert 0 < count_comparisons(8000) <= 5 * count_comparisons(2000)
