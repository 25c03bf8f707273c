"""Tests for the ML models, evaluated in plain Python on held-out data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, substring, when

from snapmart.models import forecast, main_language, stacks, suggestions, themes
from snapmart.models.scorecard import evaluate_tag_suggestions
from snapmart.queries import REPORTING_DATE, predictions
from snapmart.queries.predictions import FORECAST_CUTOFF
from snapmart.sources.inputs import read_languages, read_repos
from tests.support import (
    parse_timestamp,
    run_reference_sql,
    collect_dicts,
    make_input_df,
    language,
    make_repo_row,
    table,
    collect_sorted_tuples,
)


def get_stars_on_date(folder, day):
    rows = run_reference_sql(folder, "daily_rows")
    return {row["repo_id"]: row["stars"] for row in rows if row["snapshot_date"] == day}


def sort_by_frequency(values):
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))


@pytest.fixture(scope="module")
def scorecard(spark, sample_folder):
    return {
        row["model"]: row
        for row in collect_dicts(predictions.model_scorecard(spark, sample_folder))
    }


def test_forecast_beats_no_change_baseline(spark, sample_folder, scorecard):
    actual_stars = get_stars_on_date(sample_folder, REPORTING_DATE)
    forecasts = collect_dicts(predictions.star_forecast(spark, sample_folder))
    rows = [row for row in forecasts if row["repo_id"] in actual_stars]
    model_error, baseline_error = (
        statistics.median_low(
            abs(row[prediction_col] - actual_stars[row["repo_id"]]) for row in rows
        )
        for prediction_col in ("predicted_stars", "stars")
    )
    assert model_error <= 0.5 * baseline_error
    metrics = scorecard["star_forecast"]
    assert (metrics["cases"], metrics["score"], metrics["baseline"]) == (
        len(rows),
        model_error,
        baseline_error,
    )


def test_forecast_extrapolates_steady_growth_and_ignores_old_spike(spark):
    days = [
        parse_timestamp("2025-03-09 08:00") - timedelta(days_ago)
        for days_ago in range(6, -1, -1)
    ]
    series = {
        1: range(1000, 1070, 10),
        2: [1000, 1000, 5000, 5000, 5000, 5000, 5000],
        3: [0],
    }
    rows = [
        make_repo_row(repo_id, day, stars=stars)
        for repo_id, counts in series.items()
        for day, stars in zip(reversed(days), reversed(counts))
    ]
    result = forecast.star_forecast(
        make_input_df(spark, "raw_repos", rows), FORECAST_CUTOFF
    )
    assert collect_sorted_tuples(result) == [
        (1, 1060, pytest.approx(1130)),
        (2, 5000, 5000),
        (3, 0, 0),
    ]


def test_growth_classifier_meets_auc_threshold(spark, sample_folder, scorecard):
    actual_stars = get_stars_on_date(sample_folder, REPORTING_DATE)
    scores_by_label = defaultdict(list)
    for row in collect_dicts(predictions.fast_grower_prediction(spark, sample_folder)):
        if row["repo_id"] in actual_stars:
            gain = actual_stars[row["repo_id"]] - row["stars"]
            scores_by_label[gain >= 1 and gain * 100 >= row["stars"] * 3].append(
                row["probability"]
            )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in scores_by_label[True]
        for neg in scores_by_label[False]
    )
    assert auc >= 0.8
    assert scorecard["fast_grower_prediction"]["score"] == pytest.approx(auc)


@pytest.mark.parametrize(
    ("query", "most"),
    [(predictions.star_forecast, 1e18), (predictions.fast_grower_prediction, 1)],
)
def test_every_repo_seen_on_cutoff_date_gets_a_prediction(
    spark, any_folder, query, most
):
    rows = collect_sorted_tuples(query(spark, any_folder))
    assert [row[:2] for row in rows] == sorted(
        get_stars_on_date(any_folder, FORECAST_CUTOFF).items()
    )
    assert all(0 <= row[2] <= most for row in rows)


@pytest.mark.parametrize("model", [forecast.star_forecast, forecast.fast_growers])
def test_predictions_ignore_post_cutoff_rows_and_duplicates(
    spark, sample_folder, model
):
    history_df = read_repos(spark, sample_folder)
    as_of_cutoff_df = history_df.filter(
        col("snapshot_at").cast("date") <= FORECAST_CUTOFF
    )
    duplicated_df = as_of_cutoff_df.unionByName(
        as_of_cutoff_df.filter("stars > 1000")
    ).repartition(5)
    assert collect_sorted_tuples(
        model(duplicated_df, FORECAST_CUTOFF)
    ) == collect_sorted_tuples(model(history_df, FORECAST_CUTOFF))


def test_growth_classifier_handles_repo_losing_all_stars(spark):
    weeks = ["2025-02-23", "2025-03-02", "2025-03-09"]
    series = {n: [100, 100, 100 + n % 2 * 50] for n in range(60)} | {60: [2**40, 0, 0]}
    rows = [
        make_repo_row(n, day, stars=stars)
        for n in series
        for day, stars in zip(weeks, series[n])
    ]
    scored_rows = collect_sorted_tuples(
        forecast.fast_growers(make_input_df(spark, "raw_repos", rows), FORECAST_CUTOFF)
    )
    assert len(scored_rows) == 61 and all(
        0 <= probability <= 1 for _, _, probability in scored_rows
    )


def make_three_week_history(spark, num_repos, second_week_gain):
    """Build a history where repos gain 10 stars one week and `second_week_gain(repo_id)` the next."""
    weeks = ["2025-02-23", "2025-03-02", "2025-03-09"]
    series = {n: [1000, 1010, 1010 + second_week_gain(n)] for n in range(num_repos)}
    rows = [
        make_repo_row(n, day, stars=stars)
        for n in series
        for day, stars in zip(weeks, series[n])
    ]
    return make_input_df(spark, "raw_repos", rows)


def test_forecast_persistence_is_smoothed_by_sample_size_and_uncapped(spark):
    def estimate_persistence(num_examples):
        history_df = make_three_week_history(spark, num_examples, lambda _: 200)
        predicted = collect_sorted_tuples(
            forecast.star_forecast(history_df, FORECAST_CUTOFF)
        )[0][2]
        return (predicted - 1210) / 105

    for num_examples in (9, 10, 95):
        assert estimate_persistence(num_examples) == pytest.approx(
            (20 * num_examples + 5) / (num_examples + 5), rel=0.01
        )


@pytest.mark.parametrize("repos", [4, 24, 26])
def test_growth_classifier_fits_small_training_sets(spark, caplog, repos):
    history_df = make_three_week_history(spark, repos, lambda n: 10 + n % 2 * 90)
    scored_rows = collect_sorted_tuples(
        forecast.fast_growers(history_df, FORECAST_CUTOFF)
    )
    assert scored_rows[0][2] > 0.4 and not caplog.text


def test_growth_classifier_warns_and_falls_back_to_growth_rate_without_positives(
    spark, caplog
):
    scored_rows = collect_sorted_tuples(
        forecast.fast_growers(
            make_three_week_history(spark, 4, lambda n: n), FORECAST_CUTOFF
        )
    )
    assert scored_rows[0][2] < scored_rows[3][2] < 0.5 and "usual pace" in caplog.text


def split_train_test(folder):
    labels = {
        r["repo_id"]: r["primary_language"]
        for r in run_reference_sql(folder, "current_repos")
    }
    train_labels = {
        repo_id: label
        for repo_id, label in labels.items()
        if label is not None and repo_id % 5
    }
    return train_labels, {
        repo_id: label
        for repo_id, label in labels.items()
        if repo_id not in train_labels
    }


def test_language_classifier_beats_majority_class_baseline(
    spark, sample_folder, scorecard
):
    train_labels, _ = split_train_test(sample_folder)
    predicted_rows = collect_sorted_tuples(
        predictions.primary_language_prediction(spark, sample_folder)
    )
    cases = [
        (actual, predicted)
        for _, actual, predicted in predicted_rows
        if actual is not None
    ]
    majority_class = sort_by_frequency(train_labels.values())[0]
    accuracy = statistics.mean(actual == predicted for actual, predicted in cases)
    baseline = statistics.mean(actual == majority_class for actual, _ in cases)
    assert accuracy >= baseline + 0.3
    metrics = scorecard["primary_language_prediction"]
    assert (metrics["score"], metrics["baseline"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_every_non_training_repo_is_assigned_a_known_label(spark, any_folder):
    train_labels, test_labels = split_train_test(any_folder)
    predicted_rows = collect_sorted_tuples(
        predictions.primary_language_prediction(spark, any_folder)
    )
    assert [row[:2] for row in predicted_rows] == sorted(test_labels.items())
    assert {row[2] for row in predicted_rows} <= set(train_labels.values())


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_folder):
    history_df = read_repos(spark, sample_folder)
    altered_label = when(col("repo_id") % 5 == 0, "Decoy").otherwise(
        col("primary_language")
    )
    original_predictions, altered_predictions = (
        collect_sorted_tuples(
            main_language.predict(df), "repo_id", "predicted_language"
        )
        for df in (history_df, history_df.withColumn("primary_language", altered_label))
    )
    assert original_predictions == altered_predictions


def test_language_classifier_uses_tokens_at_end_of_long_description(spark):
    rows = [
        make_repo_row(n * 5 + 1, primary_language="Go", description="server")
        for n in range(12)
    ]
    rows += [
        make_repo_row(n * 5 + 2, primary_language="R", description="plots of data")
        for n in range(6)
    ]
    rows.append(make_repo_row(5, description="filler " * 5000 + "plots of data"))
    assert collect_sorted_tuples(
        main_language.predict(make_input_df(spark, "raw_repos", rows))
    ) == [(5, None, "R")]


def test_language_prediction_is_null_without_training_data(spark):
    repos_df = make_input_df(
        spark, "raw_repos", [make_repo_row(1), make_repo_row(5, primary_language="Go")]
    )
    assert collect_sorted_tuples(main_language.predict(repos_df)) == [
        (1, None, None),
        (5, "Go", None),
    ]


def compute_language_profiles(folder):
    active_ids = {row["repo_id"] for row in run_reference_sql(folder, "current_repos")}
    breakdowns = run_reference_sql(folder, "current_language_breakdown")
    latest_keys = {
        (r["repo_id"], r["snapshot_at"])
        for r in breakdowns
        if r["repo_id"] in active_ids
    }
    profiles = defaultdict(dict)
    for row in run_reference_sql(folder, "language_rows"):
        if (row["repo_id"], row["snapshot_at"]) in latest_keys:
            profiles[row["repo_id"]][row["language"]] = row["pct"] / 100
    return profiles


def mean_profile(profiles):
    names = {name for profile in profiles for name in profile}
    return {
        name: sum(p.get(name, 0) for p in profiles) / len(profiles) for name in names
    }


def euclidean_distance(profile, centroid):
    return math.sqrt(
        sum((profile.get(name, 0) - share) ** 2 for name, share in centroid.items())
    )


def test_cluster_centroids_and_distances_match_reference(spark, any_folder):
    profiles = compute_language_profiles(any_folder)
    clusters = stacks.cluster_repos(
        read_repos(spark, any_folder), read_languages(spark, any_folder)
    )
    members = collect_sorted_tuples(clusters.members)
    assert [repo_id for repo_id, _, _ in members] == sorted(profiles)

    profiles_by_cluster = defaultdict(list)
    for repo_id, cluster_id, _ in members:
        profiles_by_cluster[cluster_id].append(profiles[repo_id])
    centroids = {
        cluster_id: mean_profile(group)
        for cluster_id, group in profiles_by_cluster.items()
    }
    assert set(centroids) <= set(range(12))
    for repo_id, cluster_id, distance in members:
        assert distance == pytest.approx(
            euclidean_distance(profiles[repo_id], centroids[cluster_id]), abs=1e-7
        )
    for cluster_id, size, name, share in collect_sorted_tuples(clusters.profiles):
        assert (size, share) == (
            len(profiles_by_cluster[cluster_id]),
            pytest.approx(centroids[cluster_id][name]),
        )


def test_clusters_meet_explained_variance_threshold(spark, sample_folder):
    profiles = compute_language_profiles(sample_folder)
    members = collect_sorted_tuples(
        predictions.language_profile_clusters(spark, sample_folder)
    )
    global_centroid = mean_profile(list(profiles.values()))
    total_sum_of_squares = sum(
        euclidean_distance(profile, global_centroid) ** 2
        for profile in profiles.values()
    )
    assert sum(distance**2 for _, _, distance in members) <= 0.55 * total_sum_of_squares

    assignments = {
        (frozenset(profiles[repo_id].items()), cluster_id)
        for repo_id, cluster_id, _ in members
    }
    assert len(assignments) == len({profile for profile, _ in assignments})


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    repos_df = make_input_df(spark, "raw_repos", [make_repo_row(n) for n in range(9)])
    languages_df = make_input_df(
        spark, "raw_repo_languages", [language(n, f"L{n % 3}") for n in range(9)]
    )
    members = collect_sorted_tuples(
        stacks.cluster_repos(repos_df, languages_df).members
    )
    assert len({cluster_id for _, cluster_id, _ in members}) == 3
    assert {distance for _, _, distance in members} == {0}


def test_profile_vectors_preserve_exact_shares(spark):
    rows = [(1, "Go", 9999), (1, "C", 0), (2, "R", 1)]
    shares_df = table(spark, "repo_id long, language string, share long", rows)
    vectors = stacks.build_profile_vectors(shares_df).orderBy("repo_id").collect()
    assert [list(row.features.toArray()) for row in vectors] == [
        [0, 9999, 0],
        [0, 0, 1],
    ]


def split_visible_and_hidden_tags(folder):
    visible, hidden = {}, {}
    for row in run_reference_sql(folder, "current_repos"):
        repo_id, tags = row["repo_id"], row["tags"]
        if len(tags) >= 3 and repo_id % 5 == 0:
            hidden[repo_id] = tags.pop(repo_id // 5 % len(tags))
        if tags:
            visible[repo_id] = set(tags)
    return visible, hidden


def compute_reference_suggestions(tag_sets, top_k=5):
    popular_tags = sort_by_frequency(tag for tags in tag_sets.values() for tag in tags)
    rules = {}
    for antecedent in popular_tags:
        matching_sets = [tags for tags in tag_sets.values() if antecedent in tags]
        consequents = [tag for tags in matching_sets for tag in tags - {antecedent}]
        pair_counts, smoothed_total = (
            Counter(consequents),
            len(matching_sets) + suggestions.SMOOTHING,
        )
        rules[antecedent] = {
            tag: pair_counts[tag] * suggestions.CONFIDENCE_SCALE // smoothed_total
            for tag in sort_by_frequency(consequents)[: suggestions.RULES_PER_TAG]
            if pair_counts[tag] >= suggestions.MIN_SUPPORT
        }
    rows = []
    for repo_id, tags in tag_sets.items():
        scores = sum((Counter(rules[antecedent]) for antecedent in tags), Counter())
        ranked = dict.fromkeys(
            [*sorted(scores, key=lambda tag: (-scores[tag], tag)), *popular_tags]
        )
        top_tags = [tag for tag in ranked if tag not in tags][:top_k]
        rows += [(repo_id, rank, tag) for rank, tag in enumerate(top_tags, 1)]
    return sorted(rows)


def test_suggestions_match_reference_association_rules(spark, any_folder):
    visible, _ = split_visible_and_hidden_tags(any_folder)
    result = predictions.topic_suggestions(spark, any_folder)
    assert collect_sorted_tuples(result) == compute_reference_suggestions(visible)


def test_suggests_remaining_tags_for_repo_with_nearly_all_tags(spark, many_partitions):
    names = [f"tag{n:03}" for n in range(150)]
    tag_sets = {1: set(names[:-2]), **{n: set(names[n - 3 : n]) for n in range(3, 151)}}
    repos_df = table(spark, "repo_id long, tags array<string>", tag_sets.items())
    assert collect_sorted_tuples(
        suggestions.suggest_tags(repos_df)
    ) == compute_reference_suggestions(tag_sets)


@pytest.mark.parametrize(("every", "hidden"), [(5, "c"), (0, None)])
def test_tag_holdout_can_be_disabled(spark, every, hidden):
    repos_df = table(spark, "repo_id long, tags array<string>", [(10, ["a", "b", "c"])])
    visible = [tag for tag in "abc" if tag != hidden]
    assert collect_sorted_tuples(suggestions.hold_out_tags(repos_df, every)) == [
        (10, visible, hidden)
    ]


def test_suggestion_hit_rate_beats_popularity_baseline(spark, sample_folder, scorecard):
    visible, hidden = split_visible_and_hidden_tags(sample_folder)
    result = predictions.topic_suggestions(spark, sample_folder)
    model_hits = len(
        hidden.items() & set(collect_sorted_tuples(result, "repo_id", "suggested_tag"))
    )
    popular_tags = sort_by_frequency(tag for tags in visible.values() for tag in tags)
    baseline_hits = sum(
        tag
        in [
            candidate for candidate in popular_tags if candidate not in visible[repo_id]
        ][:5]
        for repo_id, tag in hidden.items()
    )
    assert model_hits >= 2.5 * baseline_hits
    metrics = scorecard["topic_suggestions"]
    assert (metrics["score"], metrics["baseline"]) == (
        model_hits / len(hidden),
        baseline_hits / len(hidden),
    )


def test_suggestions_beat_popularity_baseline_on_skewed_tags(spark):
    rng, rows = random.Random(1), []
    for n in range(3000):
        common_tags = [f"common{k}" for k in range(3) if rng.random() < 0.7]
        niche_tags = [f"field{n % 37}-{k}" for k in rng.sample(range(6), 3)]
        rows.append(make_repo_row(n, topics=",".join(common_tags + niche_tags)))
    [metrics] = collect_dicts(
        evaluate_tag_suggestions(make_input_df(spark, "raw_repos", rows))
    )
    assert metrics["score"] >= 1.5 * metrics["baseline"]


@pytest.mark.parametrize("size", [12, 21, 2000])
def test_detects_themes_of_any_size_with_multi_topic_coverage(spark, size):
    rows = []
    for n in range(size):
        rows.append(
            make_repo_row(
                2 * n, description=f"Brew malt and hops {n}", source_topic=f"ale{n % 2}"
            )
        )
        rows.append(
            make_repo_row(
                2 * n + 1, description=f"Sail, wind and rope {n}", source_topic="hobby"
            )
        )
    rows = [row | {"topics": "hobby"} for row in rows]
    result = themes.weekly_themes(make_input_df(spark, "raw_repos", rows), count=2)
    columns = [substring("keywords", 1, 16), "theme_repos", "topic_coverage", "missed"]
    assert collect_sorted_tuples(result, *columns) == [
        ("brew, hops, malt", size, 1, False),
        ("rope, sail, wind", size, 0, True),
    ]


def test_separates_themes_and_flags_theme_without_topic_coverage(spark):
    rows = []
    for n in range(12):
        brewing = {"description": f"Brew malt and hops {n}", "source_topic": "beer"}
        sailing = {
            "description": f"Sail, wind and rope {n}",
            "source_topic": f"misc{n}",
        }
        for snapshot_at, gain in (("2025-03-03", 0), ("2025-03-10", 1)):
            rows.append(make_repo_row(n, snapshot_at, stars=100 + gain, **brewing))
            rows.append(
                make_repo_row(n + 100, snapshot_at, stars=100 + 10 * gain, **sailing)
            )
    rows += [
        make_repo_row(200 + n, description=text)
        for n, text in enumerate([None, " ... ", ""])
    ]

    result = themes.weekly_themes(make_input_df(spark, "raw_repos", rows), count=2)
    no_theme = col("theme_id") == themes.NO_THEME
    assert collect_sorted_tuples(
        result.filter(no_theme), "theme_repos", "keywords", "missed"
    ) == [(3, None, False)]
    columns = ["missed", "week_start", "keywords", "total_stars", "stars_gained"]
    theme_rows = collect_sorted_tuples(result.filter(~no_theme), *columns)
    assert [
        (keywords.split(", ")[:3], *stars) for _, _, keywords, *stars in theme_rows
    ] == [
        (["brew", "hops", "malt"], 1200, 0),
        (["brew", "hops", "malt"], 1212, 12),
        (["rope", "sail", "wind"], 1200, 0),
        (["rope", "sail", "wind"], 1320, 120),
    ]
    assert [missed for missed, *_ in theme_rows] == [False, False, True, True]


def test_themes_count_each_current_repo_once(spark, any_folder):
    result = predictions.description_themes(spark, any_folder)
    sizes = dict(collect_sorted_tuples(result, "theme_id", "theme_repos"))
    assert sum(sizes.values()) == len(run_reference_sql(any_folder, "current_repos"))


def test_scorecard_has_null_scores_for_empty_history(spark, empty_folder):
    metrics = collect_sorted_tuples(
        predictions.model_scorecard(spark, empty_folder), "cases", "score"
    )
    assert metrics == [(0, None)] * 4
