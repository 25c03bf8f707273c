"""Evaluate each model on held-out data against a naive baseline.

Each evaluation returns one row: the `metric` name, the number of `cases` evaluated, the model's
`score` and the `baseline` score.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    mode,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from snapmart.functions.dates import day_of
from snapmart.models import forecast, main_language, suggestions
from snapmart.operators.ranking import with_running_totals
from snapmart.plans.staging import current_repos, daily_rows
from snapmart.plans.tags import repo_tags
from snapmart.runtime import materialize_with_metric


def _build_metric_row(
    cases: DataFrame, metric: str, score: Column, baseline: Column
) -> DataFrame:
    return cases.agg(
        lit(metric).alias("metric"),
        count("*").alias("cases"),
        score.cast("double").alias("score"),
        baseline.cast("double").alias("baseline"),
    )


def _fraction_where(condition: Column) -> Column:
    return try_divide(count_if(condition), count("*"))


def _join_actual_stars(
    predictions: DataFrame, raw_repos: DataFrame, cutoff: date
) -> DataFrame:
    """Join predictions to the actual `later_stars`, dropping repos not observed at the horizon."""
    target_date = lit(cutoff + timedelta(forecast.HORIZON_DAYS))
    actuals = daily_rows(
        raw_repos.filter(day_of("snapshot_at") == target_date), "stars"
    )
    return predictions.join(
        actuals.select("repo_id", col("stars").alias("later_stars")), "repo_id"
    )


def star_forecast(raw_repos: DataFrame, cutoff: date) -> DataFrame:
    """Compute the median absolute error in stars against a no-change baseline."""

    def median_absolute_error(prediction_col: str) -> Column:
        return percentile_approx(F.abs(col(prediction_col) - col("later_stars")), 0.5)

    cases = _join_actual_stars(
        forecast.star_forecast(raw_repos, cutoff), raw_repos, cutoff
    )
    errors = median_absolute_error("predicted_stars"), median_absolute_error("stars")
    return _build_metric_row(cases, "median_absolute_error", *errors)


def evaluate_growth_classifier(raw_repos: DataFrame, cutoff: date) -> DataFrame:
    """Compute the ROC AUC of the fast-growth classifier against a random baseline."""
    is_fast = forecast.is_fast_growth(col("stars"), col("later_stars"))
    class_counts = (
        _join_actual_stars(forecast.fast_growers(raw_repos, cutoff), raw_repos, cutoff)
        .groupBy("probability")
        .agg(count_if(is_fast).alias("fast"), count_if(~is_fast).alias("slow"))
    )
    cumulative_counts = with_running_totals(
        class_counts, [], ["probability"], {"slow_so_far": col("slow")}
    )
    u_statistic = F.sum(col("fast") * (col("slow_so_far") - col("slow") / 2))
    return cumulative_counts.agg(
        lit("area_under_roc").alias("metric"),
        zeroifnull(F.sum(col("fast") + col("slow"))).alias("cases"),
        try_divide(try_divide(u_statistic, F.sum("fast")), F.sum("slow")).alias(
            "score"
        ),
        lit(0.5).alias("baseline"),
    )


def primary_language(raw_repos: DataFrame) -> DataFrame:
    """Compute primary language accuracy on held-out repos against a majority-class baseline."""
    training_repos = current_repos(raw_repos).filter(
        main_language.is_training_example()
    )
    majority_class = training_repos.agg(mode("primary_language", deterministic=True))
    actual = col("actual_language")
    labelled = main_language.predict(raw_repos).filter(actual.isNotNull())
    cases = labelled.withColumn("commonest", majority_class.scalar())
    accuracies = [
        _fraction_where(actual == col(name))
        for name in ("predicted_language", "commonest")
    ]
    return _build_metric_row(cases, "accuracy", *accuracies)


def evaluate_tag_suggestions(
    raw_repos: DataFrame, k: int = suggestions.NUM_SUGGESTIONS
) -> DataFrame:
    """Compute the hit rate at `k` on held-out tags against a popularity baseline."""
    repos, max_tags = materialize_with_metric(
        suggestions.hold_out_tags(repo_tags(raw_repos)), zeroifnull(F.max(size("tags")))
    )
    tag_counts = repos.select(explode("tags").alias("tag")).groupBy("tag").count()
    sorted_tags = sort_array(collect_list(struct(-col("count"), "tag")))["tag"]
    popular_tags = (
        tag_counts.orderBy(desc("count"), "tag").limit(max_tags + k).agg(sorted_tags)
    )

    suggested = suggestions.suggest_tags(repos, k).withColumnRenamed(
        "suggested_tag", "hidden_tag"
    )
    cases = (
        repos.filter(col("hidden_tag").isNotNull())
        .join(suggested, ["repo_id", "hidden_tag"], "left")
        .withColumn(
            "commonest", F.slice(array_except(popular_tags.scalar(), "tags"), 1, k)
        )
    )
    model_hit = col("suggestion_rank").isNotNull()
    baseline_hit = array_contains("commonest", col("hidden_tag"))
    return _build_metric_row(
        cases, "hit_rate", _fraction_where(model_hit), _fraction_where(baseline_hit)
    )
