"""ML queries that train on the history and run inference in a single call."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from snapmart.models import (
    forecast,
    main_language,
    scorecard,
    stacks,
    suggestions,
    themes,
)
from snapmart.operators.stacking import union_with_label
from snapmart.plans.tags import repo_tags
from snapmart.queries import REPORTING_DATE
from snapmart.runtime import run_concurrently
from snapmart.sources.inputs import read_languages, read_repos
from snapmart.sources.warehouse import Warehouse

# Default training cutoff date (inclusive) for forecasts.
FORECAST_CUTOFF = REPORTING_DATE - timedelta(forecast.HORIZON_DAYS)

STACK_PROFILES = "models/stack_profiles"


def star_forecast(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each trending repo's stars one week after `cutoff`, using history up to that date."""
    return forecast.star_forecast(read_repos(spark, folder), cutoff)


def fast_grower_prediction(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Predict each trending repo's probability of fast growth in the week after `cutoff`."""
    return forecast.fast_growers(read_repos(spark, folder), cutoff)


def primary_language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the primary language of unlabeled and held-out repos from description and tags."""
    return main_language.predict(read_repos(spark, folder))


def language_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster active repos into 12 technology stacks and write each stack's profile."""
    assignments, profiles = stacks.cluster_repos(
        read_repos(spark, folder), read_languages(spark, folder)
    )
    Warehouse.scratch(spark).publish(STACK_PROFILES, profiles)
    return assignments


def topic_suggestions(
    spark: SparkSession, folder: str, hold_out_every: int = suggestions.HOLD_OUT_EVERY
) -> DataFrame:
    """Recommend five new tags for each repo.

    One in every `hold_out_every` repos has a tag held out for evaluation; 0 disables the holdout.
    """
    repos = repo_tags(read_repos(spark, folder))
    return suggestions.suggest_tags(suggestions.hold_out_tags(repos, hold_out_every))


def description_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract themes from repo descriptions, with their search coverage and weekly stars."""
    return themes.weekly_themes(read_repos(spark, folder))


def model_scorecard(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Evaluate each predictive model against a simple baseline on held-out data."""
    repos = read_repos(spark, folder)
    evaluators = {
        "star_forecast": lambda: scorecard.star_forecast(repos, cutoff),
        "fast_grower_prediction": lambda: scorecard.evaluate_growth_classifier(
            repos, cutoff
        ),
        "primary_language_prediction": lambda: scorecard.primary_language(repos),
        "topic_suggestions": lambda: scorecard.evaluate_tag_suggestions(repos),
    }
    return union_with_label(
        dict(zip(evaluators, run_concurrently(spark, *evaluators.values()))), "model"
    )
