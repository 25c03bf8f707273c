"""Predict a repo's primary language from its description and tags.

The model is naive Bayes, stored as a table of counts and applied with a join, so neither the
vocabulary nor the model has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline_outer,
    lit,
    log,
    min_by,
    struct,
    transform,
)

from snapmart.functions.repos import description_words, tags
from snapmart.operators.skew import skew_safe_left_join
from snapmart.plans.staging import current_repos
from snapmart.runtime import materialize

# Hold out one in every N labelled repos for evaluation.
HOLD_OUT_EVERY = 5
# Pseudo-count added to a term's observed and expected counts to reduce noise.
SMOOTHING = 1.0
# A term counts towards a language only if both its lift and the language's share of its occurrences
# reach these thresholds. Otherwise it would be spuriously associated with many rare languages.
MIN_LIFT = 1.5
MIN_SHARE = 0.02


def is_training_example() -> Column:
    """Return whether a repo has a primary language and is not held out."""
    return col("primary_language").isNotNull() & (col("repo_id") % HOLD_OUT_EVERY != 0)


def _terms() -> Column:
    """Return the description words and tags, prefixing tags with `#` to avoid collisions."""
    return concat(
        description_words(), transform(tags(), lambda tag: concat(lit("#"), tag))
    )


def _compute_term_weights(training_repos: DataFrame, priors: DataFrame) -> DataFrame:
    """Return each term's associated languages with prior and lift, dropping uninformative terms."""
    occurrences = training_repos.select("language", explode("terms").alias("term"))
    counts = skew_safe_left_join(
        occurrences.groupBy("term", "language").count(), priors, "language"
    )
    observed, total = col("count"), col("total")
    return (
        counts.withColumn("total", F.sum(observed).over(Window.partitionBy("term")))
        .withColumn("lift", (observed + SMOOTHING) / (col("prior") * total + SMOOTHING))
        .filter((col("lift") >= MIN_LIFT) & (observed >= total * MIN_SHARE))
        .groupBy("term")
        .agg(collect_list(struct("language", "prior", "lift")).alias("votes"))
    )


def predict(raw_repos: DataFrame) -> DataFrame:
    """Return a `predicted_language` for every current repo that is unlabelled or held out.

    Compare it with the `actual_language` of the held-out repos to estimate accuracy.
    Repos with no informative terms fall back to the most frequent language.
    """
    repos = materialize(
        current_repos(raw_repos).select(
            "repo_id",
            col("primary_language").alias("language"),
            is_training_example().alias("teaches"),
            _terms().alias("terms"),
        )
    )
    training_repos = repos.filter("teaches")
    inference_repos = repos.filter(~col("teaches"))
    class_share = count("*") / training_repos.agg(count("*")).scalar()
    priors = materialize(
        training_repos.groupBy("language").agg(class_share.alias("prior"))
    )

    terms = inference_repos.select("repo_id", explode("terms").alias("term"))
    weighted_terms = skew_safe_left_join(
        terms, _compute_term_weights(training_repos, priors), "term"
    )
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    score = F.sum(floor(log("lift") * 1e6)) + floor(log(F.max("prior")) * 1e6)
    predictions = (
        weighted_terms.select("repo_id", inline_outer("votes"))
        .dropna()
        .groupBy("repo_id", "language")
        .agg(score.alias("score"))
        .groupBy("repo_id")
        .agg(min_by("language", struct(-col("score"), "language")).alias("best"))
    )
    majority_class = priors.agg(
        min_by("language", struct(-col("prior"), "language"))
    ).scalar()
    return inference_repos.join(predictions, "repo_id", "left").select(
        "repo_id",
        col("language").alias("actual_language"),
        coalesce("best", majority_class).alias("predicted_language"),
    )
