"""One-week forecasts of each repo's star count and probability of fast growth.

The history is bucketed into weeks counted back from the cutoff. Each training example pairs a
repo's state at the end of an earlier week with the outcome of the following week.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    datediff,
    desc,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    max_by,
    signum,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from snapmart.functions.dates import day_of, days_since
from snapmart.plans.staging import daily_gains
from snapmart.runtime import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
# Fast growth requires at least this percentage gain within the horizon, and at least one star.
FAST_GROWTH_PERCENT = 3
# Daily gains or losses above this fraction of the stars are outliers, excluded from the usual pace.
BURST_SHARE = 0.04
# Weight of each forecast factor's prior, as an equivalent number of examples.
PRIOR_EXAMPLES = 5
MAX_ITERATIONS = 20


def weekly_states(raw_repos: DataFrame, cutoff: date) -> DataFrame:
    """Return each repo's stars and pace at the cutoff and on the same weekday of each earlier week.

    A pace is a daily gain extrapolated over the horizon, as a fraction of the repo's stars. It is
    null if the repo has too little history. `next_stars` is null at the cutoff and wherever the
    repo has no snapshot a week later.
    """
    history = raw_repos.filter(day_of("snapshot_at") <= lit(cutoff))
    days_back = datediff(lit(cutoff), "snapshot_date")
    elapsed_days = datediff("snapshot_date", "prev_date")
    is_inlier = F.abs("delta_per_day") <= greatest(col("stars") * BURST_SHARE, lit(1))
    weekly_stats = (
        daily_gains(history, "created_at")
        .withColumn("age", days_since("created_at", col("snapshot_date")))
        .groupBy("repo_id", floor(days_back / HORIZON_DAYS).alias("weeks_back"))
        .agg(
            (F.min(days_back) % HORIZON_DAYS == 0).alias("seen_at_end"),
            F.sum("star_delta").alias("gain"),
            F.sum(elapsed_days).alias("days"),
            F.sum(when(is_inlier, col("star_delta"))).alias("calm_gain"),
            F.sum(when(is_inlier, elapsed_days)).alias("calm_days"),
            *[
                max_by(c, "snapshot_date").alias(c)
                for c in ("stars", "delta_per_day", "age")
            ],
        )
    )

    def to_pace(stars_per_day: Column) -> Column:
        return stars_per_day * HORIZON_DAYS / (col("stars") + 1)

    window = Window.partitionBy("repo_id").orderBy(desc("weeks_back"))
    stars_at_end = when(col("seen_at_end"), col("stars"))
    states = weekly_stats.select(
        "repo_id",
        "weeks_back",
        "seen_at_end",
        "stars",
        "age",
        to_pace(
            F.sum("calm_gain").over(window) / F.sum("calm_days").over(window)
        ).alias("usual_pace"),
        to_pace(col("gain") / col("days")).alias("week_pace"),
        to_pace(col("delta_per_day")).alias("last_pace"),
        F.max(stars_at_end).over(window.rangeBetween(1, 1)).alias("next_stars"),
    )
    return states.filter("seen_at_end").drop("seen_at_end")


def _select_at_cutoff(states: DataFrame, prediction: Column) -> DataFrame:
    return states.filter(col("weeks_back") == 0).select("repo_id", "stars", prediction)


def _shrunk_median(factor: Column, prior: float) -> Column:
    """Aggregate `factor` to its median, shrunk towards `prior` more strongly for small samples.

    Values are rounded to three decimals on a log scale. This bounds the number of distinct values
    Spark has to keep for an exact median.
    """
    log_median = F.median(signum(factor) * F.round(log1p(F.abs(factor)), 3))
    median = signum(log_median) * expm1(F.abs(log_median))
    count = F.count(factor)
    return (zeroifnull(median) * count + prior * PRIOR_EXAMPLES) / (
        count + PRIOR_EXAMPLES
    )


def star_forecast(raw_repos: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_stars` one week ahead for each repo with a snapshot on the cutoff date.

    The forecast extrapolates the usual pace and adds the carryover from any ongoing burst. The
    weights of both, and the pace of new repos, are estimated from earlier weeks. Medians keep
    unpredictable bursts from biasing every forecast upwards.
    """
    states = materialize(weekly_states(raw_repos, cutoff))
    base_stars = col("stars") + 1
    usual_pace = col("usual_pace")
    last_pace = col("last_pace")
    growth = (col("next_stars") - col("stars")) / base_stars
    burst_pace = when(last_pace > BURST_SHARE * HORIZON_DAYS, last_pace)
    persistence, burst_carryover, cold_start_pace = states.agg(
        _shrunk_median(
            when(
                burst_pace.isNull() & (usual_pace > 0), try_divide(growth, usual_pace)
            ),
            1.0,
        ),
        _shrunk_median((growth - zeroifnull(usual_pace)) / burst_pace, 0.0),
        _shrunk_median(when(last_pace.isNull(), growth), 0.0),
    ).first()

    baseline_growth = coalesce(usual_pace * persistence, lit(cold_start_pace))
    expected_growth = baseline_growth + zeroifnull(burst_pace) * burst_carryover
    predicted_stars = greatest(col("stars") + base_stars * expected_growth, lit(0.0))
    return _select_at_cutoff(states, predicted_stars.alias("predicted_stars"))


def is_fast_growth(stars: Column, later_stars: Column) -> Column:
    """Return whether the change from `stars` to `later_stars` qualifies as fast growth."""
    gain = later_stars - stars
    return (gain >= 1) & (gain * 100 >= stars * FAST_GROWTH_PERCENT)


def _log_scaled_percent(pace: str) -> Column:
    """Convert a pace to a percentage and apply asinh, which is logarithmic away from zero."""
    percent = zeroifnull(pace) * 100
    # Spark's asinh returns negative infinity for large negative inputs.
    return signum(percent) * asinh(F.abs(percent))


def _fit_log_odds(states: DataFrame, features: Sequence[Column]) -> Column | None:
    """Fit the log-odds of fast growth by logistic regression. Return None if a class is missing."""
    examples = states.dropna(subset="next_stars").select(
        array_to_vector(array(*features)).alias("features"),
        is_fast_growth(col("stars"), col("next_stars")).cast("double").alias("label"),
    )
    if not examples.agg(F.min("label") < F.max("label")).first()[0]:
        return None
    model = LogisticRegression(regParam=0.001, maxIter=MAX_ITERATIONS).fit(examples)
    # Round for determinism: the last digits depend on task completion order.
    terms = [
        round(float(weight), 5) * value
        for weight, value in zip(model.coefficients, features)
    ]
    return sum(terms, lit(round(model.intercept, 5)))


def fast_growers(raw_repos: DataFrame, cutoff: date) -> DataFrame:
    """Predict next week's `probability` of fast growth for each repo observed at the cutoff."""
    states = materialize(weekly_states(raw_repos, cutoff))
    scaled_usual, scaled_week, scaled_last = map(
        _log_scaled_percent, ("usual_pace", "week_pace", "last_pace")
    )
    age_decay = zeroifnull(1 / sqrt(F.abs("age") + 1))
    log_odds = _fit_log_odds(
        states, [scaled_usual, scaled_week, scaled_last, log1p("stars"), age_decay]
    )
    if log_odds is None:
        log.warning(
            "without both fast and slow growers, repos are rated by their usual pace"
        )
        log_odds = scaled_usual - asinh(lit(FAST_GROWTH_PERCENT))
    return _select_at_cutoff(states, (1 / (1 + exp(-log_odds))).alias("probability"))
