"""Star growth over time by repo, tier, topic and tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    make_dt_interval,
    struct,
    unix_date,
    when,
)

from snapmart.functions.dates import date_range, week_of
from snapmart.functions.repos import is_active, is_very_popular, popularity_tier, tags
from snapmart.operators.keyed import top_per_key
from snapmart.operators.ranking import rank_large_groups
from snapmart.operators.timeline import with_previous
from snapmart.plans.staging import (
    daily_gains,
    daily_rows,
    repo_days_window,
    run_calendar,
    repo_timelines,
)

# A star increase is a spike if it meets both the absolute and percentage thresholds within SPIKE_DAYS.
SPIKE_MIN_STARS = 100
SPIKE_MIN_PERCENT = 10
SPIKE_DAYS = 3


def viral_repos(raw_repos: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top repos per date, ranked by stars gained per day since they were last seen."""
    gainers = daily_gains(raw_repos, "full_name").filter(col("delta_per_day") > 0)
    order_by = [desc("delta_per_day"), "repo_id"]
    top_repos = top_per_key(gainers, ["snapshot_date"], order_by, top_n, "viral_rank")
    metric_columns = ["stars", "star_delta", "delta_per_day"]
    return top_repos.select(
        "snapshot_date", "viral_rank", "repo_id", "full_name", *metric_columns
    )


def weekly_velocity(raw_repos: DataFrame) -> DataFrame:
    """Forward-fill daily stars between each repo's first and last snapshot and add the 7-day gain."""
    observations = repo_timelines(raw_repos, "stars").select(
        "repo_id",
        "stars",
        col("snapshot_date").alias("seen_on"),
        lead("snapshot_date").over(repo_days_window()).alias("next_seen"),
    )
    filled = observations.withColumn(
        "snapshot_date", explode(date_range("seen_on", col("next_seen")))
    )
    return filled.select(
        "repo_id",
        "snapshot_date",
        (col("snapshot_date") == col("seen_on")).alias("observed"),
        "stars",
        (col("stars") - lag("stars", 7).over(repo_days_window())).alias("gain_7d"),
    )


def tier_transitions(raw_repos: DataFrame) -> DataFrame:
    """Count repo transitions between popularity tiers per week."""
    transitions = repo_timelines(raw_repos, "stars").select(
        "repo_id",
        week_of("snapshot_date").alias("week_start"),
        lag(popularity_tier()).over(repo_days_window()).alias("from_tier"),
        popularity_tier().alias("to_tier"),
    )
    return (
        transitions.filter(col("from_tier") != col("to_tier"))
        .groupBy(*transitions.columns)
        .count()
        .groupBy("week_start", "from_tier", "to_tier")
        .agg(F.sum("count").alias("moves"), count("*").alias("repo_count"))
    )


def topic_rank_moves(raw_repos: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each topic's daily top repos by stars, with their rank on the previous run date.

    The previous rank may fall outside the top N. It is computed by counting the repos that ranked
    higher, which avoids a full sort of the topic.
    """
    daily = daily_rows(raw_repos, "source_topic", "stars", "is_archived").filter(
        is_active()
    )
    order_by = [desc("stars"), "repo_id"]
    top_repos = top_per_key(
        daily, ["snapshot_date", "source_topic"], order_by, top_n, "topic_rank"
    )
    output_columns = ["snapshot_date", "source_topic", "topic_rank", "repo_id", "stars"]

    prev_run_keys = ["prev_run_date", "source_topic"]
    prev_standings = daily.select(
        col("snapshot_date").alias("prev_run_date"),
        "source_topic",
        "repo_id",
        struct(-col("stars"), "repo_id").alias("standing"),
    )
    topic_peers = prev_standings.select(*prev_run_keys, col("standing").alias("rival"))
    prev_ranks = (
        top_repos.join(run_calendar(raw_repos), "snapshot_date")
        .join(prev_standings, [*prev_run_keys, "repo_id"])
        .join(topic_peers, prev_run_keys)
        .filter(col("rival") <= col("standing"))
        .groupBy("snapshot_date", "repo_id")
        .agg(count("*").alias("prev_rank"))
    )
    ranks = top_repos.join(prev_ranks, ["snapshot_date", "repo_id"], "left").select(
        *output_columns, "prev_rank"
    )
    return ranks.withColumn("rank_change", col("prev_rank") - col("topic_rank"))


def topic_traction(raw_repos: DataFrame) -> DataFrame:
    """Rank tags by their repos' weekly star gains, with the previous week's gain for comparison."""
    # Aggregate per repo and week while still partitioned by repo, so only tag totals are reshuffled.
    weekly = (
        daily_gains(raw_repos, "topics")
        .filter(col("star_delta").isNotNull())
        .groupBy("repo_id", week_of("snapshot_date").alias("week_start"), "topics")
        .agg(F.sum("star_delta").alias("gain"))
        .withColumn("tag", explode(tags()))
        .groupBy("repo_id", "week_start", "tag")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("week_start", "tag")
        .agg(count("*").alias("repo_count"), F.sum("gain").alias("stars_gained"))
    )
    prev_week_window = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    week_over_week = weekly.withColumn(
        "prev_stars_gained", F.max("stars_gained").over(prev_week_window)
    )
    return rank_large_groups(
        week_over_week, ["week_start"], [desc("stars_gained"), "tag"], "traction_rank"
    )


def daily_topic_totals(raw_repos: DataFrame) -> DataFrame:
    """Return active repo and star totals per date and topic, or zeros if all repos are archived."""
    daily = daily_rows(raw_repos, "source_topic", "stars", "is_archived")
    return daily.groupBy("snapshot_date", "source_topic").agg(
        count_if(is_active()).alias("repo_count"),
        F.sum(when(is_active(), col("stars")).otherwise(0)).alias("total_stars"),
        count_if(is_active() & is_very_popular()).alias("very_popular_repos"),
    )


def snapshot_deltas(raw_repos: DataFrame) -> DataFrame:
    """Return each snapshot with its star delta from the previous one and an `is_spike` flag."""
    snapshots = raw_repos.select("repo_id", "snapshot_at", "full_name", "stars")
    lagged = with_previous(
        snapshots, "repo_id", "snapshot_at", ["snapshot_at", "stars"], "before"
    )
    star_delta = col("stars") - col("before.stars")
    window_end = col("before.snapshot_at") + make_dt_interval(days=lit(SPIKE_DAYS))
    is_spike = (
        (col("snapshot_at") <= window_end)
        & (star_delta >= SPIKE_MIN_STARS)
        & (star_delta * 100 >= col("before.stars") * SPIKE_MIN_PERCENT)
    )
    return lagged.select(
        *snapshots.columns,
        col("before.snapshot_at").alias("prev_snapshot_at"),
        star_delta.alias("star_delta"),
        is_spike.eqNullSafe(True).alias("is_spike"),
    )
