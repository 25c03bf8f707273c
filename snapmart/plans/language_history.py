"""Language trends over time, and point-in-time joins between languages and repo state.

As in `snapmart.plans.languages`, per-repo language lists and per-language totals are assumed small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from snapmart.functions.dates import day_of, date_range, epoch_hours, week_of
from snapmart.functions.numbers import WIDE_INTEGER, to_basis_points
from snapmart.functions.repos import is_active
from snapmart.operators.keyed import first_per_key, latest_per_key
from snapmart.operators.ranking import rank_small_groups
from snapmart.operators.skew import combine_by_key
from snapmart.operators.timeline import as_of_join
from snapmart.plans.marts import MIN_REPOS
from snapmart.plans.staging import repo_days_window, run_calendar, repo_timelines


def mix_shift(raw_languages: DataFrame) -> DataFrame:
    """Measure the change in each repo's language mix between its first and latest breakdown."""
    repo_window = Window.partitionBy("repo_id")
    first_last_shares = raw_languages.groupBy("repo_id", "language").agg(
        F.min("snapshot_at").alias("since"),
        F.max("snapshot_at").alias("until"),
        min_by(to_basis_points("pct"), "snapshot_at").alias("old"),
        max_by(to_basis_points("pct"), "snapshot_at").alias("new"),
    )
    comparison = (
        first_last_shares.withColumn("first_at", F.min("since").over(repo_window))
        .withColumn("last_at", F.max("until").over(repo_window))
        .filter(col("first_at") < col("last_at"))
        .withColumn("old", when(col("since") == col("first_at"), col("old")))
        .withColumn("new", when(col("until") == col("last_at"), col("new")))
    )
    old_share, new_share = col("old"), col("new")

    def get_top_language(share: Column) -> Column:
        return min_by("language", when(share.isNotNull(), struct(-share, "language")))

    return comparison.groupBy("repo_id", "first_at", "last_at").agg(
        count_if(old_share.isNull() & new_share.isNotNull()).alias("languages_added"),
        count_if(old_share.isNotNull() & new_share.isNull()).alias("languages_dropped"),
        (F.sum(F.abs(zeroifnull(new_share) - zeroifnull(old_share))) / 200).alias(
            "shift_pct"
        ),
        get_top_language(old_share).alias("old_leader"),
        get_top_language(new_share).alias("new_leader"),
    )


def _daily_languages(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per repo, language and `snapshot_date`, partitioned by repo."""
    dated = snapshots.withColumn("snapshot_date", day_of("snapshot_at"))
    grain = ["repo_id", "language", "snapshot_date"]
    return combine_by_key(dated, "repo_id", lambda df: latest_per_key(df, grain))


def _delta_from_previous(value: Column, window: WindowSpec) -> Column:
    return value - lag(value, 1, 0).over(window)


def _repo_change_points(raw_repos: DataFrame) -> DataFrame:
    """Collect each repo's active-flag and star deltas as `steps`, and flag changes as `switches`."""
    active_flag = coalesce(is_active(), lit(False)).cast("long")
    deltas = repo_timelines(raw_repos, "stars", "is_archived").select(
        "repo_id",
        col("snapshot_date").alias("repo_date"),
        _delta_from_previous(active_flag, repo_days_window()).alias("counts"),
        _delta_from_previous(active_flag * col("stars"), repo_days_window()).alias(
            "stars"
        ),
    )
    delta = struct("repo_date", "counts", "stars")
    active_changed = col("counts") != 0
    return (
        deltas.filter(active_changed | (col("stars") != 0))
        .groupBy("repo_id")
        .agg(
            collect_list(delta).alias("steps"),
            collect_list(when(active_changed, delta)).alias("switches"),
        )
    )


def _language_change_points(raw_languages: DataFrame) -> DataFrame:
    """Return the dates when a repo `adopted` a language or its size changed, including from null."""
    window = Window.partitionBy("repo_id", "language").orderBy("snapshot_date")
    sizes = _daily_languages(
        raw_languages.select("repo_id", "language", "snapshot_at", "bytes")
    )
    deltas = sizes.select(
        "repo_id",
        "language",
        col("snapshot_date").alias("language_date"),
        lag("snapshot_date").over(window).isNull().alias("adopted"),
        _delta_from_previous(zeroifnull("bytes"), window).alias("bytes"),
        _delta_from_previous(col("bytes").isNotNull().cast("long"), window).alias(
            "sized"
        ),
    )
    return deltas.filter(col("adopted") | (col("bytes") != 0) | (col("sized") != 0))


def _daily_changes(raw_repos: DataFrame, raw_languages: DataFrame) -> DataFrame:
    """Compute the daily deltas of each language's totals.

    A repo's contribution to a language is a repo metric times a language metric, and both are step
    functions. Each pair of deltas therefore contributes its product on the later of the two dates.
    Star-only deltas matter only for a language's adoption, so they are never paired with its many
    size changes.
    """
    adopted = col("adopted").cast("long")
    relevant_deltas = when(col("adopted"), col("steps")).otherwise(col("switches"))
    return (
        _language_change_points(raw_languages)
        .join(_repo_change_points(raw_repos), "repo_id")
        .select("*", inline(relevant_deltas))
        .groupBy("language", greatest("repo_date", "language_date").alias("changed_on"))
        .agg(
            *[F.sum(col(name) * adopted).alias(name) for name in ("counts", "stars")],
            *[
                F.sum(col(name) * col("counts")).alias(name)
                for name in ("bytes", "sized")
            ],
        )
    )


def trends_daily(
    raw_repos: DataFrame, raw_languages: DataFrame, min_repos: int = MIN_REPOS
) -> DataFrame:
    """Return the language mart's counts and ranks as of every run date.

    Totals are cumulative sums of daily deltas, which avoids rebuilding the mart for each date.
    """
    calendar = run_calendar(raw_repos)
    window = Window.partitionBy("language").orderBy("changed_on")
    totals = _daily_changes(raw_repos, raw_languages).select(
        "language",
        "changed_on",
        lead("changed_on").over(window).alias("next_change"),
        F.sum("counts").over(window).alias("repo_count"),
        when(F.sum("sized").over(window) > 0, F.sum("bytes").over(window)).alias(
            "total_bytes"
        ),
        F.sum("stars").over(window).alias("total_stars_in_repos"),
    )
    end_date = date_add(raw_repos.agg(F.max(day_of("snapshot_at"))).scalar(), 1)
    daily = (
        totals.withColumn("next_change", least("next_change", end_date))
        .filter(
            (col("repo_count") >= min_repos) & (col("changed_on") < col("next_change"))
        )
        .withColumn(
            "snapshot_date", explode(date_range("changed_on", col("next_change")))
        )
    )
    return daily.join(calendar, "snapshot_date", "semi").select(
        "snapshot_date",
        "language",
        "repo_count",
        "total_bytes",
        "total_stars_in_repos",
        rank_small_groups(["snapshot_date"], desc("repo_count"), "language").alias(
            "rank_by_repos"
        ),
    )


def _gains_with_breakdown(raw_repos: DataFrame, raw_languages: DataFrame) -> DataFrame:
    """Return each daily star `gain` once per language in the repo's breakdown as of that date."""
    keys = ["repo_id", "snapshot_at"]
    unioned = raw_languages.select(
        *keys, "language", to_basis_points("pct").alias("share")
    ).unionByName(raw_repos.select(*keys, "stars"), allowMissingColumns=True)
    entry = when(
        col("language").isNotNull(), struct("snapshot_at", "language", "share")
    )
    daily = (
        _daily_languages(unioned)
        .groupBy("repo_id", "snapshot_date")
        .agg(
            F.max("stars").alias("stars"),
            F.max(entry["snapshot_at"]).alias("fetched_at"),
            collect_list(entry).alias("entries"),
        )
    )
    preceding_window = repo_days_window().rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = repo_days_window().rowsBetween(Window.unboundedPreceding, 0)
    breakdown = when(col("fetched_at").isNotNull(), struct("fetched_at", "entries"))
    gains = daily.select(
        "repo_id",
        week_of("snapshot_date").alias("week_start"),
        (col("stars") - last("stars", True).over(preceding_window)).alias("gain"),
        last(breakdown, True).over(cumulative_window).alias("fetch"),
    )
    shares = gains.filter(col("gain").isNotNull()).select("*", inline("fetch.entries"))
    return shares.filter(col("snapshot_at") == col("fetch.fetched_at"))


def weekly_language_traction(
    raw_repos: DataFrame, raw_languages: DataFrame
) -> DataFrame:
    """Attribute weekly star gains to languages using each repo's point-in-time breakdown."""
    weekly = (
        _gains_with_breakdown(raw_repos, raw_languages)
        .groupBy("repo_id", "week_start", "language")
        .agg(F.sum(col("gain") * col("share")).cast(WIDE_INTEGER).alias("received"))
        .groupBy("week_start", "language")
        .agg(count("*").alias("repo_count"), F.sum("received").alias("received"))
    )
    return weekly.select(
        "week_start",
        "language",
        "repo_count",
        (col("received") / 10_000).cast("double").alias("attributed_stars"),
        rank_small_groups(["week_start"], desc("received"), "language").alias(
            "traction_rank"
        ),
    )


def with_repo_state(raw_languages: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Add the repo's stars, topic and archived flag to each language row with an as-of join."""
    attributes = ["stars", "source_topic", "is_archived"]
    states = raw_repos.select("repo_id", "snapshot_at", *attributes)
    shares = raw_languages.select("repo_id", "language", "snapshot_at", "pct")
    return as_of_join(shares, states, "repo_id", "snapshot_at", "repo").select(
        *shares.columns,
        col("repo.snapshot_at").alias("repo_snapshot_at"),
        *[f"repo.{name}" for name in attributes],
    )


def _bucket_by_repo_and_hour(
    snapshots: DataFrame, hours: Column, arrival_column: str, prefix: str
) -> DataFrame:
    """Bucket rows by `hours` and deduplicate by earliest arrival, partitioned by repo and hour."""
    partition_keys = ["repo_id", "hour"]
    value_columns = snapshots.drop("repo_id", arrival_column).columns
    deduplicated = combine_by_key(
        snapshots.withColumn("hour", hours),
        "repo_id",
        lambda df: first_per_key(df, [*partition_keys, *value_columns], arrival_column),
        shuffle=lambda df: df.repartition(*partition_keys),
    )
    renames = {
        "snapshot_at": f"{prefix}_snapshot_at",
        arrival_column: f"{prefix}_arrival",
    }
    return deduplicated.withColumnsRenamed(renames)


def join_snapshot_languages(
    repos: DataFrame, languages: DataFrame, arrival_column: str
) -> DataFrame:
    """Join each distinct row of `repos` to that repo's language rows within the following hour.

    Duplicate rows may differ in `arrival_column`; each joined pair gets the earliest value at which
    both rows had arrived. The hour bucket is part of the join key, so a row is compared with only
    two hours of its repo's rows rather than the full history.
    """
    hour = epoch_hours("snapshot_at")
    window_start = col("repo_snapshot_at")
    window_end = window_start + expr("interval 1 hour")
    return (
        _bucket_by_repo_and_hour(
            repos, explode(array(hour, hour + 1)), arrival_column, "repo"
        )
        .join(
            _bucket_by_repo_and_hour(languages, hour, arrival_column, "language"),
            ["repo_id", "hour"],
        )
        .filter(col("language_snapshot_at").between(window_start, window_end))
        .withColumn(arrival_column, greatest("repo_arrival", "language_arrival"))
        .drop("hour", "repo_arrival", "language_arrival")
    )
