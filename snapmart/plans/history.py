"""Repo lifecycle and change history, and point-in-time views of the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from snapmart.functions.dates import day_of, days_since, week_of
from snapmart.functions.repos import is_active, popularity_tier, stars_per_day
from snapmart.operators.graph import connected_components
from snapmart.operators.keyed import latest_per_key
from snapmart.operators.skew import combine_by_key, skew_safe_left_join
from snapmart.operators.timeline import build_validity_periods
from snapmart.plans.staging import repo_days_window, run_calendar, repo_timelines
from snapmart.runtime import materialize
from snapmart.sources.warehouse import (
    DATE_COLUMN,
    KEYS,
    RAW_SCHEMAS,
    with_date_partition,
)

VERSIONED_COLUMNS = ("full_name", "primary_language", "license", "is_archived")
CHANGE_FEED_COLUMNS = ("full_name", "stars", "forks", "open_issues", "is_archived")


def compacted(history: DataFrame, table_name: str) -> DataFrame:
    """Keep a history table's latest row per key and date, counting source rows in `rows_merged`.

    The result is range-partitioned by date and key, so it can be written without another shuffle.
    Counts from an earlier compaction are preserved.
    """
    grain = [DATE_COLUMN, *KEYS[table_name]]
    weight = col("rows_merged") if "rows_merged" in history.columns else lit(1)
    row_struct = struct(*RAW_SCHEMAS[table_name].names)
    packed = with_date_partition(history).select(
        *grain, row_struct.alias("row"), weight.alias("rows_merged")
    )

    def merge_rows(df: DataFrame) -> DataFrame:
        latest_row = max_by("row", "row.snapshot_at").alias("row")
        return df.groupBy(*grain).agg(
            latest_row, F.sum("rows_merged").alias("rows_merged")
        )

    daily = combine_by_key(
        packed, "repo_id", merge_rows, lambda df: df.repartitionByRange(*grain)
    )
    return daily.select("row.*", DATE_COLUMN, "rows_merged")


def attribute_history(raw_repos: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of repo name, primary language, license and archived flag."""
    return build_validity_periods(
        raw_repos, "repo_id", "snapshot_at", VERSIONED_COLUMNS
    )


def new_repos_per_day(raw_repos: DataFrame) -> DataFrame:
    """Count observed, new and cumulative repos per date."""
    observations = repo_timelines(raw_repos).withColumn(
        "nth", row_number().over(repo_days_window())
    )
    daily = observations.groupBy("snapshot_date").agg(
        count("*").alias("repos_seen"), count_if(col("nth") == 1).alias("new_repos")
    )
    return daily.withColumn(
        "total_repos", F.sum("new_repos").over(Window.orderBy("snapshot_date"))
    )


def change_feed(raw_repos: DataFrame) -> DataFrame:
    """Return an event for each repo that entered, left or changed between consecutive run dates."""
    calendar = run_calendar(raw_repos)
    daily = repo_timelines(raw_repos, *CHANGE_FEED_COLUMNS).join(
        calendar, "snapshot_date"
    )
    run_number = col("run_number")
    with_adjacent_runs = daily.withColumns(
        {
            "was_there": lag(run_number)
            .over(repo_days_window())
            .eqNullSafe(run_number - 1),
            "stays": lead(run_number)
            .over(repo_days_window())
            .eqNullSafe(run_number + 1),
            "old": lag(struct(*CHANGE_FEED_COLUMNS)).over(repo_days_window()),
        }
    )
    diff_columns = concat_ws(
        ",", *[when(~col(c).eqNullSafe(col("old")[c]), c) for c in CHANGE_FEED_COLUMNS]
    )

    def build_event(
        date_column: str,
        change_type: str,
        old_stars: Column,
        new_stars: Column,
        changed_columns: Column,
    ) -> Column:
        return struct(
            col(date_column).alias("snapshot_date"),
            "repo_id",
            lit(change_type).alias("change_type"),
            changed_columns.alias("changed_columns"),
            old_stars.alias("old_stars"),
            new_stars.alias("new_stars"),
        )

    stars, null = col("stars"), lit(None)
    entry_or_change_event = when(
        col("was_there") & (diff_columns != ""),
        build_event("snapshot_date", "changed", col("old.stars"), stars, diff_columns),
    ).when(
        ~col("was_there") & (run_number > 1),
        build_event("snapshot_date", "entered", null, stars, null),
    )
    exit_event = when(
        ~col("stays") & col("next_run_date").isNotNull(),
        build_event("next_run_date", "left", stars, null, null),
    )
    events = with_adjacent_runs.select(inline(array(entry_or_change_event, exit_event)))
    return events.filter(col("change_type").isNotNull())


def presence_streaks(raw_repos: DataFrame) -> DataFrame:
    """Return each streak of consecutive run dates on which a repo was observed."""

    def aggregate_daily_peaks(df: DataFrame) -> DataFrame:
        return df.groupBy("repo_id", DATE_COLUMN).agg(F.max("stars").alias("stars"))

    observations = with_date_partition(raw_repos).select(
        "repo_id", DATE_COLUMN, "stars"
    )
    daily = combine_by_key(observations, "repo_id", aggregate_daily_peaks).join(
        run_calendar(raw_repos), DATE_COLUMN
    )
    # Gaps and islands: the number of runs a repo has missed is constant within a streak.
    missed_runs = col("run_number") - row_number().over(repo_days_window())
    streaks = daily.withColumn("missed", missed_runs).groupBy("repo_id", "missed")
    return streaks.agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        count("*").alias("run_dates"),
        F.max("stars").alias("peak_stars"),
        bool_or(col("next_run_date").isNull()).alias("ongoing"),
    ).drop("missed")


def cohort_retention(raw_repos: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of repos grouped by the week they were first seen."""
    repo_weeks = raw_repos.select(
        "repo_id", week_of("snapshot_at").alias("week")
    ).distinct()
    cohorts = (
        repo_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("repo_id"))
        )
        .groupBy("cohort_week", "week")
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("week", "count"))).alias("seen"),
            F.max("week").alias("last_seen"),
        )
        # The unpartitioned window is safe because only one row per cohort week remains.
        .withColumn("last_week", F.max("last_seen").over(Window.partitionBy()))
    )
    grid = cohorts.select(
        "*",
        posexplode(sequence("cohort_week", "last_week", expr("interval 7 days"))).alias(
            "week_offset", "week"
        ),
    )
    return grid.select(
        "cohort_week",
        col("week_offset").cast("long"),
        col("seen")[col("cohort_week")].alias("cohort_size"),
        coalesce(col("seen")[col("week")], lit(0)).alias("repos_seen"),
    ).withColumn("retention", col("repos_seen") / col("cohort_size"))


def weekly_trending_repos(raw_repos: DataFrame, raw_languages: DataFrame) -> DataFrame:
    """Return the repo mart's main metrics as of each Sunday in the history.

    All Sundays are computed in one pass: a repo's latest row in a week is forward-filled until the
    week of its next row.
    """
    last_date = raw_repos.agg(F.max(day_of("snapshot_at"))).scalar()
    columns = [
        "repo_id",
        "snapshot_at",
        "full_name",
        "stars",
        "is_archived",
        "created_at",
    ]
    snapshots = raw_repos.select(
        *columns, date_add(week_of("snapshot_at"), 6).alias("sunday")
    )
    next_sunday = lead("sunday").over(Window.partitionBy("repo_id").orderBy("sunday"))
    validity_periods = (
        latest_per_key(snapshots, ["repo_id", "sunday"])
        .withColumn("next_sunday", next_sunday)
        .withColumn("until", least(date_sub("next_sunday", 1), last_date))
        .filter(is_active() & (col("sunday") <= col("until")))
    )
    adoption_dates = (
        raw_languages.groupBy("repo_id", "language")
        .agg(F.min(day_of("snapshot_at")).alias("since"))
        .groupBy("repo_id")
        .agg(collect_list("since").alias("adopted_on"))
    )
    weekly = validity_periods.join(adoption_dates, "repo_id", "left").withColumn(
        "as_of", explode(sequence("sunday", "until", expr("interval 7 days")))
    )
    language_count = array_size(
        F.filter("adopted_on", lambda adoption_date: adoption_date <= col("as_of"))
    )
    return weekly.select(
        "as_of",
        "repo_id",
        "full_name",
        "stars",
        popularity_tier().alias("popularity_tier"),
        coalesce(language_count, lit(0)).cast("long").alias("language_count"),
        stars_per_day(days_since("created_at", col("as_of"))).alias("stars_per_day"),
    )


def name_lineage(raw_repos: DataFrame) -> DataFrame:
    """Group repos that have ever shared a full name, directly or transitively.

    Each repo is linked only to the lowest repo ID that used the name, which avoids all-pairs edges.
    """
    repo_names = materialize(
        raw_repos.groupBy("repo_id", "full_name").agg(
            F.max("snapshot_at").alias("last_used")
        )
    )
    shared_names = (
        repo_names.groupBy("full_name")
        .agg(F.min("repo_id").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = (
        skew_safe_left_join(repo_names, shared_names, "full_name")
        .dropna()
        .withColumnRenamed("repo_id", "a")
    )
    nodes = repo_names.groupBy(col("repo_id").alias("node")).agg(
        count("*").alias("name_count"),
        max_by("full_name", "last_used").alias("latest_name"),
    )
    return connected_components(nodes, edges).select(
        col("node").alias("repo_id"),
        col("component").alias("lineage_id"),
        col("component_size").alias("lineage_size"),
        "name_count",
        "latest_name",
    )
