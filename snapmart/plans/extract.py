"""Extract raw rows from parsed responses and report rejected records.

`items` is the output of `responses.parse_search_items` and `attempts` is the output of
`responses.parse_language_responses`. The run is a low-cardinality key with many rows per value,
so rows are always pre-aggregated before a shuffle on the run alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_values,
    max_by,
    sort_array,
    struct,
    when,
    window,
)

from snapmart.functions.numbers import rounded_ratio
from snapmart.operators.keyed import first_per_key, deduplicate_by_key
from snapmart.operators.skew import fits_broadcast, skew_safe_left_join
from snapmart.schemas import RAW_LANGUAGES, RAW_REPOS
from snapmart.sources.responses import OK, failure_reason, is_rate_limited, wait_seconds

_ITEM_KEY = ["response_id", "item_pos"]


def _is_complete_item() -> Column:
    return (col("item_pos") > 0) & col("reason").isNull()


def validate_runs(items: DataFrame) -> DataFrame:
    """Return counts per run, and whether all requests succeeded and all items are complete."""
    distinct_items = items.select(
        *_ITEM_KEY, "snapshot_at", "request_id", "status", "usable", "reason", "repo_id"
    ).distinct()
    request_count = count_distinct("request_id")
    success_count = count_distinct(when(col("usable"), col("request_id")))
    runs = distinct_items.groupBy(col("snapshot_at").alias("run_at")).agg(
        request_count.alias("requests"),
        (request_count - success_count).alias("failed_requests"),
        count_if(is_rate_limited()).alias("rate_limited"),
        count_if(col("item_pos") > 0).alias("item_count"),
        count_if(col("reason") == "incomplete").alias("incomplete_items"),
        count_distinct(when(_is_complete_item(), col("repo_id"))).alias("repo_count"),
    )
    return runs.withColumn(
        "passed", col("failed_requests") + col("incomplete_items") == 0
    )


def first_items(items: DataFrame) -> DataFrame:
    """Return the first complete item per run and repo, in topic list order."""
    complete_items = items.filter(_is_complete_item())
    return first_per_key(
        complete_items, ["snapshot_at", "repo_id"], "topic_pos", *_ITEM_KEY
    )


def extract_valid_run_repos(
    items: DataFrame, failed_runs: DataFrame, failed_run_count: int
) -> DataFrame:
    """Extract raw repo rows, excluding `failed_runs`, which has `failed_run_count` rows.

    Failed runs are dropped entirely, because a partial run would look as if repos had disappeared.
    """
    failed_run_keys = failed_runs.select(col("run_at").alias("snapshot_at"))
    if fits_broadcast(failed_run_count):
        failed_run_keys = broadcast(failed_run_keys)
    return first_items(items.join(failed_run_keys, "snapshot_at", "anti")).select(
        *RAW_REPOS.names
    )


def rejects(items: DataFrame) -> DataFrame:
    """Return each response that is unusable or has incomplete items, with its `rejects` array."""
    reject_list = sort_array(collect_set(struct("item_pos", "reason", "bad_fields")))
    rejected = items.filter(col("reason").isNotNull())
    return rejected.groupBy("response_id").agg(reject_list.alias("rejects"))


def with_response_bodies(rejected: DataFrame, searches: DataFrame) -> DataFrame:
    """Add the run, topic and raw body to the `rejected` responses, deduplicated by response ID."""
    raw_responses = searches.select("response_id", "run_at", "topic", "body")
    return deduplicate_by_key(
        raw_responses.join(rejected, "response_id"), ["response_id"]
    )


def explode_rejects(quarantined: DataFrame) -> DataFrame:
    """Return one row per unusable response or incomplete item in quarantine, with the reason."""
    exploded = quarantined.select("response_id", "run_at", "topic", inline("rejects"))
    return exploded.select(*_ITEM_KEY, "run_at", "topic", "reason", "bad_fields")


def language_rows(repos: DataFrame, attempts: DataFrame) -> DataFrame:
    """Extract raw language rows for `repos` from the latest usable response per run and repo.

    Percentages use a total computed before the response is exploded, which avoids a shuffle.
    """
    usable = attempts.filter(col("sizes").isNotNull()).withColumnRenamed(
        "run_at", "snapshot_at"
    )
    join_keys = ["snapshot_at", "full_name"]
    latest_responses = first_per_key(usable, join_keys, desc("response_id")).withColumn(
        "total",
        aggregate(map_values("sizes"), lit(0).cast("long"), lambda acc, x: acc + x),
    )
    entries = skew_safe_left_join(
        repos.select("repo_id", *join_keys), latest_responses, *join_keys
    ).select("*", explode("sizes").alias("language", "bytes"))
    pct = rounded_ratio(col("bytes").cast("decimal(20,0)") * 100, col("total"), 2)
    return entries.withColumn("pct", coalesce(pct, lit(0.0))).select(
        *RAW_LANGUAGES.names
    )


def find_skipped_lookups(repos: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the names in `repos` with no usable language response in their run, and the reason."""
    join_keys = ["run_at", "full_name"]
    names = (
        repos.select(col("snapshot_at").alias("run_at"), "full_name")
        .dropna()
        .distinct()
    )
    outcomes = attempts.groupBy(*join_keys).agg(
        count_distinct("response_id").alias("tries"),
        max_by("status", "response_id").alias("status"),
        bool_or(col("sizes").isNotNull()).alias("answered"),
    )
    skipped = names.join(outcomes, join_keys, "left").filter(
        ~col("answered").eqNullSafe(True)
    )
    return skipped.select(
        *join_keys,
        coalesce("tries", lit(0)).alias("tries"),
        col("status").alias("last_status"),
        when(col("tries").isNull(), "not_fetched")
        .otherwise(failure_reason())
        .alias("reason"),
    )


def request_health(attempts: DataFrame) -> DataFrame:
    """Summarize request attempts and their outcomes per `endpoint` and ten-minute window."""
    window_start = window("fetched_at", "10 minutes")["start"].alias("window_start")
    rate_limited = is_rate_limited().eqNullSafe(True)
    return (
        attempts.distinct()
        .groupBy("endpoint", window_start)
        .agg(
            count("*").alias("responses"),
            count_if(rate_limited).alias("rate_limited"),
            count_if(~rate_limited & ~col("status").eqNullSafe(OK)).alias("failed"),
            count_if(col("attempt") > 1).alias("retries"),
            F.sum(wait_seconds()).alias("wait_seconds"),
        )
    )
