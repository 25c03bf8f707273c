"""Approximate aggregations over the full history using fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from snapmart.functions.dates import day_of
from snapmart.functions.repos import tags
from snapmart.operators.keyed import deduplicate_by_key
from snapmart.plans.staging import daily_rows

# 2^14 HyperLogLog buckets give a standard error below one percent.
HLL_LOG_BUCKETS = 14
# The maximum relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Allocating this many counters per potentially frequent tag keeps the count error below a tenth
# of the frequency threshold.
COUNTERS_PER_FREQUENT_TAG = 45


def rolling_reach(raw_repos: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct repos and owners per topic and snapshot date over a trailing window.

    Rows are sketched once per date, so only the sketches are exploded across the window's dates.
    """
    # Hash the login because HLL sketches ignore empty strings.
    owner_hash = when(col("owner_login").isNotNull(), xxhash64("owner_login"))
    daily_sketches = raw_repos.groupBy(
        day_of("snapshot_at").alias("seen_on"), "source_topic"
    ).agg(
        hll_sketch_agg("repo_id", HLL_LOG_BUCKETS).alias("repos"),
        hll_sketch_agg(owner_hash, HLL_LOG_BUCKETS).alias("owners"),
    )

    def estimate(sketch: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch)).alias(f"approx_{sketch}")

    window_end_dates = explode(
        sequence("seen_on", date_add("seen_on", window_days - 1))
    )
    return (
        daily_sketches.withColumn("snapshot_date", window_end_dates)
        .groupBy("snapshot_date", "source_topic")
        .agg(estimate("repos"), estimate("owners"), F.max("seen_on").alias("last_seen"))
        .filter(col("last_seen") == col("snapshot_date"))
        .drop("last_seen")
    )


def star_quantiles(raw_repos: DataFrame) -> DataFrame:
    """Estimate the median and upper star quantiles per date, to compare with tier thresholds."""
    quantiles = percentile_approx("stars", list(QUANTILES.values()), QUANTILE_ACCURACY)
    by_date = daily_rows(raw_repos, "stars").groupBy("snapshot_date")
    return by_date.agg(
        count("*").alias("repo_count"), quantiles.alias("quantiles")
    ).select(
        "snapshot_date",
        "repo_count",
        *[col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def frequent_tags(raw_repos: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return tags estimated to make up at least `min_share` of tag occurrences in the history."""
    snapshots = deduplicate_by_key(raw_repos, ["repo_id", "snapshot_at"])
    max_frequent_tags = math.ceil(1 / min_share)
    num_counters = lit(max_frequent_tags * COUNTERS_PER_FREQUENT_TAG)
    top_tags = call_function(
        "approx_top_k", "tag", lit(2 * max_frequent_tags), num_counters
    )
    return (
        snapshots.select(explode(tags()).alias("tag"))
        .agg(top_tags.alias("leaders"), count("*").alias("total_occurrences"))
        .select(inline("leaders").alias("tag", "approx_count"), "total_occurrences")
        .filter(col("approx_count") >= col("total_occurrences") * min_share)
    )
