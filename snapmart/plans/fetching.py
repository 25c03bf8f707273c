"""Detect gaps in fetched data and prioritize refetches within the API rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from snapmart.operators.keyed import deduplicate_by_key
from snapmart.operators.ranking import rank_large_groups
from snapmart.operators.skew import skew_safe_left_join
from snapmart.plans.staging import current_repos
from snapmart.sources.responses import (
    DECLARED_PATHS,
    parse_item_fields,
    parse_language_responses,
)

# The API's hourly rate limit for an authenticated client.
REQUESTS_PER_HOUR = 5_000


def build_refetch_plan(
    raw_repos: DataFrame,
    raw_languages: DataFrame,
    lookups: DataFrame,
    requests_per_hour: int = REQUESTS_PER_HOUR,
) -> DataFrame:
    """Schedule current repos that need a language lookup into hourly batches, most starred first.

    Languages only change on a push, so repos with no push since their last lookup are skipped.
    Repos without code have no stored languages, so usable responses in `lookups` also count.
    """
    stored_fetches = raw_languages.groupBy("repo_id").agg(
        F.max("snapshot_at").alias("stored_at")
    )
    usable = parse_language_responses(lookups).dropna(subset="sizes")
    latest_responses = usable.groupBy("full_name").agg(
        F.max("run_at").alias("answered_at")
    )
    reason = (
        when(col("last_fetched_at").isNull(), "never_fetched")
        .when(col("pushed_at").isNull(), "push_unknown")
        .when(col("pushed_at") > col("last_fetched_at"), "pushed_since")
    )
    repos_to_fetch = (
        skew_safe_left_join(
            current_repos(raw_repos).join(stored_fetches, "repo_id", "left"),
            latest_responses,
            "full_name",
        )
        .withColumn("last_fetched_at", greatest("stored_at", "answered_at"))
        .select(
            "repo_id", "full_name", "stars", "last_fetched_at", reason.alias("reason")
        )
        .filter(col("reason").isNotNull())
    )
    ranked = rank_large_groups(
        repos_to_fetch, [], [desc("stars"), "repo_id"], "priority"
    )
    return ranked.withColumn("fetch_hour", ceil(col("priority") / requests_per_hour))


def find_outdated_repos(raw_repos: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return current repos that are missing, archived or renamed in the host's catalog.

    A repo that drops out of the search results keeps its last row, so these changes never reach
    the marts.
    """
    catalog_repos = catalog.select(
        col("id").alias("repo_id"), col("full_name").alias("catalog_name"), "archived"
    )
    finding = (
        when(col("catalog_name").isNull(), "gone")
        .when(col("archived"), "archived")
        .when(col("catalog_name") != col("full_name"), "renamed")
    )
    return (
        current_repos(raw_repos)
        .join(deduplicate_by_key(catalog_repos, ["repo_id"]), "repo_id", "left")
        .withColumns({"finding": finding, "last_seen_at": col("snapshot_at")})
        .filter(col("finding").isNotNull())
        .select(
            "repo_id", "full_name", "catalog_name", "stars", "last_seen_at", "finding"
        )
    )


def detect_schema_drift(searches: DataFrame) -> DataFrame:
    """Count the items that contain and populate each JSON field per run, and flag `declared` fields.

    Loads ignore unknown fields and read missing optional fields as null, so upstream schema changes
    would otherwise go unnoticed. Nested fields are identified by path. A declared field gets a row
    in every run that has items, even if no item contains it.
    """
    # Append a sentinel field with a null name to every item; its count is the total item count.
    sentinel = struct(
        lit(None).cast("string").alias("field"), lit(True).alias("filled")
    )
    field_counts = (
        deduplicate_by_key(parse_item_fields(searches), ["response_id", "item_pos"])
        .select("run_at", inline(array_append("fields", sentinel)))
        .groupBy("run_at", "field")
        .agg(count("*").alias("having"), count_if("filled").alias("filling"))
    )
    has_name = col("field").isNotNull()
    paths = when(has_name, array("field")).otherwise(lit(list(DECLARED_PATHS)))
    item_count = F.max(when(~has_name, col("having"))).over(
        Window.partitionBy("run_at")
    )
    return (
        field_counts.withColumn("items", item_count)
        .withColumn("path", explode(paths))
        .groupBy("run_at", "path", "items")
        .agg(
            F.sum(when(has_name, col("having")).otherwise(0)).alias("items_with_field"),
            F.sum(when(has_name, col("filling")).otherwise(0)).alias(
                "items_with_value"
            ),
        )
        .withColumnRenamed("path", "field")
        .withColumn("declared", col("field").isin(*DECLARED_PATHS))
    )
