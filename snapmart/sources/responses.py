"""Parsers for raw code host API responses: topic searches and language lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    from_json,
    lit,
    map_entries,
    map_values,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from snapmart.functions.dates import parse_utc_timestamp
from snapmart.functions.json_text import parse_json_object
from snapmart.schemas import (
    HOST_RECORD,
    LANGUAGE_BODY,
    SEARCH_BODY,
    UNTYPED_SEARCH_BODY,
)

OK = 200
# HTTP statuses that signal a rate limit, and the default wait when `retry_after` is missing.
RATE_LIMIT_STATUSES = (403, 429)
DEFAULT_WAIT_SECONDS = 60

# Maps each raw column to its source JSON field in the API record.
SOURCE_FIELDS = {
    "repo_id": "id",
    "name": "name",
    "full_name": "full_name",
    "owner_login": "owner.login",
    "owner_type": "owner.type",
    "description": "description",
    "primary_language": "language",
    "stars": "stargazers_count",
    "forks": "forks_count",
    "open_issues": "open_issues_count",
    "watchers": "watchers_count",
    "is_fork": "fork",
    "is_archived": "archived",
    "created_at": "created_at",
    "pushed_at": "pushed_at",
    "topics": "topics",
    "license": "license.spdx_id",
    "html_url": "html_url",
}
OPTIONAL_COLUMNS = ("description", "primary_language", "topics", "license")

# The struct fields of an API record, and the dotted paths of all declared fields.
_NESTED = {
    f.name: f.dataType.names for f in HOST_RECORD if isinstance(f.dataType, StructType)
}
DECLARED_PATHS = (
    *HOST_RECORD.names,
    *(f"{parent}.{child}" for parent in _NESTED for child in _NESTED[parent]),
)


def is_rate_limited() -> Column:
    """Return whether a request attempt was rate limited."""
    return col("status").isin(*RATE_LIMIT_STATUSES)


def wait_seconds() -> Column:
    """Return the backoff in seconds after an attempt, or 0 if it was not rate limited."""
    retry_after = coalesce("retry_after", lit(DEFAULT_WAIT_SECONDS))
    return when(is_rate_limited(), retry_after).otherwise(0)


def failure_reason() -> Column:
    """Return the failure reason for an attempt that is already known to have failed."""
    status = col("status")
    return (
        when(status.isNull(), "timeout")
        .when(is_rate_limited(), "rate_limited")
        .when(status == OK, "malformed")
        .otherwise("http_error")
    )


def flatten_repo(record_col: str) -> list[Column]:
    """Flatten the nested API record in `record_col` into raw repo columns."""
    columns = {
        name: col(f"{record_col}.{field}") for name, field in SOURCE_FIELDS.items()
    }
    columns["created_at"] = parse_utc_timestamp(columns["created_at"])
    columns["pushed_at"] = parse_utc_timestamp(columns["pushed_at"])
    columns["topics"] = concat_ws(",", columns["topics"])
    return [column.alias(name) for name, column in columns.items()]


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap `column` in a generator so that predicate pushdown does not re-evaluate it."""
    return explode(array(column))


def _missing_fields() -> Column:
    required = {
        f: name for name, f in SOURCE_FIELDS.items() if name not in OPTIONAL_COLUMNS
    }
    missing = [when(col(required[field]).isNull(), field) for field in sorted(required)]
    return nullif(concat_ws(",", *missing), lit(""))


def parse_search_items(responses_df: DataFrame) -> DataFrame:
    """Parse each search response once and return one row per item with the raw repo columns.

    `item_pos` is 1-based; a response with no items yields one row with `item_pos` 0. `usable`
    indicates whether the response could be parsed. Rejected rows have a `reason`, and `bad_fields`
    lists the missing or invalid fields of an incomplete item. Redelivered responses are not
    deduplicated here, since that would shuffle every response body.
    """
    page = when(col("status") == OK, parse_json_object(col("body"), SEARCH_BODY))
    pages_df = responses_df.withColumn("page", page).select(
        "*", col("page").isNotNull().alias("usable"), col("page.items").alias("items")
    )
    items_df = pages_df.select(
        "*", posexplode_outer("items").alias("index", "item")
    ).select(
        "response_id",
        "request_id",
        "topic_pos",
        "status",
        "usable",
        coalesce(col("index") + 1, lit(0)).cast("long").alias("item_pos"),
        *flatten_repo("item"),
        col("topic").alias("source_topic"),
        col("run_at").alias("snapshot_at"),
    )
    reason = when(~col("usable"), failure_reason()).when(
        col("bad_fields").isNotNull(), "incomplete"
    )
    bad_fields = _with_pushdown_barrier(when(col("item_pos") > 0, _missing_fields()))
    return items_df.withColumn("bad_fields", bad_fields).withColumn("reason", reason)


def parse_item_fields(responses_df: DataFrame) -> DataFrame:
    """List the `fields` present in each search item, with their path and a non-null flag `filled`."""

    def list_fields(map_col: Column, prefix: str = "") -> Column:
        def describe_field(entry: Column) -> Column:
            path = concat(lit(prefix), entry["key"]).alias("field")
            return struct(path, entry["value"].isNotNull().alias("filled"))

        return coalesce(transform(map_entries(map_col), describe_field), array())

    page = when(
        col("status") == OK, parse_json_object(col("body"), UNTYPED_SEARCH_BODY)
    )
    items_df = responses_df.select(
        "*", posexplode(page["items"]).alias("index", "item")
    )
    item = col("item")
    nested_fields = [
        list_fields(from_json(item[parent], "map<string,string>"), f"{parent}.")
        for parent in _NESTED
    ]
    return items_df.select(
        "response_id",
        "run_at",
        (col("index") + 1).alias("item_pos"),
        concat(list_fields(item), *nested_fields).alias("fields"),
    )


def parse_language_responses(responses_df: DataFrame) -> DataFrame:
    """Parse language responses into `sizes`, a language-to-bytes map that is null on failure."""
    parsed = when(col("status") == OK, parse_json_object(col("body"), LANGUAGE_BODY))
    has_all_sizes = forall(map_values("parsed"), lambda size: size.isNotNull())
    return (
        responses_df.withColumn("parsed", _with_pushdown_barrier(parsed))
        .withColumn("sizes", when(has_all_sizes, col("parsed")))
        .select("response_id", "run_at", "full_name", "status", "sizes")
    )
