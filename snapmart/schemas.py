"""Schemas for the input tables and the code host's JSON responses."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
UTC_TIME = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields` as nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType(
        [field for schema in base_schemas for field in schema] + new_fields
    )


RAW_REPOS = struct(
    repo_id=LONG,
    name=STRING,
    full_name=STRING,
    owner_login=STRING,
    owner_type=STRING,
    description=STRING,
    primary_language=STRING,
    stars=LONG,
    forks=LONG,
    open_issues=LONG,
    watchers=LONG,
    is_fork=BOOLEAN,
    is_archived=BOOLEAN,
    created_at=UTC_TIME,
    pushed_at=UTC_TIME,
    topics=STRING,
    license=STRING,
    html_url=STRING,
    source_topic=STRING,
    snapshot_at=UTC_TIME,
)

RAW_LANGUAGES = struct(
    repo_id=LONG,
    full_name=STRING,
    language=STRING,
    bytes=LONG,
    pct=DOUBLE,
    snapshot_at=UTC_TIME,
)

_BATCH_POSITION = struct(row_id=LONG, batch_id=LONG)
INCOMING_REPOS = struct(_BATCH_POSITION, RAW_REPOS)
INCOMING_LANGUAGES = struct(_BATCH_POSITION, RAW_LANGUAGES)

_ATTEMPT_FIELDS = struct(
    attempt=INT, status=INT, retry_after=INT, fetched_at=UTC_TIME, body=STRING
)
SEARCH_RESPONSES = struct(
    struct(
        response_id=LONG, run_at=UTC_TIME, request_id=LONG, topic=STRING, topic_pos=LONG
    ),
    _ATTEMPT_FIELDS,
)
LANGUAGE_RESPONSES = struct(
    struct(response_id=LONG, run_at=UTC_TIME, full_name=STRING), _ATTEMPT_FIELDS
)

# The code host's repo schema, shared by search responses and the catalog.
HOST_RECORD = struct(
    id=LONG,
    name=STRING,
    full_name=STRING,
    owner=struct(login=STRING, type=STRING),
    description=STRING,
    language=STRING,
    stargazers_count=LONG,
    forks_count=LONG,
    open_issues_count=LONG,
    watchers_count=LONG,
    fork=BOOLEAN,
    archived=BOOLEAN,
    created_at=STRING,
    pushed_at=STRING,
    topics=ArrayType(STRING),
    license=struct(spdx_id=STRING),
    html_url=STRING,
)
SEARCH_BODY = struct(items=ArrayType(HOST_RECORD))
UNTYPED_SEARCH_BODY = struct(items=ArrayType(MapType(STRING, STRING)))
LANGUAGE_BODY = MapType(STRING, LONG)

TRACKED_TOPICS = struct(topic_pos=LONG, topic=STRING)

INPUT_TABLES = {
    "raw_repos": RAW_REPOS,
    "raw_repo_languages": RAW_LANGUAGES,
    "incoming_repos": INCOMING_REPOS,
    "incoming_languages": INCOMING_LANGUAGES,
    "search_responses": SEARCH_RESPONSES,
    "language_responses": LANGUAGE_RESPONSES,
    "repo_catalog": HOST_RECORD,
    "tracked_topics": TRACKED_TOPICS,
}
