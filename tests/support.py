"""Helpers to build input tables and compare results. All repos, owners and texts are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from snapmart.queries.definitions import definition
from snapmart.schemas import INPUT_TABLES


def parse_timestamp(value):
    """A stamp from text such as "2025-03-01 08:00"; anything else is passed through."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_repo_row(repo_id, timestamp="2025-03-16 08:00", **values):
    """Build a repo history row, using defaults for unspecified columns."""
    defaults = {
        "repo_id": repo_id,
        "name": f"repo{repo_id}",
        "full_name": f"owner/repo{repo_id}",
        "owner_login": "owner",
        "owner_type": "User",
        "stars": 100,
        "forks": 10,
        "open_issues": 1,
        "watchers": 100,
        "is_fork": False,
        "is_archived": False,
        "created_at": parse_timestamp("2024-01-01"),
        "pushed_at": parse_timestamp("2025-01-01"),
        "topics": "",
        "html_url": f"https://example.invalid/{repo_id}",
        "source_topic": "data-engineering",
        "snapshot_at": parse_timestamp(timestamp),
    }
    return defaults | values


def language(repo_id, name, timestamp="2025-03-16 08:05", **values):
    """Build a language history row."""
    defaults = {"repo_id": repo_id, "language": name, "bytes": 100, "pct": 100.0}
    return (
        defaults
        | {
            "full_name": f"owner/repo{repo_id}",
            "snapshot_at": parse_timestamp(timestamp),
        }
        | values
    )


def make_batch_rows(rows_by_batch):
    """Build incoming rows with a `batch_id` and a sequential `row_id` in input order."""
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, rows in rows_by_batch.items()
        for row in rows
    ]
    return [{"row_id": row_id} | row for row_id, row in enumerate(rows)]


def item(repo_id, **values):
    """Build a repo item as returned by the code host's search API."""
    defaults = {
        "id": repo_id,
        "name": f"repo{repo_id}",
        "full_name": f"owner/repo{repo_id}",
        "owner": {"login": "owner", "type": "User"},
        "stargazers_count": 100,
        "forks_count": 10,
        "open_issues_count": 1,
        "watchers_count": 100,
        "fork": False,
        "archived": False,
        "created_at": "2024-01-01T00:00:00Z",
        "pushed_at": "2025-01-01T00:00:00Z",
        "html_url": f"https://example.invalid/{repo_id}",
    }
    return defaults | values


def _make_response(response_id, run, body):
    first_attempt = {
        "run_at": parse_timestamp(run),
        "fetched_at": parse_timestamp(run),
        "attempt": 1,
        "status": 200,
    }
    return {"response_id": response_id, "body": json.dumps(body)} | first_attempt


def make_search_response(response_id, items=(), run="2025-03-17 08:00", **values):
    """Build a raw API response row for a topic search."""
    request = {"request_id": response_id, "topic": "data-engineering", "topic_pos": 1}
    return _make_response(response_id, run, {"items": list(items)}) | request | values


def make_language_response(
    response_id, repo_id, sizes, run="2025-03-17 08:00", **values
):
    """Build a raw API response row for a language lookup."""
    return (
        _make_response(response_id, run, sizes)
        | {"full_name": f"owner/repo{repo_id}"}
        | values
    )


def as_arrow(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark, name, rows):
    """Create a DataFrame with the schema of the input table `name`."""
    return spark.createDataFrame(as_arrow(name, rows), INPUT_TABLES[name])


def table(spark, schema, rows):
    """Create a DataFrame from tuples without starting Python workers."""
    struct_type = spark.createDataFrame([], schema).schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def append_input_file(folder, name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(as_arrow(name, rows), path)
    return path


def write_tables(folder, **tables):
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for name in INPUT_TABLES:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(folder, statement):
    """Run a SQL statement in DuckDB against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def run_reference_sql(folder, name):
    """Run the reference SQL for the query `name` and return its rows."""
    return run_sql(folder, definition(name)).to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sort_rows(tuple(row.values()) for row in rows)


def sort_rows(rows):
    return sorted(rows, key=_sort_key)


def _sort_key(values):
    rounded = (
        round(value, 6) if isinstance(value, float) else value for value in values
    )
    return [(value is not None, value) for value in rounded]


def assert_matches_reference_sql(df, folder, name, ordered=False):
    """Assert that `df` has the same columns, types and rows as the reference SQL result."""
    actual, expected = df.toArrow(), run_sql(folder, definition(name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual, expected = actual.to_pylist(), expected.to_pylist()
    if not ordered:
        actual.sort(key=lambda row: _sort_key(row.values()))
        expected.sort(key=lambda row: _sort_key(row.values()))
    for actual_row, expected_row in zip(actual, expected):
        approx_floats = {
            k: pytest.approx(v, rel=1e-9)
            for k, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats
    assert len(actual) == len(expected)
