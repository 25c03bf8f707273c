"""Turn daily snapshots of software repositories into marts and reports."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs import (
    archive,
    catalog,
    daily,
    dashboard,
    digest,
    incremental,
    load,
    transform,
)
from snapmart.operators.stacking import count_rows_per_table
from snapmart.plans import quality
from snapmart.plans.reports import DEFAULT_TOPIC
from snapmart.queries.registry import all_queries
from snapmart.runtime import clear_scratch, materialize
from snapmart.session import build_session
from snapmart.sources import files, inputs
from snapmart.sources.warehouse import LANGUAGES, REPOS, Warehouse
from snapmart.streaming import responses, snapshots

LIVE_TABLES = {
    table.name: table
    for table in (
        responses.SearchIngest,
        responses.RequestHealth,
        snapshots.CurrentRepos,
        snapshots.DailyTopicTotals,
        snapshots.StarSpikes,
        snapshots.RepoLanguageJoin,
    )
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Load the landed responses, validate the history and rebuild the marts."""
    print(
        daily.run(
            _open_warehouse(spark, args),
            *_read_landed_responses(spark, args),
            args.as_of,
        )
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Load the landed responses into the history tables without building the marts."""
    print(
        daily.extract_and_load(
            _open_warehouse(spark, args), *_read_landed_responses(spark, args)
        )
    )


def build(spark: SparkSession, args: Namespace) -> None:
    """Validate the history and rebuild the marts."""
    for node in transform.build(_open_warehouse(spark, args), args.as_of):
        print(f"{node.kind} {node.node}: {node.status}, {node.row_count} rows")


def condense(spark: SparkSession, args: Namespace) -> None:
    """Compact settled history partitions into a digest so that builds can skip them."""
    digest.update(_open_warehouse(spark, args), args.until)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the marts and write the dashboard datasets."""
    warehouse = _open_warehouse(spark, args)
    marts = warehouse.released(transform.MARTS).current().tables()
    release = dashboard.refresh(warehouse, marts, args.topic)
    for name, count in count_rows_per_table(release.tables(), "dataset").collect():
        print(f"{release.path(name)}: {count} rows")


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Import external history tables into the warehouse."""
    load.import_history(
        _open_warehouse(spark, args), inputs.read_history(spark, args.input)
    )


def check(spark: SparkSession, args: Namespace) -> int:
    """Run the not-null checks on pending batches before they are loaded."""
    incoming = inputs.read_incoming(spark, args.input)
    tables = [
        (inputs.INCOMING[n], df, quality.REQUIRED_COLUMNS[n])
        for n, df in incoming.items()
    ]
    checks_df = materialize(quality.run_not_null_checks(tables))
    checks_df.show(truncate=False)
    return 0 if quality.all_passed(checks_df) else 1


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Load pending batches into the history tables, resuming after the last completed step."""
    incoming = inputs.read_incoming(spark, args.input)
    print(
        f"steps_left={load.load_backlog(_open_warehouse(spark, args), incoming, args.max_steps)}"
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge pending batches into the current repos table and the language totals."""
    warehouse = _open_warehouse(spark, args)
    history = warehouse.history()
    incoming = inputs.read_incoming(spark, args.input)
    incremental.warn_about_untracked_loads(warehouse)
    incremental.merge_current_repos(warehouse, history[REPOS], incoming[REPOS])
    incremental.LanguageTotals(warehouse).update(history, incoming)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the compacted history and repo versions, and backfill the weekly mart."""
    warehouse = _open_warehouse(spark, args)
    history = warehouse.history()
    for name, df in history.items():
        archive.compact_history(warehouse, name, df)
    archive.store_versions(warehouse, history[REPOS])
    archive.backfill_trending_repos(warehouse, history[REPOS], history[LANGUAGES])


def register(spark: SparkSession, args: Namespace) -> None:
    """Register the history tables and current marts in the metastore."""
    catalog.register(_open_warehouse(spark, args), args.database)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that land in the input folder."""
    table = LIVE_TABLES[args.table](_open_warehouse(spark, args))
    _output_result(table.follow(args.input, args.every), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the history, the staging views and the marts."""
    warehouse = _open_warehouse(spark, args)
    _output_result(
        catalog.run_sql(warehouse, args.statement, args.as_of, **dict(args.set)), args
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query_fn = all_queries()[args.name]
    options = {
        name: _parse_option_value(query_fn, name, text) for name, text in args.set
    }
    _output_result(query_fn(spark, args.input, **options), args)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, files.qualify_path(spark, args.warehouse))


def _read_landed_responses(spark: SparkSession, args: Namespace) -> Sequence[DataFrame]:
    return inputs.read_responses(spark, args.input, args.since)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.rows, truncate=False)


def _parse_option_value(
    query_fn: Callable[..., DataFrame], name: str, text: str
) -> Any:
    """Parse `text` as a query option, inferring the type from the option's default value."""
    parameters = inspect.signature(query_fn).parameters.values()
    defaults = {p.name: p.default for p in parameters if p.default is not p.empty}
    if name not in defaults:
        raise ArgumentTypeError(
            f"{query_fn.__name__} has the options {list(defaults)}, not {name}"
        )
    convert = (
        date.fromisoformat if isinstance(defaults[name], date) else type(defaults[name])
    )
    try:
        return convert(text)
    except ValueError as error:
        raise ArgumentTypeError(f"{name}: {error}") from error


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _build_parser() -> ArgumentParser:
    today = datetime.now(timezone.utc).date()
    cutoff = today - timedelta(digest.SETTLED_AFTER_DAYS)
    arg_specs: dict[str, dict[str, Any]] = {
        "name": {
            "choices": all_queries(),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "table": {"choices": LIVE_TABLES},
        "statement": {"help": "may hold :NAME markers for the values given with --set"},
        "--input": {"required": True, "help": "folder of input tables"},
        "--warehouse": {
            "required": True,
            "help": "folder that holds the stored tables",
        },
        "--database": {"required": True, "help": "created if it is absent"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": today,
            "help": "default: today in UTC",
        },
        "--since": {
            "type": date.fromisoformat,
            "help": "leave the runs before this date alone",
        },
        "--until": {
            "type": date.fromisoformat,
            "default": cutoff,
            "help": "default: %(default)s",
        },
        "--topic": {
            "default": DEFAULT_TOPIC,
            "help": "the topic of the filtered listing",
        },
        "--max-steps": {
            "type": int,
            "help": "end early; a step is one batch and one table",
        },
        "--every": {
            "help": 'keep running and look for files this often, such as "5 minutes"'
        },
        "--set": {
            "type": _assignment,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
        "--output": {
            "help": "write the whole result to this new folder instead of showing it"
        },
        "--format": {"choices": ["parquet", "json", "csv"], "default": "parquet"},
        "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    }
    path_args = ["--input", "--warehouse"]
    output_args = ["--output", "--format", "--rows"]
    commands = {
        run: [*path_args, "--since", "--as-of"],
        extract: [*path_args, "--since"],
        build: ["--warehouse", "--as-of"],
        condense: ["--warehouse", "--until"],
        export: ["--warehouse", "--topic"],
        adopt: path_args,
        check: ["--input"],
        backlog: [*path_args, "--max-steps"],
        merge: path_args,
        backfill: ["--warehouse"],
        register: ["--warehouse", "--database"],
        stream: ["table", *path_args, "--every", *output_args],
        sql: ["statement", "--warehouse", "--as-of", "--set", *output_args],
        query: ["name", "--input", "--set", *output_args],
    }

    parser = ArgumentParser("snapmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in commands.items():
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if a check fails or a table is missing."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapmart").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        return args.command(spark, args) or 0
    except ArgumentTypeError as error:
        parser.error(str(error))
    except (transform.SourceCheckError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    finally:
        clear_scratch()
