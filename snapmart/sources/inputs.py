"""Batch and streaming readers that load input tables with their declared schemas.

A table `name` is stored as a file or folder called `name.parquet`, `name.json` (JSON Lines) or just
`name` (Parquet, as in a warehouse's `raw` folder). Response tables may be partitioned by run date,
e.g. `run_date=2025-03-17`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapmart.functions.dates import day_of
from snapmart.schemas import INPUT_TABLES
from snapmart.sources import files
from snapmart.sources.warehouse import LANGUAGES, REPOS

SEARCHES = "search_responses"
LOOKUPS = "language_responses"
CATALOG = "repo_catalog"
TOPICS = "tracked_topics"
# Maps each history table to its table of incoming batches.
INCOMING = {REPOS: "incoming_repos", LANGUAGES: "incoming_languages"}
RUN_DATE = "run_date"

_FORMATS = {".parquet": "parquet", ".json": "json", "": "parquet"}
# Fail fast: a malformed line has no readable ID or run, so it cannot be quarantined.
_OPTIONS = {"mode": "FAILFAST"}
# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
_MICRO_BATCH_SIZE = {"maxBytesPerTrigger": 256 * 2**30}
# Skip repartitioning below this on-disk size, which one core can parse in about a second.
_MIN_REPARTITION_BYTES = 2**20
# At this many bytes per core, Spark's own file splits provide full parallelism.
_SPLIT_SIZE = 128 * 2**20


def _locate_table(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Return a table's entry name within `folder` and its file format."""
    for suffix, file_format in _FORMATS.items():
        if files.exists(spark, files.join(folder, name + suffix)):
            return name + suffix, file_format
    raise FileNotFoundError(f"there is no table {name} in {folder}")


def _load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    entry, file_format = _locate_table(spark, folder, name)
    return spark.read.load(
        files.join(folder, entry), file_format, INPUT_TABLES[name], **_OPTIONS
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, matching columns by name and ignoring those not in its schema."""
    return _load_table(spark, folder, name).selectExpr(*INPUT_TABLES[name].names)


def read_table_with_date(
    spark: SparkSession, folder: str, name: str, ts_col: str, date_col: str
) -> DataFrame:
    """Read an input table like `read_table`, adding the date of `ts_col` as `date_col`.

    If the table is partitioned by `date_col`, filters on that column use partition pruning.
    """
    df = _load_table(spark, folder, name)
    date_expr = col(date_col).cast("date") if date_col in df.columns else day_of(ts_col)
    return df.select(*INPUT_TABLES[name].names, date_expr.alias(date_col))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    entry, file_format = _locate_table(spark, folder, name)
    path = files.join(folder, entry)
    if files.is_file(spark, path):
        # Spark can stream a single file only if its path is a glob pattern.
        path = files.join(folder, f"{{{entry}}}")
    batch_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else _MICRO_BATCH_SIZE
    )
    # By default, Spark skips files with a modification time over a week behind the newest file.
    return spark.readStream.load(
        path,
        file_format,
        INPUT_TABLES[name],
        maxFileAge="36500d",
        **_OPTIONS,
        **batch_limit,
    )


def read_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Read the repo snapshot history."""
    return read_table(spark, folder, REPOS)


def read_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the language breakdown history."""
    return read_table(spark, folder, LANGUAGES)


def read_history(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read both history tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in INCOMING}


def read_incoming(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the incoming batches, keyed by target history table name."""
    return {
        name: read_table(spark, folder, incoming_table)
        for name, incoming_table in INCOMING.items()
    }


def _read_for_parsing(
    spark: SparkSession, folder: str, name: str, since: date | None
) -> DataFrame:
    """Read a response table, repartitioning it if it has too few files to use all cores."""
    dated_df = read_table_with_date(spark, folder, name, "run_at", RUN_DATE)
    df = (dated_df.filter(col(RUN_DATE) >= since) if since else dated_df).drop(RUN_DATE)
    num_cores = spark.sparkContext.defaultParallelism
    entry, _ = _locate_table(spark, folder, name)
    size_bytes = files.get_folder_size(spark, files.join(folder, entry))
    if (
        _MIN_REPARTITION_BYTES < size_bytes < num_cores * _SPLIT_SIZE
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def read_searches(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read raw topic search responses, optionally only for runs on or after `since`."""
    return _read_for_parsing(spark, folder, SEARCHES, since)


def read_lookups(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read raw language lookup responses, optionally only for runs on or after `since`."""
    return _read_for_parsing(spark, folder, LOOKUPS, since)


def read_responses(
    spark: SparkSession, folder: str, since: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the raw topic search and language lookup responses."""
    return read_searches(spark, folder, since), read_lookups(spark, folder, since)
