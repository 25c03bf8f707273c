"""Queries that extract records from raw API responses and report rejected or skipped ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmart.jobs import extract as job
from snapmart.plans import extract
from snapmart.sources.inputs import read_lookups, read_responses, read_searches
from snapmart.sources.responses import parse_language_responses, parse_search_items
from snapmart.sources.warehouse import Warehouse


def _read_search_items(spark: SparkSession, folder: str) -> DataFrame:
    return parse_search_items(read_searches(spark, folder))


def extract_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flattened row per complete run and repo, attributed to its first search topic."""
    repos, _ = job.extract_repos(Warehouse.scratch(spark), read_searches(spark, folder))
    return repos


def extract_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per complete run, repo and language, with its share of the repo's bytes."""
    return job.extract_all(
        Warehouse.scratch(spark), *read_responses(spark, folder)
    ).languages


def search_run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each run's search results are complete and can be loaded."""
    return extract.validate_runs(_read_search_items(spark, folder))


def search_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid search responses and items, and return the rejection reasons."""
    searches = read_searches(spark, folder)
    quarantine = job.quarantine_rejects(
        Warehouse.scratch(spark), searches, parse_search_items(searches)
    )
    return extract.explode_rejects(quarantine.read())


def language_fetch_skips(spark: SparkSession, folder: str) -> DataFrame:
    """List each run's repos with no language data and the reason, so they can be refetched."""
    attempts = parse_language_responses(read_lookups(spark, folder))
    return extract.find_skipped_lookups(_read_search_items(spark, folder), attempts)
