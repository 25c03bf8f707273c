"""Tests that builds skip date partitions covered by a digest and still produce the same results."""

from datetime import date
from pathlib import Path

import pytest

from snapmart.jobs import daily, digest, transform
from snapmart.jobs.load import import_history
from snapmart.queries import REPORTING_DATE
from snapmart.sources.inputs import LOOKUPS, SEARCHES, read_history
from snapmart.sources.warehouse import REPOS
from tests.support import (
    assert_matches_reference_sql,
    make_input_df,
    item,
    make_language_response,
    make_repo_row,
    make_search_response,
    collect_sorted_tuples,
)


@pytest.fixture
def load(spark, warehouse):
    return lambda *rows: import_history(
        warehouse, {REPOS: make_input_df(spark, REPOS, rows)}
    )


def read_released_marts(warehouse):
    transform.build(warehouse, REPORTING_DATE)
    return warehouse.released(transform.MARTS).current().tables()


def read_repo_stars(warehouse):
    return collect_sorted_tuples(
        read_released_marts(warehouse)["mart_trending_repos"], "repo_id", "stars"
    )


def get_scanned_dates(warehouse):
    paths = digest.read_history_with_digests(warehouse)[REPOS].inputFiles()
    return sorted(
        {path.split("snapshot_date=")[1][:10] for path in paths if "/raw/" in path}
    )


def test_incremental_digest_updates_produce_same_marts(
    spark, warehouse, awkward_folder
):
    import_history(warehouse, read_history(spark, awkward_folder))
    for cutoff_date in (date(2025, 1, 1), date(2025, 2, 9), date(2025, 3, 15)):
        digest.update(warehouse, cutoff_date)
    assert get_scanned_dates(warehouse) == ["2025-03-16", "2025-03-17"]
    for name, df in read_released_marts(warehouse).items():
        assert_matches_reference_sql(df, awkward_folder, name)


def test_late_arriving_partition_is_read_alongside_digest(warehouse, load):
    load(
        make_repo_row(1, "2025-03-01", stars=1), make_repo_row(1, "2025-03-03", stars=3)
    )
    digest.update(warehouse, date(2025, 3, 3))
    load(
        make_repo_row(1, "2025-03-02", stars=2), make_repo_row(2, "2025-03-02", stars=2)
    )
    assert get_scanned_dates(warehouse) == ["2025-03-02"]
    assert read_repo_stars(warehouse) == [(1, 3), (2, 2)]


def test_overwriting_covered_partition_invalidates_digest(warehouse, load):
    load(
        make_repo_row(1, "2025-03-01", stars=1), make_repo_row(1, "2025-03-03", stars=3)
    )
    digest.update(warehouse, date(2025, 3, 3))
    load(make_repo_row(2, "2025-03-03", stars=2))
    assert read_repo_stars(warehouse) == [(1, 1), (2, 2)]
    digest.update(warehouse, date(2025, 3, 3))
    assert (get_scanned_dates(warehouse), read_repo_stars(warehouse)) == (
        [],
        [(1, 1), (2, 2)],
    )


def test_invalid_rows_in_digest_still_fail_source_checks(warehouse, load):
    load(
        *[make_repo_row(1, "2025-03-01", stars=None)] * 2,
        make_repo_row(1, "2025-03-02"),
        make_repo_row(2, None),
    )
    digest.update(warehouse, date(2025, 3, 2))
    with pytest.raises(
        transform.SourceCheckError, match=r"stars \(2 rows\).*snapshot_at \(1 rows"
    ):
        transform.build(warehouse, REPORTING_DATE)


def test_daily_job_skips_covered_partitions_and_matches_full_rebuild(
    spark, warehouse, load
):
    def run_daily_job(day):
        run_at = f"2025-03-{day} 08:00"
        searches = [
            make_search_response(
                day, [item(day), item(1, stargazers_count=day)], run_at
            )
        ]
        lookups = [make_language_response(day, day, {"Go": day}, run_at)]
        response_dfs = make_input_df(spark, SEARCHES, searches), make_input_df(
            spark, LOOKUPS, lookups
        )
        daily.run(warehouse, *response_dfs, date(2025, 3, day))

    load(make_repo_row(1, "2025-03-01"), make_repo_row(2, "2025-03-02"))
    for day in (10, 13):
        run_daily_job(day)
    raw_files = Path(warehouse.path("raw")).glob("*/snapshot_date=*/*.parquet")
    covered_files = {
        path: path.read_bytes() for path in raw_files if path.parent.name[-2:] <= "10"
    }
    assert len(covered_files) == 4
    # Temporarily corrupt the files covered by the digest so that any attempt to read them fails.
    for path, content in covered_files.items():
        path.write_bytes(bytes(len(content)))
    for day in (14, 17):
        run_daily_job(day)
    for path, content in covered_files.items():
        path.write_bytes(content)

    staging_dfs = transform.staging_models(warehouse.history(), date(2025, 3, 17))
    for name, rebuilt_df in transform.mart_models(staging_dfs).items():
        assert collect_sorted_tuples(
            warehouse.released(transform.MARTS).current().read(name)
        ) == collect_sorted_tuples(rebuilt_df)
