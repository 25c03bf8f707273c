"""Tests for the input readers, warehouse tables and scratch storage used by the jobs."""

import json
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from snapmart import runtime
from snapmart.queries.extraction import extract_repos
from snapmart.sources.inputs import SEARCHES, read_searches, read_table
from snapmart.streaming.responses import SearchIngest
from tests.support import (
    parse_timestamp,
    item,
    append_input_file,
    make_search_response,
    table,
    collect_sorted_tuples,
)


def test_reads_responses_from_json_lines(spark, warehouse, tmp_path):
    response = make_search_response(
        1, [item(2**40)], "2025-03-09 02:30:00.000001"
    ) | {"unknown": [1]}
    line = json.dumps(response, default=lambda ts: ts.isoformat())
    Path(tmp_path, f"{SEARCHES}.json").write_text(line + "\n")
    expected = [(2**40, parse_timestamp("2025-03-09 02:30:00.000001"))]
    folder = str(tmp_path)
    for df in (extract_repos(spark, folder), SearchIngest(warehouse).follow(folder)):
        assert collect_sorted_tuples(df, "repo_id", "snapshot_at") == expected


@pytest.mark.parametrize(("responses", "spread"), [(10, False), (1500, True)])
def test_large_response_file_is_repartitioned_across_all_cores(
    spark, tmp_path, responses, spread
):
    # Use random bytes for the bodies so that compression cannot make the file small.
    random_bytes = random.Random(1).randbytes
    append_input_file(
        tmp_path,
        SEARCHES,
        [
            make_search_response(n, body=random_bytes(1000).hex())
            for n in range(responses)
        ],
    )
    partition_ids = collect_sorted_tuples(
        read_searches(spark, str(tmp_path)), spark_partition_id()
    )
    assert len(partition_ids) == responses
    assert len(set(partition_ids)) == (
        spark.sparkContext.defaultParallelism if spread else 1
    )


def test_earlier_run_date_partitions_are_pruned(spark, tmp_path):
    input_file = append_input_file(tmp_path, SEARCHES, [make_search_response(1)])
    old_partition, new_partition = (
        input_file.with_name(f"run_date=2025-03-{day}") for day in (16, 17)
    )
    old_partition.mkdir()
    new_partition.mkdir()
    input_file.rename(new_partition / input_file.name)
    # This file is deliberately corrupt, so the read fails if it is opened.
    (old_partition / input_file.name).write_text("not Parquet")
    result = read_searches(spark, str(tmp_path), since=date(2025, 3, 17))
    assert collect_sorted_tuples(result, "response_id") == [(1,)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=SEARCHES):
        read_table(spark, str(tmp_path), SEARCHES)


def test_record_cannot_be_overwritten(warehouse):
    records = warehouse.records("ledger")
    for number in (9, 10):
        records.add(number, {"rows": number})
    with pytest.raises(FileExistsError):
        records.add(9, {"rows": 0})
    assert (records.get(9), records.next_number()) == ({"rows": 9}, 11)


def test_published_version_can_be_derived_from_previous_version(spark, warehouse):
    warehouse.publish("numbers", spark.range(2))
    for _ in range(3):
        warehouse.publish(
            "numbers", warehouse.published("numbers").selectExpr("id + 1 AS id")
        )
    assert collect_sorted_tuples(warehouse.published("numbers")) == [(3,), (4,)]


def test_small_upserts_append_and_large_upserts_trigger_compaction(spark, warehouse):
    upsert_table = warehouse.upserted(
        "best", lambda df: df.groupBy("id").agg(F.max("n").alias("n"))
    )
    upsert_table.upsert(spark.range(20_000).withColumn("n", col("id")))
    upsert_table.upsert(table(spark, "id long, n long", [(1, 50), (1, 7), (-1, 0)]))
    assert upsert_table.versions().count() == 20_002
    assert collect_sorted_tuples(upsert_table.read().filter("id < 2")) == [
        (-1, 0),
        (0, 0),
        (1, 50),
    ]

    upsert_table.upsert(spark.range(20_000).withColumn("n", col("id") + 1))
    assert upsert_table.versions().count() == 20_001
    assert collect_sorted_tuples(upsert_table.read().filter("id < 2")) == [
        (-1, 0),
        (0, 1),
        (1, 50),
    ]


def test_scratch_uses_checkpoint_dir_and_clears_only_its_own_subdirectory(spark):
    scratch_dir = Path(
        runtime.new_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.parent == Path(checkpoint_dir.removeprefix("file:"))
    assert all(
        str(scratch_dir) in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )

    sibling_paths = set(scratch_dir.parent.iterdir()) - {scratch_dir}
    runtime.clear_scratch()
    assert not scratch_dir.exists() and all(path.exists() for path in sibling_paths)


def test_discard_deletes_only_materialized_files(spark, tmp_path):
    input_file = append_input_file(tmp_path, SEARCHES, [make_search_response(1)])
    input_df = read_table(spark, str(tmp_path), SEARCHES)
    materialized_df = runtime.materialize(input_df)
    [materialized_file] = [
        Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
    ]
    assert materialized_file.exists()
    runtime.discard_materialized(input_df, materialized_df)
    assert input_file.exists() and not materialized_file.exists()


def test_self_contained_function_cleans_up_intermediate_results(spark):
    @runtime.self_contained
    def double_ids():
        return runtime.materialize(
            runtime.materialize(spark.range(2)).selectExpr("id * 2 AS id")
        )

    runtime.clear_scratch()
    assert collect_sorted_tuples(double_ids()) == [(0,), (2,)]
    scratch_dir = Path(
        runtime.new_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    assert len(list(scratch_dir.iterdir())) == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
