"""Tests for the named LLM queries against the full sample corpus."""

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapmart.llm import queries
from tests.support import collect_dicts, run_sql, sort_rows, collect_sorted_tuples

PREDICTION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
EXPECTED_SCHEMAS = {
    "source_mix": "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    "toxicity_scores": PREDICTION_SCHEMA,
    "exact_duplicates": "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:",
    "near_duplicate_texts": "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint",
    "near_duplicate_vectors": "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "language_model_scores": "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    "repeated_passages": "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,"
    "kept_sha256:string",
    "packed_pieces": "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    "quality_scores": PREDICTION_SCHEMA,
}


def is_held_out(doc_id, folds=5):
    return zlib.crc32(str(doc_id).encode()) % folds == 0


def read_parquet_rows(folder, name):
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    return {
        name: getattr(queries, name)(spark, sample_folder) for name in EXPECTED_SCHEMAS
    }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_result_has_expected_schema_and_all_input_ids(results, sample_folder, name):
    assert (
        results[name]
        .schema.simpleString()
        .startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
    )
    key = results[name].columns[0]
    input_rows = read_parquet_rows(
        sample_folder, "documents" if key == "doc_id" else "embeddings"
    )
    assert set(collect_sorted_tuples(results[name], key)) == {
        (row[key],) for row in input_rows
    }


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicate_texts", "repeated_passages"]
)
def test_exact_results_match_reference_sql(results, sample_folder, name):
    expected = run_sql(sample_folder, queries.definition(name))
    assert results[name].columns == expected.column_names
    assert collect_sorted_tuples(results[name]) == sort_rows(
        tuple(row.values()) for row in expected.to_pylist()
    )


@pytest.mark.parametrize(
    ("name", "guess", "table", "truth", "least"),
    [
        ("toxicity_scores", "predicted", "labels", "toxic", 0.95),
        ("quality_scores", "predicted", "labels", "quality", 0.97),
        ("document_languages", "lang_pred", "documents", "lang", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    results, sample_folder, name, guess, table, truth, least
):
    labels = {
        row["doc_id"]: row[truth] for row in read_parquet_rows(sample_folder, table)
    }
    rows = collect_dicts(results[name])
    assert all(
        row["held_out"] == is_held_out(row["doc_id"]) and 0 <= row["score"] <= 1
        for row in rows
    )
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert (
        sum(row[guess] == labels[row["doc_id"]] for row in eval_rows)
        >= least * len(eval_rows)
        > 0
    )


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "document_languages"]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, results, sample_folder, tmp_path, name
):
    overrides_by_table = {
        "documents": {"lang": "decoy"},
        "labels": {"toxic": 1, "quality": 0},
    }
    for table, overrides in overrides_by_table.items():
        rows = [
            r | overrides if is_held_out(r["doc_id"]) else r
            for r in read_parquet_rows(sample_folder, table)
        ]
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    relabeled_scores = dict(
        collect_sorted_tuples(
            getattr(queries, name)(spark, str(tmp_path)), "doc_id", "score"
        )
    )
    assert relabeled_scores == pytest.approx(
        dict(collect_sorted_tuples(results[name], "doc_id", "score")), abs=1e-5
    )


def test_language_model_beats_unigram_baseline_on_held_out_text(results):
    [(baseline_score, model_score)] = collect_sorted_tuples(
        results["language_model_scores"]
        .filter("held_out")
        .groupBy()
        .sum("base_score", "score")
    )
    assert baseline_score < model_score < 0


def test_sequences_have_little_padding(results):
    sequence_lengths = collect_sorted_tuples(
        results["packed_pieces"].groupBy("sequence_id").sum("length")
    )
    assert 0.99 * 1024 * len(sequence_lengths) < sum(
        length for _, length in sequence_lengths
    )
    assert max(length for _, length in sequence_lengths) == 1024
