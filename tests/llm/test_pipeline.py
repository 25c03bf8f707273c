"""Tests that each corpus pipeline stage transforms the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from snapmart.runtime import materialize
from tests.llm.corpora import (
    documents,
    replace_random_words,
    insert_toxic_words,
    generate_text,
)
from tests.support import collect_dicts, table, collect_sorted_tuples

EXTRA_SCHEMA = "lang string, source string, n_chars long"
CLEAN = {n: generate_text(n, 100) for n in range(400)} | {
    400: generate_text(400, 20_000),
    None: "no id",
}
TOXIC = {n: insert_toxic_words(generate_text(n, 100), n) for n in range(500, 600)}
BLANK = {600: None, 601: " "}
DUPLICATES = {700: CLEAN[1].replace(" ", "\n"), 701: ""}
NEAR_DUPLICATES = {800: replace_random_words(CLEAN[2], 0, 1), 801: CLEAN[3].upper()}


def as_rows(texts):
    sources = ["a", "b", None]
    return [
        (doc_id, text, None, sources[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = as_rows(CLEAN | TOXIC | BLANK | DUPLICATES | NEAR_DUPLICATES)
    documents(spark, rows + rows[:1], EXTRA_SCHEMA).write.parquet(
        f"{root}/documents.parquet"
    )
    labels = [(n, int(n in TOXIC)) for n in range(580)] + [(None, 1), (5, None), (5, 0)]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{root}/labels.parquet"
    )
    return str(root)


def test_stages_produce_expected_output_in_sequence(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, docs_df, folder))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result_df, collect_dicts(result_df)
    doc_id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert doc_id_counts["toxicity"] == Counter(
        [0, *CLEAN, *BLANK, *DUPLICATES, *NEAR_DUPLICATES]
    )
    assert doc_id_counts["exact_dedup"] == Counter([*CLEAN, *BLANK, *NEAR_DUPLICATES])
    assert doc_id_counts["jaccard_join"] == Counter([*CLEAN, *BLANK])

    words_per_source = Counter()
    for row in rows_by_stage["mixing"]:
        assert row["n_chars"] == len(row["text"])
        words_per_source[row["source"]] += len(row["text"].split())
    assert words_per_source == pytest.approx(
        {"a": 37_500, "b": 15_000, None: 7_500}, abs=20
    )

    assert (
        Counter(row["doc_id"] for row in rows_by_stage["packing"] if not row["start"])
        == doc_id_counts["mixing"]
    )
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(docs_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, [], EXTRA_SCHEMA), folder).isEmpty()
