"""Tests for the language and quality classifiers on held-out documents."""

import pytest

from snapmart.llm.language_id import fit_language_id
from snapmart.llm.quality import fit_quality
from tests.llm.corpora import SYLLABLES, documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples

LANGUAGES = list(SYLLABLES)
# Synthetic spam.
JUNK = "BUY!! NOW!! $$$ " * 30


def evaluate_struct_column(spark, rows, column):
    return (
        documents(spark, rows)
        .select("doc_id", column.alias("found"))
        .select("doc_id", "found.*")
    )


@pytest.fixture(scope="module")
def language_examples(spark):
    rows = [
        (n, generate_text(n, 1 + n % 90, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in range(300)
    ]
    return documents(
        spark,
        [*rows, (1, None, "void"), (2, "", "void"), (3, "ka", None)],
        "lang string",
    )


@pytest.fixture(scope="module")
def languages(language_examples):
    return fit_language_id(language_examples, steps=150)


def test_identifies_languages(spark, languages):
    rows = [
        (n, generate_text(n, 3 + n % 200, LANGUAGES[n % 3])) for n in range(1000, 1300)
    ]
    assert languages.languages == ("east", "north", "south")
    for doc_id, lang, score in collect_sorted_tuples(
        evaluate_struct_column(spark, rows, languages.identify())
    ):
        assert lang == LANGUAGES[doc_id % 3] and 0.5 < score <= 1


def test_language_id_uses_full_text_and_handles_edge_cases(spark, languages):
    mixed_text = generate_text(0, 3000, "north") + generate_text(0, 30_000, "south")
    rows = [
        (1, mixed_text),
        (2, None),
        (3, ""),
        (4, "12 ..."),
        (4, "12 ..."),
        (None, "жена"),
    ]
    assert collect_sorted_tuples(
        evaluate_struct_column(spark, rows, languages.identify())
    ) == [
        (None, "east", pytest.approx(1, abs=0.3)),
        (1, "south", pytest.approx(0.91, abs=0.02)),
        *[(doc_id, "und", 0) for doc_id in (2, 3, 4, 4)],
    ]
    assert evaluate_struct_column(spark, [], languages.identify()).isEmpty()


def test_capped_training_sample_is_independent_of_partitioning(language_examples):
    first, second = (
        fit_language_id(
            language_examples.repartition(num_partitions), max_examples=50, steps=5
        )
        for num_partitions in (1, 7)
    )
    assert (first.weights["filters"] == second.weights["filters"]).all()


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_id(documents(spark, [], "lang string"))
    assert collect_sorted_tuples(
        evaluate_struct_column(spark, [(1, "ka")], model.identify())
    ) == [(1, "und", 0)]


def generate_text_with_junk(seed, num_words):
    return f"{generate_text(seed, seed % num_words)} {JUNK} {generate_text(-seed, num_words - seed % num_words)}"


@pytest.fixture(scope="module")
def rater(spark):
    rows = [
        (
            (n, generate_text_with_junk(n, 700), 0)
            if n % 3
            else (n, generate_text(n, 750), 1)
        )
        for n in range(450)
    ]
    return fit_quality(
        documents(spark, [*rows, (1, JUNK, None), (2, None, 0)], "label int"), steps=300
    )


def test_learns_quality_from_document_level_labels(spark, rater):
    rows = [
        (n, generate_text_with_junk(n, 900) if n % 2 else generate_text(n, 900))
        for n in range(1000, 1100)
    ]
    for doc_id, score in collect_sorted_tuples(
        evaluate_struct_column(spark, rows, rater.rate()), "doc_id", "score"
    ):
        assert (score < 0.3) == (doc_id % 2 == 1)


def test_spam_passage_in_long_text_gets_highest_attention(spark, rater):
    text = f"{generate_text(1, 30_000)} {JUNK}"
    [row] = collect_dicts(evaluate_struct_column(spark, [(1, text)], rater.rate()))
    *_, last = row["passages"]
    assert (
        last["start"] + last["length"]
        == sum(p["length"] for p in row["passages"])
        == len(text)
    )
    assert sum(passage["attention"] for passage in row["passages"]) == pytest.approx(1)
    assert max(row["passages"], key=lambda passage: passage["attention"]) == last


def test_quality_scoring_handles_edge_cases(spark, rater):
    rows = [(1, None), (2, ""), (None, ""), (3, "é"), (3, "é")]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            evaluate_struct_column(spark, rows, rater.rate()), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx([scores[0]] * 3 + [scores[3]] * 2)
    assert (
        all(0 <= score <= 1 for score in scores)
        and evaluate_struct_column(spark, [], rater.rate()).isEmpty()
    )


def test_quality_score_is_one_half_without_training_data(spark):
    model = fit_quality(documents(spark, [], "label int"))
    assert (
        collect_sorted_tuples(
            evaluate_struct_column(spark, [(1, "ka"), (2, None)], model.rate()), "score"
        )
        == [(0.5,)] * 2
    )
