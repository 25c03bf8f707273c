"""Tests for the Jaccard similarity join, verified by brute-force pairwise comparison."""

import pytest

from snapmart.llm import jaccard_join, linking
from snapmart.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tests.llm import brute
from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.support import collect_sorted_tuples


def generate_varied_texts():
    """Generate overlapping excerpts, short/long near-duplicates, boilerplate and unrelated text."""
    source_words = generate_text(0, 1500).split()
    long_text = generate_text(3, 30_000)
    texts = [" ".join(source_words[i : i + 80]) for i in range(0, 1400, 4) if i % 300]
    texts += [replace_random_words(generate_text(1, 150), n, n % 4) for n in range(120)]
    texts += [f"{generate_text(2, 20)} {generate_text(n, n % 9)}" for n in range(60)]
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        replace_random_words(long_text, 0, 2000),
    ]
    return dict(enumerate(texts + [generate_text(n, 40) for n in range(1000, 1100)]))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_finds_each_edge_exactly_once(spark, width, percent):
    texts = generate_varied_texts()
    result_df = near_duplicates(documents(spark, texts), width, percent / 100)
    assert collect_sorted_tuples(
        result_df.drop("keeper")
    ) == brute.find_near_duplicates(texts, width, percent)


def test_oversized_regions_are_repeatedly_split_by_pivots(spark, monkeypatch):
    def spy_place_in_cells(*args):
        rounds.append(original_place_in_cells(*args))
        return rounds[-1]

    texts = generate_varied_texts()
    rounds = []
    original_place_in_cells = jaccard_join._place_in_cells
    monkeypatch.setattr(jaccard_join, "_place_in_cells", spy_place_in_cells)
    result_df = near_duplicates(documents(spark, texts), 3, 0.9, task_load=6000)
    assert collect_sorted_tuples(
        result_df.drop("keeper")
    ) == brute.find_near_duplicates(texts, 3, 90)
    assert len(rounds) > 1


def template_pages(count):
    """Generate pages from two templates, each page with a unique suffix.

    Pages with a one-word suffix match each other; those with a ten-word suffix do not.
    """
    suffixes = {
        n: " ".join(f"own{n}-{k}" for k in range(1 + n % 2 * 9)) for n in range(count)
    }
    return {
        n: f"{generate_text(n % 2, 100)} {suffix}" for n, suffix in suffixes.items()
    } | {-1: generate_text(1, 100)}


def close_copies(count):
    """Generate copies with three edits each, plus a few near the similarity threshold."""
    return {
        n: replace_random_words(generate_text(0, 500), n, 3 if n >= 0 else 5 - n % 6)
        for n in range(-12, count)
    }


def distant_copies(count):
    """Generate copies with an edit in each third, one edit too many to match the original."""

    def make_copy(seed, num_edits):
        thirds = [
            replace_random_words(generate_text(k, 48), 3 * seed + k, int(k < num_edits))
            for k in range(3)
        ]
        return " ".join(f"start {k} {third} end {k}" for k, third in enumerate(thirds))

    return {n: make_copy(n, 3) for n in range(count)} | {
        -1: make_copy(0, 0),
        -2: make_copy(0, 2),
        -3: make_copy(7, 1),
    }


@pytest.mark.parametrize("crowd", [template_pages, close_copies, distant_copies])
def test_dense_cluster_join_is_exact_and_skips_most_comparisons(
    spark, monkeypatch, crowd
):
    def spy_tiled(members, *args):
        pair_counts.extend(
            collect_sorted_tuples(
                members.groupBy("region").agg(linking.estimate_pair_count())
            )
        )
        return original_tiled(members, *args)

    texts = crowd(200)
    pair_counts = []
    original_tiled = linking.tiled
    monkeypatch.setattr(linking, "tiled", spy_tiled)
    result_df = near_duplicates(documents(spark, texts), 3, 0.9, task_load=20_000)
    assert collect_sorted_tuples(
        result_df.drop("keeper")
    ) == brute.find_near_duplicates(texts, 3, 90)
    assert sum(num_pairs for _, num_pairs in pair_counts) < len(texts) ** 2 / 8


def test_handles_edge_case_rows(spark, many_partitions):
    text = "a b c d e f g h i j k l"
    rows = [
        (1, text),
        (2, text[:-2].upper()),
        (3, text[:-4]),
        (4, None),
        (5, " "),
        (6, " "),
    ]
    rows += [
        (7, "two words"),
        (7, "two words"),
        (None, "Two\n words"),
        (8, "two"),
        (None, "alone"),
    ]
    docs = documents(spark, rows)
    assert collect_sorted_tuples(near_duplicates(docs, 3, 0.9).drop("keeper")) == [
        (None, 1, None, 0),
        (None, 1, 7, 2),
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
        (4, 0, 4, 0),
        (5, 0, 5, 0),
        (6, 0, 6, 0),
        (7, 1, 7, 2),
        (7, 1, 7, 2),
        (8, 1, 8, 0),
    ]
    deduped_df = drop_near_duplicates(docs, 3, 0.9)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
