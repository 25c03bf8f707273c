"""Tests for maximal segments, their null distribution and predictions on unseen documents."""

import random

import numpy as np
import pytest

from snapmart.llm import toxicity
from snapmart.llm.toxicity import (
    NullDistribution,
    Segments,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
)
from tests.llm.corpora import documents, insert_toxic_words, generate_text
from tests.support import collect_dicts, collect_sorted_tuples


def find_maximal_segments(scores, start, end):
    """Find the top-scoring segment in a range by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(start, end) for b in range(a, end)]
    best_score, a, b = max(
        ((sum(scores[a : b + 1]), a, b) for a, b in spans), default=(0, 0, 0)
    )
    if best_score <= 0:
        return []
    segment = (a, b, pytest.approx(best_score))
    return [
        *find_maximal_segments(scores, start, a),
        segment,
        *find_maximal_segments(scores, b + 1, end),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        gains = {
            pos: rng.uniform(1, 5)
            for pos in sorted(rng.sample(range(40), rng.randrange(20)))
        }
        scores = [gains.get(pos, 0) - 1 for pos in range(40)]
        assert maximal_segments(gains.items(), drift=1) == find_maximal_segments(
            scores, 0, 40
        )


def test_false_positive_rate_matches_significance_level_across_text_lengths():
    def sample_null_segments(num_texts, num_words):
        text_indices = np.repeat(
            np.arange(num_texts), rng.poisson(num_words / 200, num_texts)
        )
        scores = (
            toxicity.MIN_LOG_ODDS
            - toxicity.DRIFT
            + rng.exponential(0.7, len(text_indices))
        )
        return Segments(
            text_indices,
            text_indices,
            text_indices,
            scores,
            np.full(num_texts, num_words),
        )

    rng = np.random.default_rng(0)
    null_distribution = NullDistribution.fit(
        sample_null_segments(4000, 1000).scores, 4000 * 1000
    )
    for num_words in (100, 50_000):
        _, evidence = null_distribution.weigh(sample_null_segments(4000, num_words))
        assert np.mean(evidence > 0) == pytest.approx(toxicity.SIGNIFICANCE, abs=0.015)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_text(n, 80), 0) for n in range(500)] + [
        (600, None, 0),
        (601, "fnord", None),
    ]
    rows += [
        (n, insert_toxic_words(generate_text(n, 80), n), 1) for n in range(500, 600)
    ]
    return fit_toxicity(documents(spark, rows, "label int"))


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    clean_rows = [(n, generate_text(n, 20 + n % 300)) for n in range(1000, 1200)]
    clean_rows += [
        (None, ""),
        (1, None),
        (2, "ka"),
        (2, "ka"),
        (3, generate_text(3, 50_000)),
    ]
    docs_df = documents(
        spark,
        clean_rows
        + [
            (n, insert_toxic_words(generate_text(n, 200), n)) for n in range(2000, 2050)
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        documents(spark, clean_rows), "doc_id"
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"é Fnord, blurgh GROBBLE {generate_text(7, 60_000)} snarfle fnord blurgh"
    [row] = collect_dicts(
        documents(spark, [(1, text)]).select(model.assess().alias("found"))
    )
    passages = [p for p in row["found"]["passages"] if p["p_value"] < 1e-4]
    assert row["found"]["score"] > 0.9
    assert [text.encode()[p["start"] :][: p["length"]] for p in passages] == [
        b"Fnord, blurgh GROBBLE",
        b"snarfle fnord blurgh",
    ]


@pytest.mark.parametrize("rows", [[], [(1, "fnord", 0)], [(1, "fnord", None)]])
def test_drops_nothing_without_toxic_training_examples(spark, rows):
    model = fit_toxicity(documents(spark, rows, "label int"))
    assert drop_toxic(documents(spark, [(1, "fnord")]), model).count() == 1
    assert drop_toxic(documents(spark, []), model).isEmpty()
