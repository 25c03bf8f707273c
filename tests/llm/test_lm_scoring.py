"""Tests for unigram scores against reference counts, and for the network's word order modeling."""

import math
import random
import string
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark import TaskContext

from snapmart.llm import attention, learning, lm_scoring
from snapmart.llm.attention import Vocabulary, AttentionModel
from snapmart.llm.lm_scoring import TrainingConfig, fit_corpus_model
from snapmart.llm.ragged import Ragged
from snapmart.llm.subwords import SubwordTokenizer
from snapmart.llm.tasks import map_groups
from tests.llm import brute
from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, collect_sorted_tuples

CYCLE = "one two three four five six seven eight nine ten".split()


def make_cyclic_text(start, num_words):
    return " ".join(CYCLE[(start + n) % 10] for n in range(num_words))


@pytest.mark.parametrize("max_common_words", [0, 40, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, max_common_words):
    train_rows = [(n, generate_text(n, 30, "south")) for n in range(60)] + [
        (60, None),
        (61, "x" * 99),
    ] * 2
    test_rows = [
        (100, ""),
        (None, "LO\tlo É unseen"),
        (101, generate_text(101, 20_000, "south")),
    ]
    config = TrainingConfig(warm_up_steps=2, max_common_words=max_common_words)
    model = fit_corpus_model(
        documents(spark, train_rows), SubwordTokenizer.load(), config
    )
    actual = collect_sorted_tuples(
        model.score(documents(spark, train_rows + test_rows))
    )

    counts = Counter(
        token for _, text in train_rows for token in [*brute.words(text), None]
    )
    expected = []
    for doc_id, text in train_rows + test_rows:
        freqs = [counts[token] for token in [*brute.words(text), None]]
        base_score = sum(
            math.log10((c + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for c in freqs
        )
        expected.append(
            (doc_id, len(freqs), sum(map(bool, freqs)), counts.total(), base_score)
        )
    assert [row[:5] for row in actual] == [
        pytest.approx(row, abs=1e-6) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[5] < 0 for row in actual)


def test_network_learns_word_order_and_improves_with_shard_refinement(spark):
    def fit_and_score(config):
        model = fit_corpus_model(train_df, SubwordTokenizer.load(), config)
        return collect_sorted_tuples(
            model.score(documents(spark, test_rows)), "doc_id", "base_score", "score"
        )

    train_df = documents(
        spark, [(n, make_cyclic_text(n, 300 + n % 7)) for n in range(800)]
    )
    test_rows = [
        (1, make_cyclic_text(3, 200)),
        (2, " ".join(random.Random(0).sample(CYCLE * 20, 200))),
    ]
    config = TrainingConfig(warm_up_steps=2, refine_share=1.0, shard_bytes=500_000)
    (_, ordered_base, ordered_score), (_, shuffled_base, shuffled_score) = (
        fit_and_score(config)
    )
    assert (
        ordered_base == pytest.approx(shuffled_base)
        and shuffled_score < ordered_base < 5 * ordered_score
    )
    assert fit_and_score(replace(config, refine_share=0.0))[0][2] < 2 * ordered_score


def test_every_training_document_updates_the_network(spark):
    # Each document has a unique subword, so no other document can update that embedding.
    train_df = documents(spark, [(n, f"{100 + n} and " * 200) for n in range(96)])
    config = TrainingConfig(warm_up_steps=0, shard_bytes=60_000)
    model = fit_corpus_model(train_df, SubwordTokenizer.load(), config)

    ids = [token_id for (token_id,) in model.speller.value.common["ids"].to_pylist()]
    network = model.network
    untrained = AttentionModel.untrained(network.alphabet, config.seed)
    updated = (
        abs(network.weights["embedding"] - untrained.weights["embedding"]).max(axis=1)
        > 1e-5
    )
    assert updated[network.alphabet.symbols[ids]].sum() == len(set(ids)) == 97


def test_every_training_subword_has_a_distinct_vocabulary_entry(spark):
    words = ["".join(letters) for letters in product(string.ascii_lowercase, repeat=3)]
    words += map(str, range(1000))
    train_df = documents(spark, [(1, " ".join(words)), (2, "|".join(words))])
    model = fit_corpus_model(
        train_df, SubwordTokenizer.load(), TrainingConfig(warm_up_steps=2)
    )

    texts = Ragged.from_arrow(train_df.toArrow()["text"].cast("binary"))
    ids = np.unique(model.speller.value.encode(texts).values)
    assert len(np.unique(model.network.alphabet.symbols[ids])) == len(ids) > 4096


def test_chunking_class_logits_preserves_loss_and_gradients(monkeypatch):
    rng = np.random.default_rng(0)
    texts = Ragged.of_lengths(rng.integers(0, 300, 900), np.array([500, 400]))
    vocab = Vocabulary.from_counts(np.append(np.bincount(texts.values), 2))
    network = AttentionModel.untrained(vocab, 0).trained(
        texts, passes=20, rate=0.01, seed=0
    )
    windows, target_counts = vocab.windows(texts)
    loss, gradients = network.gradients(windows, target_counts.values)

    monkeypatch.setattr(attention, "_MOST_LOGITS", 200)
    chunked_loss, chunked_gradients = network.gradients(windows, target_counts.values)
    assert chunked_loss == pytest.approx(loss)
    for name, gradient in gradients.items():
        assert chunked_gradients[name] == pytest.approx(gradient, abs=1e-6)


@pytest.mark.parametrize(("shards", "expected"), [(16, [2] * 8), (144, [9] * 16)])
def test_tasks_are_balanced_and_scale_with_shard_count(
    spark, many_partitions, monkeypatch, shards, expected
):
    def get_partition_id(_):
        return {"task": [TaskContext.get().partitionId()]}

    def spy_map_groups(df, keys, compute, schema):
        shards_per_task.update(
            collect_sorted_tuples(map_groups(df, keys, get_partition_id, "task int"))
        )
        return map_groups(df, keys, compute, schema)

    shards_per_task = Counter()
    monkeypatch.setattr(lm_scoring, "map_groups", spy_map_groups)
    # Each text counts as five bytes, including the trailing space and the end-of-text marker.
    train_df = documents(spark, [(n, "one") for n in range(20 * shards)])
    fit_corpus_model(
        train_df,
        SubwordTokenizer.load(),
        TrainingConfig(warm_up_steps=0, shard_bytes=100),
    )
    assert list(shards_per_task.values()) == expected


def test_training_step_projects_only_tokens_in_the_batch(monkeypatch):
    def spy_forward(network, windows, tables):
        projection_sizes.append(len(tables["key"]))
        return original_forward(network, windows, tables)

    projection_sizes = []
    original_forward = AttentionModel._forward
    monkeypatch.setattr(AttentionModel, "_forward", spy_forward)
    network = AttentionModel.untrained(Vocabulary.from_counts(np.full(5000, 3.0)), 0)
    network.trained(
        Ragged.of_lengths(np.array([7, 4000, 7]), np.array([3])), 1, rate=0.01, seed=0
    )
    assert projection_sizes == [3]


def test_training_updates_only_used_embeddings_and_matches_dense_updates(monkeypatch):
    def spy_descend(weights, *args):
        embedding_counts.append(len(weights["embedding"]))
        original_descend(weights, *args)

    def next_gradients():
        batch = next(batches)
        return expected.gradients(windows[batch], target_counts.values[batch])[1]

    ids = 100 * np.random.default_rng(0).integers(0, 50, 5000)
    texts = Ragged.of_lengths(ids, np.array([3000, 0, 2000]))
    vocab = Vocabulary.from_counts(np.full(5000, 3.0))
    expected, (windows, target_counts) = AttentionModel.untrained(
        vocab, 0
    ), vocab.windows(texts)
    rng = np.random.default_rng(0)
    batches = learning.shuffled_batches(rng, len(windows), attention.STEP_WINDOWS)
    steps = math.ceil(4 * len(windows) / attention.STEP_WINDOWS)
    learning.descend(expected.weights, next_gradients, steps, 0.01)

    embedding_counts = []
    original_descend = learning.descend
    monkeypatch.setattr(learning, "descend", spy_descend)
    actual = AttentionModel.untrained(vocab, 0).trained(
        texts, passes=4, rate=0.01, seed=0
    )
    assert list(actual.weights) == list(expected.weights)
    for name, weights in actual.weights.items():
        assert np.array_equal(weights, expected.weights[name])
    # 50 token IDs plus the end-of-text token.
    assert embedding_counts == [51]


def test_weight_updates_are_independent_of_chunk_size(monkeypatch):
    texts = Ragged.of_lengths(
        np.random.default_rng(0).integers(0, 300, 900), np.array([500, 400])
    )
    network = AttentionModel.untrained(Vocabulary.from_counts(np.full(301, 3.0)), 0)
    expected = network.trained(texts, passes=20, rate=0.01, seed=0).weights

    monkeypatch.setattr(learning, "_CACHED_WEIGHTS", 100)
    for name, weights in network.trained(
        texts, passes=20, rate=0.01, seed=0
    ).weights.items():
        assert np.array_equal(weights, expected[name])


def test_handles_empty_training_and_scoring_input(spark):
    tokenizer = SubwordTokenizer.load()
    model = fit_corpus_model(documents(spark, []), tokenizer)
    uniform_score = -2 * math.log10(tokenizer.size + 1)
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "one")]))) == [
        pytest.approx((1, 2, 0, 0, 0, uniform_score))
    ]
    assert model.score(documents(spark, [])).isEmpty()
