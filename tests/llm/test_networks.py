"""Tests for the networks' gradients and probabilities. These run without Spark."""

import numpy as np
import pytest

from snapmart.llm import attention, language_id, quality
from snapmart.llm.attention import Vocabulary, AttentionModel
from snapmart.llm.ragged import Ragged


def perturb_weights(weights, rng):
    return {name: w + 0.2 * rng.standard_normal(w.shape) for name, w in weights.items()}


def assert_gradients(weights, loss_and_gradients):
    """Check each analytic gradient against a central finite difference in a random direction."""
    _, gradients = loss_and_gradients(weights)
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        step = (
            1e-6
            * np.random.default_rng(0).standard_normal(gradient.shape)
            * (gradient != 0)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: weights[name] + s})[0]
            for s in (step, -step)
        )
        assert loss_plus != loss_minus and (
            loss_plus - loss_minus
        ) / 2 == pytest.approx(np.sum(gradient * step), rel=1e-3)


def test_language_network_gradients():
    rng = np.random.default_rng(1)
    weights = perturb_weights(language_id.initial_weights(rng, 3), rng)
    windows = rng.integers(0, 256, (5, language_id.WINDOW_BYTES + 3), np.uint8)
    assert_gradients(
        weights, lambda w: language_id.gradients(w, windows, np.array([0, 1, 2, 1, 1]))
    )


def test_quality_network_gradients():
    rng = np.random.default_rng(2)
    weights = perturb_weights(quality.initial_weights(rng), rng)
    bags = Ragged.of_lengths(
        0.3 * rng.random((9, quality.NUM_FEATURES)), np.array([1, 5, 3])
    )
    assert_gradients(
        weights, lambda w: quality.gradients(w, bags, np.array([True, False, True]))
    )


@pytest.fixture
def network():
    """Build a random model of 199 tokens plus end-of-text; the rarest share a vocabulary entry."""
    rng = np.random.default_rng(3)
    vocab = Vocabulary.from_counts(
        rng.integers(0, 50, 200).astype(float), max_symbols=150
    )
    return AttentionModel(
        vocab, perturb_weights(AttentionModel.untrained(vocab, 0).weights, rng)
    )


def test_attention_network_gradients(network):
    texts = Ragged.of_lengths(
        np.random.default_rng(4).integers(0, 199, 70), np.array([0, 60, 10])
    )
    windows, target_counts = network.alphabet.windows(texts)
    assert_gradients(
        network.weights,
        lambda w: AttentionModel(network.alphabet, w).gradients(
            windows, target_counts.values
        ),
    )


def test_each_token_is_scored_once_and_windows_overlap(network):
    lengths = np.array([0, 1, attention.STRIDE - 1, attention.STRIDE, 100])
    texts = Ragged.of_lengths(
        np.random.default_rng(5).integers(0, 199, lengths.sum()), lengths
    )
    windows, target_counts = network.alphabet.windows(texts)
    for ids, doc_windows, counts in zip(
        texts, target_counts.holding(windows), target_counts
    ):
        targets = np.concatenate(
            [w[attention.CONTEXT + 1 :][:n] for w, n in zip(doc_windows, counts)]
        )
        assert targets.tolist() == network.alphabet.symbols[[*ids, -1]].tolist()
        assert (
            doc_windows[1:, : attention.CONTEXT + 1]
            == doc_windows[:-1, attention.STRIDE :]
        ).all()


def test_next_token_distribution_is_normalized_and_causal(network):
    def log_probability(window, num_targets):
        return (
            -network.gradients(window[None], np.array([num_targets]))[0] * num_targets
        )

    rng, total = np.random.default_rng(6), 0
    prefix = rng.integers(0, 150, attention.CONTEXT + 6)
    for symbol, log_share in zip(network.alphabet.symbols, network.alphabet.log_shares):
        window = np.concatenate(
            [prefix, [symbol], rng.integers(0, 150, attention.STRIDE - 6)]
        )
        total += np.exp(
            log_probability(window, 6) - log_probability(window, 5) + log_share
        )
    assert total == pytest.approx(1)
