"""A small causal self-attention language model over subword ids, implemented in NumPy.

The model has one block: multi-head attention with a learned relative position bias, followed by a
feed-forward layer, both with residual connections. A two-level hierarchical softmax predicts the
next id's frequency class and then its index within that class, so the cost per token is roughly the
square root of the vocabulary size.

Texts are split into overlapping windows. Each window scores only its last `STRIDE` tokens, so every
token is scored exactly once and attends to more than `CONTEXT` preceding tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snapmart.llm import learning
from snapmart.llm.learning import Weights
from snapmart.llm.ragged import (
    Ragged,
    group_start_mask,
    lengths_to_offsets,
    concat_ranges,
)

CONTEXT, STRIDE = 8, 24
WINDOW = CONTEXT + STRIDE
WIDTH, HEADS, KEY_SIZE, HIDDEN = 32, 2, 8, 32
CLASSES = 32

# Relative distance from each query position back to each key position in the window.
_DISTANCES = np.arange(CONTEXT, WINDOW)[:, None] - np.arange(WINDOW)
_CAUSAL_MASK = _DISTANCES >= 0
_ACCUMULATED_GRADIENTS = ("class", "class_bias", "symbol", "symbol_bias", "embedding")
# Logits are scaled to base 2 because exp2 is twice as fast as exp.
_LOG2_E = math.log2(math.e)
_LOGIT_LIMIT = 30 * _LOG2_E
# Number of windows per training step, per attention batch and per output layer batch.
STEP_WINDOWS = 96
_ATTENTION_WINDOWS = 32
_OUTPUT_WINDOWS = 1280
# Maximum number of output logits held in memory at once, regardless of class size.
_MOST_LOGITS = 2**23
# Rows per matmul with a weight matrix, kept small enough that BLAS does not need to repack them.
_MATMUL_BLOCK_ROWS = 768


@dataclass(frozen=True)
class Vocabulary:
    """Symbols in descending frequency order: one per known id, plus an out-of-vocabulary symbol."""

    #: Each id's symbol and its log-probability given that symbol. The last id is end-of-text.
    symbols: np.ndarray
    log_shares: np.ndarray
    #: Smoothed count of each symbol, with one row per frequency class.
    classes: Ragged

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, max_symbols: int | None = None
    ) -> Vocabulary:
        """Build a vocabulary from id counts, binned into classes of equal total sqrt frequency.

        Includes every id that occurs, or only the most frequent ones if `max_symbols` is set.
        """
        counts = counts + 0.01
        known_ids = np.argsort(-counts, kind="stable")[: (counts > 1).sum()]
        if max_symbols is not None:
            known_ids = known_ids[: max_symbols - 1]
        groups = np.full(len(counts), len(known_ids))
        groups[known_ids] = np.arange(len(known_ids))
        totals = np.bincount(groups, counts)
        order = np.argsort(-totals, kind="stable")
        sqrt_freqs = np.sqrt(totals[order])
        starts = np.flatnonzero(
            group_start_mask(
                (np.cumsum(sqrt_freqs) - sqrt_freqs) * CLASSES // sqrt_freqs.sum()
            )
        )
        classes = Ragged(totals[order], np.append(starts, len(order)))
        symbols = np.argsort(order)[groups]
        return cls(symbols, np.log(counts / totals[groups]), classes)

    @cached_property
    def class_of(self) -> np.ndarray:
        """The class id of each symbol."""
        return self.classes.owners().astype(np.uint8)

    def windows(self, texts: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return symbol windows over the texts, including end-of-text, and their target counts."""
        counts = texts.lengths // STRIDE + 1
        offsets = lengths_to_offsets(CONTEXT + 1 + counts * STRIDE)
        padded = np.full(offsets[-1] + WINDOW + 1, self.symbols[-1])
        padded[concat_ranges(offsets[:-1] + CONTEXT + 1, texts.lengths)] = self.symbols[
            texts.values
        ]
        starts = concat_ranges(0, counts) * STRIDE
        target_counts = np.minimum(
            np.repeat(texts.lengths + 1, counts) - starts, STRIDE
        )
        windows = sliding_window_view(padded, WINDOW + 1)[
            np.repeat(offsets[:-1], counts) + starts
        ]
        return windows, Ragged.of_lengths(target_counts, counts)


class _ForwardPass(NamedTuple):
    """Intermediate activations and the output `states` used for next-token prediction."""

    latest: np.ndarray
    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A language model defined by its vocabulary and network weights."""

    alphabet: Vocabulary
    weights: Weights

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, seed: int) -> AttentionModel:
        """Initialize a model that predicts the unigram distribution regardless of context."""
        rng = np.random.default_rng(seed)
        classes = vocabulary.classes
        weights = learning.initial_weights(
            rng,
            query=(WIDTH, HEADS * KEY_SIZE),
            key=(WIDTH, HEADS * KEY_SIZE),
            value=(WIDTH, WIDTH),
            expand=(WIDTH, HIDDEN),
            contract=(HIDDEN, WIDTH),
        )
        weights |= {
            "embedding": 0.3 * rng.standard_normal((len(classes.values), WIDTH)),
            # Initialize the position bias so each head attends farther back than the previous one.
            "distance": -np.outer(
                8.0 ** -np.arange(HEADS), np.abs(np.arange(WINDOW) - 1)
            ),
            "class": np.zeros((len(classes), WIDTH)),
            "class_bias": np.log(classes.sums() / classes.values.sum()),
            "symbol": np.zeros((len(classes.values), WIDTH)),
            "symbol_bias": np.log(classes.values / classes.sums()[classes.owners()]),
        }
        return cls(
            vocabulary,
            {name: value.astype(np.float32) for name, value in weights.items()},
        )

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the natural log-probability of each tokenized text, including end-of-text."""
        windows, target_counts = self.alphabet.windows(texts)
        sums = np.zeros(len(windows))
        tables = self._tables(self.weights["embedding"])
        for start in range(0, len(windows), _OUTPUT_WINDOWS):
            chunk = slice(start, start + _OUTPUT_WINDOWS)
            batches = np.array_split(
                windows[chunk], -(-len(windows[chunk]) // _ATTENTION_WINDOWS)
            )
            states = np.concatenate(
                [self._forward(batch, tables).states for batch in batches]
            )
            targets = _targets(windows[chunk])
            log_probs, _ = self._predict(states, targets, np.arange(len(targets)))
            valid_mask = np.arange(STRIDE) < target_counts.values[chunk, None]
            sums[chunk] = (log_probs.reshape(-1, STRIDE) * valid_mask).sum(
                axis=1, dtype=np.float64
            )
        log_shares = self.alphabet.log_shares
        return (
            target_counts.holding(sums).sums()
            + texts.holding(log_shares[texts.values]).sums()
            + log_shares[-1]
        )

    def trained(
        self, texts: Ragged, passes: float, rate: float, seed: int
    ) -> AttentionModel:
        """Return a copy of the model trained for `passes` additional epochs on `texts`."""
        windows, target_counts = self.alphabet.windows(texts)
        batches = learning.shuffled_batches(
            np.random.default_rng(seed), len(windows), STEP_WINDOWS
        )
        # Embeddings of symbols absent from the texts get no gradient, so exclude them from updates.
        used_symbols, windows = _unique_with_inverse(windows)
        trainable = {name: w.copy() for name, w in self.weights.items()}
        embedding, trainable["embedding"] = (
            trainable["embedding"],
            trainable["embedding"][used_symbols],
        )
        model = AttentionModel(self.alphabet, trainable)

        def compute_batch_gradients() -> Weights:
            batch = next(batches)
            batch_windows = windows.take(batch, axis=0)
            return model._gradients(
                batch_windows,
                used_symbols.take(_targets(batch_windows)),
                target_counts.values[batch],
            )[1]

        num_steps = int(np.ceil(passes * len(windows) / STEP_WINDOWS))
        learning.descend(trainable, compute_batch_gradients, num_steps, rate)
        embedding[used_symbols] = trainable["embedding"]
        return AttentionModel(self.alphabet, trainable | {"embedding": embedding})

    def gradients(
        self, windows: np.ndarray, target_counts: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy loss over the windows' target tokens, and its gradients."""
        return self._gradients(windows, _targets(windows), target_counts)

    def _gradients(
        self, windows: np.ndarray, targets: np.ndarray, target_counts: np.ndarray
    ) -> tuple[float, Weights]:
        """Like `gradients`, but with embedding row indices in `windows` and symbols in `targets`."""
        weights = self.weights
        # A batch contains few distinct symbols, so process only their embeddings.
        used_symbols, reindexed = _unique_with_inverse(windows)
        tables = self._tables(weights["embedding"].take(used_symbols, axis=0))
        activations = self._forward(reindexed, tables)
        input_ids = reindexed[:, :-1].ravel()
        embedded = tables["embedding"].take(input_ids, axis=0)
        valid_positions = np.flatnonzero(np.arange(STRIDE) < target_counts[:, None])
        grads = {
            name: np.zeros(weights[name].shape, embedded.dtype)
            for name in _ACCUMULATED_GRADIENTS
        }
        log_probs, grad_states = self._predict(
            activations.states, targets, valid_positions, grads
        )

        grad_hidden = _matmul_transposed(grad_states, weights["contract"])
        grad_hidden *= activations.hidden > 0
        grad_mixed = _matmul_transposed(grad_hidden, weights["expand"])
        grad_mixed += grad_states
        grad_heads = _split_heads(grad_mixed, STRIDE)
        grad_logits = grad_heads @ activations.values.mT.copy()
        grad_logits *= activations.attention
        grad_logits -= activations.attention * _row_sums(grad_logits)
        grad_queries = _matmul_merge_heads(grad_logits, activations.keys)
        grad_keys = _matmul_merge_heads(grad_logits.mT, activations.queries)
        grad_values = _matmul_merge_heads(activations.attention.mT, grad_heads)
        grad_embedded = _matmul_transposed(grad_keys, weights["key"])
        grad_embedded += _matmul_transposed(grad_values, weights["value"])
        grad_query_inputs = _matmul_transposed(grad_queries, weights["query"])
        grad_query_inputs += grad_mixed
        grad_embedded.reshape(-1, WINDOW, WIDTH)[
            :, CONTEXT:
        ] += grad_query_inputs.reshape(-1, STRIDE, WIDTH)
        grads["embedding"][used_symbols] = learning.sum_rows_by(
            grad_embedded, input_ids, len(used_symbols)
        )
        grad_pair_bias = grad_logits.sum(axis=0)[:, _CAUSAL_MASK].T
        return -log_probs[valid_positions].mean(), grads | {
            "contract": activations.hidden.T @ grad_states,
            "expand": activations.mixed.T @ grad_hidden,
            "query": activations.latest.T @ grad_queries,
            "key": embedded.T @ grad_keys,
            "value": embedded.T @ grad_values,
            "distance": learning.sum_rows_by(
                grad_pair_bias, _DISTANCES[_CAUSAL_MASK], WINDOW
            ).T,
        }

    def _tables(self, embedding: np.ndarray) -> Weights:
        """Build lookup tables for `embedding`, its projections and the masked position weights."""
        tables = {
            name: embedding @ self.weights[name] for name in ("query", "key", "value")
        }
        position_weights = (
            np.exp(self.weights["distance"]).take(_DISTANCES, axis=1) * _CAUSAL_MASK
        )
        return tables | {"embedding": embedding, "reach": position_weights}

    def _forward(self, windows: np.ndarray, tables: Weights) -> _ForwardPass:
        input_ids = windows[:, :-1].ravel()
        query_ids = windows[:, CONTEXT:-1].ravel()
        query_inputs = tables["embedding"].take(query_ids, axis=0)
        queries = _split_heads(tables["query"].take(query_ids, axis=0), STRIDE)
        keys, values = (
            _split_heads(tables[name].take(input_ids, axis=0), WINDOW)
            for name in ("key", "value")
        )

        attention = _exp_logits_in_place(
            queries @ np.multiply(keys.mT, _LOG2_E, order="C")
        )
        attention *= tables["reach"]
        attention *= 1 / _row_sums(attention)

        mixed = _matmul_merge_heads(attention, values)
        mixed += query_inputs
        hidden = mixed @ self.weights["expand"]
        states = hidden.clip(0, np.inf, out=hidden) @ self.weights["contract"]
        states += mixed
        return _ForwardPass(
            query_inputs, queries, keys, values, attention, mixed, hidden, states
        )

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        positions: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability and, if `grads` is given, the gradient of `states`.

        Both are 0 outside `positions`. Output layer gradients are accumulated into `grads`.
        Positions are sorted by class once, so per-class work uses contiguous slices and
        class-independent work is vectorized over all tokens.
        """
        weights = self.weights
        classes = self.alphabet.classes
        num_classes = len(self.alphabet.classes)
        class_ids = self.alphabet.class_of.take(targets)
        positions = positions.take(np.argsort(class_ids.take(positions), kind="stable"))
        class_ids = class_ids.take(positions)
        targets = targets.take(positions)
        target_rows = targets + (num_classes - classes.starts).take(class_ids)
        columns = np.arange(len(positions))
        class_priors = np.exp(weights["class_bias"])
        symbol_priors = np.exp(weights["symbol_bias"])
        # Per token: exponentiated logits of its class and symbol, and both softmax denominators.
        class_exp, symbol_exp, class_denom, symbol_denom = np.empty(
            (4, len(positions)), states.dtype
        )
        grad_states = None if grads is None else np.zeros(states.shape, states.dtype)
        for class_id, symbols, batch in _iter_class_batches(
            classes, np.bincount(class_ids)
        ):
            # Both softmax levels share one matrix: a row per class, then per symbol in this class.
            matrix = np.concatenate([weights["class"], weights["symbol"][symbols]])
            batch_states = states.take(positions[batch], axis=0)
            priors = symbol_priors[symbols]
            scores = _exp_logits_in_place((_LOG2_E * matrix).dot(batch_states.T))
            class_scores = scores[:num_classes]
            symbol_scores = scores[num_classes:]
            flat_scores = scores.ravel()
            target_indices = (
                target_rows[batch] * len(batch_states) + columns[: len(batch_states)]
            )
            class_exp[batch], symbol_exp[batch] = (
                scores[class_id],
                flat_scores[target_indices],
            )
            class_denom[batch], symbol_denom[batch] = class_priors.dot(
                class_scores
            ), priors.dot(symbol_scores)
            if grads is not None:
                # Convert the exponentiated logits to logit gradients in place.
                class_scores *= class_priors[:, None]
                class_scores /= class_denom[batch] * len(positions)
                symbol_scores *= priors[:, None]
                symbol_scores /= symbol_denom[batch] * len(positions)
                class_scores[class_id] -= 1 / len(positions)
                flat_scores[target_indices] -= 1 / len(positions)
                grad_states[positions[batch]] = scores.T.dot(matrix)
                grad_matrix = scores.dot(batch_states)
                grad_bias = scores.sum(axis=1)
                grads["class"] += grad_matrix[:num_classes]
                grads["class_bias"] += grad_bias[:num_classes]
                grads["symbol"][symbols] += grad_matrix[num_classes:]
                grads["symbol_bias"][symbols] += grad_bias[num_classes:]
        class_log_probs = np.log(class_priors.take(class_ids) * class_exp / class_denom)
        log_probs = np.zeros(len(states), states.dtype)
        log_probs[positions] = class_log_probs + np.log(
            symbol_priors.take(targets) * symbol_exp / symbol_denom
        )
        return log_probs, grad_states


def _targets(windows: np.ndarray) -> np.ndarray:
    return windows[:, CONTEXT + 1 :].ravel()


def _unique_with_inverse(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique symbols and inverse indices using bincount, which is faster than sorting."""
    lookup = np.bincount(symbols.ravel())
    unique_symbols = np.flatnonzero(lookup > 0)
    lookup[unique_symbols] = np.arange(len(unique_symbols))
    return unique_symbols, lookup.take(symbols)


def _iter_class_batches(
    classes: Ragged, token_counts: np.ndarray
) -> Iterator[tuple[int, slice, slice]]:
    """Yield (class id, symbol slice, sorted token slice) batches sized to fit `_MOST_LOGITS`."""
    symbol_offsets = classes.offsets.tolist()
    token_offsets = lengths_to_offsets(token_counts).tolist()
    batch_sizes = np.maximum(
        1, _MOST_LOGITS // (classes.lengths + len(classes))
    ).tolist()
    for class_id, (class_start, class_end) in enumerate(pairwise(token_offsets)):
        symbols = slice(*symbol_offsets[class_id : class_id + 2])
        for start in range(class_start, class_end, batch_sizes[class_id]):
            yield class_id, symbols, slice(
                start, min(start + batch_sizes[class_id], class_end)
            )


def _exp_logits_in_place(logits: np.ndarray) -> np.ndarray:
    """Compute softmax numerators in place. Clipping logits is faster than subtracting the max."""
    return np.exp2(logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits)


def _split_heads(rows: np.ndarray, seq_len: int) -> np.ndarray:
    return rows.reshape(-1, seq_len, HEADS, rows.shape[1] // HEADS).swapaxes(1, 2)


def _matmul_merge_heads(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left @ right` per window and head, writing directly into one row per token."""
    seq_len = left.shape[2]
    merged = np.empty((len(left) * seq_len, HEADS * right.shape[3]), left.dtype)
    np.matmul(left, right, out=_split_heads(merged, seq_len))
    return merged


def _matmul_transposed(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `rows @ matrix.T`, using small blocks and a contiguous transpose for speed."""
    product = np.empty((len(rows), len(matrix)), rows.dtype)
    transposed = matrix.T.copy()
    for start in range(0, len(rows), _MATMUL_BLOCK_ROWS):
        block = slice(start, start + _MATMUL_BLOCK_ROWS)
        np.matmul(rows[block], transposed, out=product[block])
    return product


def _row_sums(attention: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul, which is much faster for such a short axis."""
    sums = attention.reshape(-1, WINDOW) @ np.ones(WINDOW, attention.dtype)
    return sums.reshape(*attention.shape[:-1], 1)
