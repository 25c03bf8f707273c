"""Language identification with a byte-level convolutional network.

Each text is split into fixed-length windows. Each window passes through a byte embedding,
convolution filters of several widths, max pooling and a softmax classifier. A text's language
probabilities are the mean over its windows, weighted by their length in bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    rlike,
    struct,
    substring,
    when,
    xxhash64,
)

from snapmart.llm import learning
from snapmart.llm.frames import bounded_sample
from snapmart.llm.ragged import Ragged, concat_ranges
from snapmart.llm.tasks import Columns, apply_text_udf, text_bytes
from snapmart.llm.text import lower_case

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are stored as columns of one matrix, with narrower filters zero-padded.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_SIZE
)
_BATCH_WINDOWS = 32
_EXCERPT_BYTES = 3 * WINDOW_BYTES


@dataclass(frozen=True)
class LanguageIdModel:
    """Trained network weights and the language label of each output."""

    languages: tuple[str, ...]
    weights: learning.Weights

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of the full text's most likely `lang` and its probability (`score`).

        Returns `und` with score 0 if the text is null or contains no letters, or if the model has
        no languages. Ties go to the language that sorts first.
        """
        undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        if not self.languages:
            return undetermined
        prediction = apply_text_udf(
            text, self.identify_texts, "lang string, score double"
        )
        return when(rlike(text, lit(r"\p{L}")), prediction).otherwise(undetermined)

    def identify_texts(self, texts: Ragged) -> Columns:
        """Predict `lang` and `score` for a batch of texts."""
        windows, window_sizes = _split_into_windows(texts)
        batches = np.array_split(windows, max(1, len(windows) // _BATCH_WINDOWS))
        pooled = np.concatenate(
            [_convolve(self.weights, batch)[1].max(axis=0) for batch in batches]
        )
        weighted_probs = window_sizes.holding(
            _classify(self.weights, pooled)[1] * window_sizes.values[:, None]
        ).sums()
        return {
            "lang": pa.array(self.languages).take(weighted_probs.argmax(axis=1)),
            "score": np.minimum(
                weighted_probs.max(axis=1) / np.maximum(texts.lengths, 1), 1
            ),
        }


def fit_language_id(
    examples: DataFrame, max_examples: int = 20_000, steps: int = 1500, seed: int = 0
) -> LanguageIdModel:
    """Train on up to about `max_examples` rows (`doc_id`, `text`, `lang`), one excerpt per row.

    Rows with a null `lang` or with null or empty text are ignored. Duplicate rows count once.
    """
    labelled = examples.select("doc_id", "text", "lang").dropna(subset="lang")
    max_start = greatest(octet_length("text") - _EXCERPT_BYTES + 1, lit(1))
    start = (pmod(xxhash64("draw"), max_start) + 1).cast("int")
    sample = (
        bounded_sample(labelled, max_examples, seed)
        .filter(col("text") != "")
        .select(
            "draw", "lang", substring(text_bytes(), start, _EXCERPT_BYTES).alias("text")
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
    if not len(sample):
        return LanguageIdModel((), {})
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, window_sizes = _split_into_windows(Ragged.from_arrow(sample["text"]))
    labels = labels[window_sizes.owners()]

    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, len(languages))
    batches = learning.shuffled_batches(rng, len(windows), _BATCH_WINDOWS)

    def next_gradients() -> learning.Weights:
        batch = next(batches)
        return gradients(weights, windows[batch], labels[batch])[1]

    learning.descend(weights, next_gradients, steps, rate=0.02)
    return LanguageIdModel(tuple(languages), weights)


def initial_weights(rng: np.random.Generator, num_languages: int) -> learning.Weights:
    """Initialize the weights of an untrained network."""
    num_filters = _FILTER_MASK.shape[1]
    weights = learning.initial_weights(
        rng,
        filters=_FILTER_MASK.shape,
        bias=(num_filters,),
        output=(num_filters, num_languages),
        prior=(num_languages,),
    )
    weights["filters"] *= _FILTER_MASK
    return weights | {"bytes": rng.standard_normal((256, EMBEDDING_SIZE), np.float32)}


def gradients(
    weights: learning.Weights, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, learning.Weights]:
    """Compute the mean cross-entropy loss and its gradients for a batch of windows."""
    patches, activations = _convolve(weights, windows)
    max_positions = activations.argmax(axis=0)[None]
    features, probs = _classify(
        weights, np.take_along_axis(activations, max_positions, 0)[0]
    )
    one_hot = np.arange(probs.shape[1]) == labels[:, None]
    grad_logits = (probs - one_hot) / len(windows)
    grad_pooled = grad_logits @ weights["output"].T * (features > 0)

    # Max pooling routes each filter's gradient only to the patch with the highest activation.
    window_idx = np.arange(len(windows))[:, None]
    max_patches = patches[max_positions[0], window_idx]
    patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
        window_idx, max_positions[0]
    ]
    grad_patches = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    return -np.log(probs[one_hot] + 1e-30).mean(), {
        "output": features.T @ grad_logits,
        "prior": grad_logits.sum(axis=0),
        "bias": grad_pooled.sum(axis=0),
        "filters": np.einsum("wfp,wf->pf", max_patches, grad_pooled) * _FILTER_MASK,
        "bytes": learning.sum_rows_by(grad_patches, patch_bytes, 256),
    }


def _split_into_windows(texts: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return windows that overlap to fit the widest filter, and their sizes excluding overlap."""
    window_counts = -(-texts.lengths // WINDOW_BYTES)
    starts = concat_ranges(0, window_counts) * WINDOW_BYTES
    remaining_bytes = np.repeat(texts.lengths, window_counts) - starts
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    padded = np.concatenate([lower_case(texts).values, np.zeros(width, np.uint8)])
    windows = sliding_window_view(padded, width)[
        np.repeat(texts.starts, window_counts) + starts
    ]
    windows *= np.arange(width) < remaining_bytes[:, None]
    return windows, Ragged.of_lengths(
        np.minimum(remaining_bytes, WINDOW_BYTES), window_counts
    )


def _convolve(
    weights: learning.Weights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded patches and filter activations, indexed by position and then window."""
    ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).swapaxes(0, 1)
    patches = weights["bytes"].take(ngrams, axis=0).reshape(-1, len(_FILTER_MASK))
    activations = patches @ weights["filters"]
    shape = WINDOW_BYTES, len(windows)
    return patches.reshape(*shape, len(_FILTER_MASK)), activations.reshape(
        *shape, _FILTER_MASK.shape[1]
    )


def _classify(
    weights: learning.Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["bias"], 0)
    return features, learning.softmax(features @ weights["output"] + weights["prior"])
