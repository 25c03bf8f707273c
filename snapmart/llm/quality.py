"""Document quality classifier using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Passages are encoded from byte
frequencies and word statistics. Gated attention (Ilse et al., "Attention-based Deep Multiple
Instance Learning", 2018) learns to weight the passages, and the document score is computed from the
attention-weighted mean of their encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from snapmart.llm import learning
from snapmart.llm.frames import bounded_sample
from snapmart.llm.ragged import Ragged, group_start_mask, concat_ranges
from snapmart.llm.tasks import Columns, apply_text_udf
from snapmart.llm.text import Words, lower_case, mix64

PASSAGE_BYTES = 512
ENCODING_SIZE = 48
ATTENTION_SIZE = 16

_WORD_HASH_BUCKETS = 128
_LONG_WORD = 16
NUM_FEATURES = 256 + _WORD_HASH_BUCKETS + _LONG_WORD + 4
_BATCH_DOCUMENTS = 64

RATING_SCHEMA = (
    "score double, passages array<struct<start long, length long, attention double>>"
)


class _ForwardPass(NamedTuple):
    """Intermediate activations and per-document logits from a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    log_odds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier holding the encoder, attention and output layer weights."""

    weights: learning.Weights

    def rate(self, text: Column | str = "text") -> Column:
        """Return a struct of the document `score` in [0, 1] and `passages` with attention weights.

        Null or empty text is treated as one empty passage. Identical texts get identical results.
        """
        return apply_text_udf(text, self.rate_texts, RATING_SCHEMA)

    def rate_texts(self, texts: Ragged) -> Columns:
        """Score a batch of texts, returning columns that match `RATING_SCHEMA`."""
        lengths = _passage_lengths(texts)
        result = _forward(self.weights, passage_features(texts))
        starts = (
            np.cumsum(lengths.values) - lengths.values - texts.starts[lengths.owners()]
        )
        passages = {
            "start": starts,
            "length": lengths.values,
            "attention": result.attention,
        }
        score = learning.sigmoid(result.log_odds.astype(np.float64))
        return {"score": score, "passages": lengths.holding(passages)}


def fit_quality(
    examples: DataFrame,
    max_examples: int = 8_000,
    max_passages: int = 16,
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on `examples` (`doc_id`, `text`, `label`), where 1 means high quality.

    Training samples up to roughly `max_examples` documents and up to `max_passages` evenly spaced
    passages from each. Rows with a null label are ignored, and duplicate rows count once. With no
    examples, every text scores 0.5.
    """

    def sample_passages(texts: Ragged) -> Columns:
        bags = passage_features(texts)
        counts = np.minimum(bags.lengths, max_passages)
        stride = np.repeat(bags.lengths / counts, counts)
        indices = np.repeat(bags.starts, counts) + (
            concat_ranges(0, counts) * stride
        ).astype(np.int64)
        return {
            "bag": Ragged.of_lengths(
                bags.values[indices].astype(np.float16), counts * NUM_FEATURES
            )
        }

    labelled = examples.select("doc_id", "text", col("label").cast("int")).dropna(
        subset="label"
    )
    sample = (
        bounded_sample(labelled, max_examples, seed)
        .select(
            "draw",
            "label",
            apply_text_udf("text", sample_passages, "bag binary")["bag"].alias("bag"),
        )
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    packed = Ragged.from_arrow(sample["bag"])
    bags = Ragged(
        packed.values.view(np.float16).reshape(-1, NUM_FEATURES),
        packed.offsets // (2 * NUM_FEATURES),
    )
    labels = sample["label"].to_numpy() == 1

    rng = np.random.default_rng(seed)
    weights = initial_weights(rng)
    batches = learning.shuffled_batches(rng, len(bags), _BATCH_DOCUMENTS)

    def compute_batch_gradients() -> learning.Weights:
        indices = next(batches)
        batch = bags.take(indices)
        return gradients(
            weights, batch.holding(batch.values.astype(np.float32)), labels[indices]
        )[1]

    learning.descend(
        weights, compute_batch_gradients, steps if len(bags) else 0, rate=0.01
    )
    return QualityModel(weights)


def initial_weights(rng: np.random.Generator) -> learning.Weights:
    """Initialize the network weights, starting with uniform attention over passages."""
    return learning.initial_weights(
        rng,
        encoder=(NUM_FEATURES, ENCODING_SIZE),
        bias=(ENCODING_SIZE,),
        content=(ENCODING_SIZE, ATTENTION_SIZE),
        gate=(ENCODING_SIZE, ATTENTION_SIZE),
        attention=(ATTENTION_SIZE,),
        output=(ENCODING_SIZE,),
        prior=(1,),
    )


def gradients(
    weights: learning.Weights, bags: Ragged, labels: np.ndarray
) -> tuple[float, learning.Weights]:
    """Compute the mean cross-entropy loss and its gradients for a batch of bags."""
    encoded, content, gate, attention, pooled, logits = _forward(weights, bags)
    bag_idx = bags.owners()
    d_logits = (learning.sigmoid(logits) - labels) / len(bags)
    weighted_grad = attention * d_logits[bag_idx]
    d_attn_scores = weighted_grad * ((encoded - pooled[bag_idx]) @ weights["output"])
    d_gated = d_attn_scores[:, None] * weights["attention"]
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = (encoded > 0) * (
        weighted_grad[:, None] * weights["output"]
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    return np.logaddexp(0, np.where(labels, -logits, logits)).mean(), {
        "encoder": bags.values.T @ d_encoded,
        "bias": d_encoded.sum(axis=0),
        "content": encoded.T @ d_content,
        "gate": encoded.T @ d_gate,
        "attention": d_attn_scores @ (content * gate),
        "output": d_logits @ pooled,
        "prior": d_logits.sum(keepdims=True),
    }


def _forward(weights: learning.Weights, bags: Ragged) -> _ForwardPass:
    encoded = np.maximum(bags.values @ weights["encoder"] + weights["bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = learning.sigmoid(encoded @ weights["gate"])
    attn_scores = (content * gate) @ weights["attention"]
    bag_idx = bags.owners()
    attention = np.exp(
        attn_scores - np.maximum.reduceat(attn_scores, bags.starts)[bag_idx]
    )
    attention /= bags.holding(attention).sums()[bag_idx]
    pooled = bags.holding(attention[:, None] * encoded).sums()
    logits = pooled @ weights["output"] + weights["prior"]
    return _ForwardPass(encoded, content, gate, attention, pooled, logits)


def _passage_lengths(texts: Ragged) -> Ragged:
    """Return the lengths of the fewest near-equal passages per text that fit `PASSAGE_BYTES`."""
    counts = np.maximum(-(-texts.lengths // PASSAGE_BYTES), 1)
    return Ragged.of_lengths(
        concat_ranges(texts.lengths, counts) // np.repeat(counts, counts), counts
    )


def passage_features(texts: Ragged) -> Ragged:
    """Extract a vector of `NUM_FEATURES` features for each passage of each text.

    Features are the square roots of: relative frequencies of bytes, word hash buckets and word
    lengths; the fractions of repeated words, repeated bigrams and consecutive duplicate words; and
    the passage length relative to `PASSAGE_BYTES`.
    """
    lengths = _passage_lengths(texts)
    passages = Ragged.of_lengths(texts.values, lengths.values)
    words = Words.of(lower_case(passages))
    hashes = words.hashes().values
    passage_idx = words.starts.owners()

    def count_per_passage(
        indices: np.ndarray, bins: np.ndarray | int = 0, num_bins: int = 1
    ) -> np.ndarray:
        return np.bincount(
            indices * num_bins + bins, minlength=len(passages) * num_bins
        ).reshape(-1, num_bins)

    def count_duplicates(item_hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            passage_idx << 32 | (item_hashes >> np.uint64(32)).view(np.int64)
        )
        return count_per_passage(sorted_keys[~group_start_mask(sorted_keys)] >> 32)

    previous_hashes = np.where(
        group_start_mask(passage_idx), np.uint64(0), np.roll(hashes, 1)
    )
    word_features = [
        count_per_passage(
            passage_idx,
            hashes.view(np.int64) & (_WORD_HASH_BUCKETS - 1),
            _WORD_HASH_BUCKETS,
        ),
        count_per_passage(
            passage_idx, np.minimum(words.lengths, _LONG_WORD) - 1, _LONG_WORD
        ),
        count_duplicates(hashes),
        count_duplicates(mix64(previous_hashes) + hashes),
        count_per_passage(passage_idx[previous_hashes == hashes]),
    ]
    fractions = [
        count_per_passage(passages.owners(), passages.values, 256)
        / np.maximum(passages.lengths, 1)[:, None],
        np.hstack(word_features) / np.maximum(words.starts.lengths, 1)[:, None],
        passages.lengths[:, None] / PASSAGE_BYTES,
    ]
    return lengths.holding(np.sqrt(np.hstack(fractions)))
