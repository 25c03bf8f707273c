"""Toxicity detection based on the maximal scoring segments of a text.

Each word is scored by the log-odds that it comes from a toxic rather than a clean document, minus a
small drift. A Dirichlet prior shrinks the log-odds of rare words towards zero. A linear scan finds
all maximal segments of these scores (Ruzzo and Tompa, "A Linear Time Algorithm for Finding All
Maximal Scoring Subsequences", 1999), so a short passage is not diluted by the surrounding text.

In clean text of `n` words, about `K * n * exp(-decay * s)` segments score `s` or more, so the top
score follows an extreme value distribution (Karlin and Altschul, 1990). This null distribution is
fitted on clean documents and determines which passages are significant. Their surprisal is summed
into an evidence value, which logistic calibration maps to the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    col,
    least,
    lit,
    log,
    pmod,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.frames import bounded_sample, store
from snapmart.llm.learning import sigmoid
from snapmart.llm.ragged import Ragged, group_start_mask
from snapmart.llm.tasks import BATCH_BYTES, Columns, map_texts, apply_text_udf
from snapmart.llm.text import Words, fold_case, hash_spans

# Per-word score penalty. Keeps passages local and the mean score negative.
DRIFT = 0.05
# Maximum p-value of a significant passage, tested against clean text of the same length.
SIGNIFICANCE = 0.05
# Words with log-odds below this threshold are treated as neutral.
MIN_LOG_ODDS = 2.0
# Longer words are also indexed by a prefix of this length, so that unseen suffixes still match.
_STEM_BYTES = 6
# Calibration scores each document out of fold to avoid leakage.
_FOLDS = 4
_CLASS_NAMES = ("clean", "toxic")
_GROUP_COLUMNS = [f"{label}_{fold}" for fold in range(_FOLDS) for label in _CLASS_NAMES]
_CONTEXT_COLUMNS = [f"after_{group}" for group in _GROUP_COLUMNS]
_CONTEXT_BITS = 64
_FILTER_BITS = 22
# Bytes of text to pre-aggregate before returning partial counts to Spark.
_COUNTED_BYTES = 2**22

ASSESSMENT_SCHEMA = (
    "score double, "
    "passages array<struct<start long, length long, log_odds double, p_value double>>"
)


class Segments(NamedTuple):
    """Maximal segments of a batch, in order: text index, byte span within the text, and score."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    #: Word count of each text.
    words: np.ndarray


class Lexicon:
    """Log-odds of the words that indicate toxicity, keyed by word hash."""

    def __init__(self, hashes: np.ndarray, log_odds: np.ndarray) -> None:
        order = np.argsort(hashes)
        order = order[log_odds[order] >= MIN_LOG_ODDS]
        self.hashes = hashes[order]
        self.log_odds = log_odds[order]
        self._maybe = np.zeros(2**_FILTER_BITS, bool)
        self._maybe[self.hashes & (2**_FILTER_BITS - 1)] = True

    def segments(self, texts: Ragged) -> Segments:
        """Find all maximal segments in each text."""
        words = _tokenize(texts)
        positions, hashes = _hash_terms(words)
        candidates = np.flatnonzero(self._maybe[hashes & (2**_FILTER_BITS - 1)])
        lexicon_idx = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[lexicon_idx] == hashes[candidates]
        gains = np.zeros(len(words.lengths))
        np.maximum.at(
            gains, positions[candidates[is_match]], self.log_odds[lexicon_idx[is_match]]
        )

        positions = np.flatnonzero(gains)
        hits = Ragged(positions, np.searchsorted(positions, words.starts.offsets))
        segment_rows = [
            (i, *segment)
            for i, (hit_positions, hit_gains) in enumerate(
                zip(hits, hits.holding(gains[positions]))
            )
            for segment in maximal_segments(
                zip(hit_positions.tolist(), hit_gains.tolist()), DRIFT
            )
        ]
        *index_columns, scores = np.array(segment_rows).reshape(-1, 4).T
        text_idx, first, last = (column.astype(np.int64) for column in index_columns)
        starts = words.starts.values[first]
        lengths = words.starts.values[last] + words.lengths[last] - starts
        return Segments(
            text_idx,
            starts - texts.starts[text_idx],
            lengths,
            scores,
            words.starts.lengths,
        )


def maximal_segments(
    gains: Iterable[tuple[int, float]], drift: float
) -> list[tuple[int, int, float]]:
    """Return (first position, last position, score) per maximal segment, in O(len(gains)) time.

    Every position scores `-drift`. Those in `gains` also add their gain, which must exceed `drift`.
    """
    # Entries: first and last position, cumulative score before and after, and the index of the
    # nearest earlier entry with a lower starting score.
    stack: list[tuple[int, int, float, float, int]] = []
    total_gain = 0.0
    for position, gain in gains:
        first, low = position, total_gain - drift * position
        high = low + gain - drift
        total_gain += gain
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= high:
                break
            first, _, low, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, position, low, high, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


@dataclass(frozen=True)
class NullDistribution:
    """Score distribution in clean text: `rate * exp(-decay * s)` segments per word score >= `s`."""

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_words: int) -> NullDistribution:
        """Fit to segment scores from clean text, with a pseudo-observation for empty input."""
        min_score = MIN_LOG_ODDS - DRIFT
        decay = (len(scores) + 1) / (np.sum(scores - min_score) + 0.5)
        decay = min(float(decay), 1 / DRIFT)
        return cls(
            (len(scores) + 1) / (num_words + 1) * math.exp(decay * min_score), decay
        )

    def weigh(self, segments: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's p-value and each text's evidence from its significant passages."""
        surprisal = self.decay * segments.scores - np.log(
            self.rate * segments.words[segments.texts]
        )
        excess = np.maximum(surprisal + math.log(-math.log1p(-SIGNIFICANCE)), 0)
        evidence = np.log1p(np.bincount(segments.texts, excess, len(segments.words)))
        return -np.expm1(-np.exp(-surprisal)), evidence


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its null distribution and logistic calibration coefficients."""

    lexicon: Lexicon
    law: NullDistribution
    intercept: float
    slope: float

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's `score` in [0, 1] and significant `passages` as byte spans.

        A null or empty text has no passages and scores the same as any other text without them.
        Results are deterministic for a given text.
        """
        model_bc = SparkSession.active().sparkContext.broadcast(self)
        return apply_text_udf(
            text, lambda texts: model_bc.value.assess_texts(texts), ASSESSMENT_SCHEMA
        )

    def assess_texts(self, texts: Ragged) -> Columns:
        """Compute the `ASSESSMENT_SCHEMA` columns for a batch of texts."""
        segments = self.lexicon.segments(texts)
        p_values, evidence = self.law.weigh(segments)
        is_significant = p_values <= SIGNIFICANCE
        passages = {
            "start": segments.starts[is_significant],
            "length": segments.lengths[is_significant],
            "log_odds": segments.scores[is_significant],
            "p_value": p_values[is_significant],
        }
        offsets = np.searchsorted(
            segments.texts[is_significant], np.arange(len(texts) + 1)
        )
        score = sigmoid(self.intercept + self.slope * evidence)
        return {"score": score, "passages": Ragged(passages, offsets)}


def fit_toxicity(
    examples: DataFrame,
    prior_documents: float = 4.0,
    max_lexicon: int = 2**19,
    max_calibration_examples: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on `examples` (`doc_id`, `text`, `label`), where label 1 marks toxic documents.

    Words are counted over all examples, once per document and at most once per distinct preceding
    word, so that near-duplicates of one toxic text do not make all its words toxic. The prior adds
    a pseudo-count of `prior_documents` to each word. The model keeps the top `max_lexicon` words by
    log-odds and is calibrated on up to roughly `max_calibration_examples` documents.

    Rows with a null label are ignored, null text is treated as empty, and duplicate rows have
    negligible effect. If a class is missing, no word is toxic; with no examples, no text is toxic.
    """
    fold = pmod(xxhash64(lit(seed), "text"), lit(_FOLDS)).alias("fold")
    toxic = (col("label").cast("int") == 1).alias("toxic")
    examples = examples.select("doc_id", "text", toxic, fold).dropna(subset="toxic")
    hashes, log_odds = _compute_log_odds(examples, prior_documents, max_lexicon)
    full_lexicon, *fold_lexicons = (Lexicon(hashes, column) for column in log_odds.T)

    sample = bounded_sample(examples, max_calibration_examples, seed)
    segments, is_toxic = _out_of_fold_segments(sample, fold_lexicons)
    null_dist = NullDistribution.fit(
        segments.scores[~is_toxic[segments.texts]], segments.words[~is_toxic].sum()
    )
    return ToxicityModel(
        full_lexicon,
        null_dist,
        *_fit_logistic_curve(null_dist.weigh(segments)[1], is_toxic),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` whose `text` scores below `threshold`, preserving all columns."""
    return docs.filter(model.assess()["score"] < threshold)


def _tokenize(texts: Ragged) -> Words:
    """Split texts into lowercased runs of ASCII alphanumerics and non-ASCII characters."""
    texts = fold_case(texts)
    data = texts.values
    is_letter = data - np.uint8(ord("a")) < 26
    is_digit = data - np.uint8(ord("0")) < 10
    return Words.of(texts, is_letter | is_digit | (data >= 0x80))


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all words, followed by those of the long words' stems."""
    long_idx = np.flatnonzero(words.lengths > _STEM_BYTES)
    positions = np.append(np.arange(len(words.lengths)), long_idx)
    lengths = np.append(words.lengths, np.full(len(long_idx), _STEM_BYTES))
    return positions, hash_spans(
        words.data, words.starts.values[positions], lengths
    ).view(np.int64)


def _count_words(texts: Ragged, rows: pa.RecordBatch) -> Columns:
    """Compute the document frequency and a bitmap of preceding words for each word and group."""
    groups = 2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy(zero_copy_only=False)
    parts = [
        _term_occurrences(batch, groups[row_idx])
        for row_idx, batch in texts.portions(BATCH_BYTES)
    ]
    hashes, term_groups, contexts = map(np.concatenate, zip(*parts))
    encoded = pa.array(hashes).dictionary_encode()
    counts, masks = np.zeros(
        (2, len(_GROUP_COLUMNS) * len(encoded.dictionary)), np.int64
    )
    flat_idx = term_groups * len(encoded.dictionary) + encoded.indices.to_numpy()
    np.add.at(counts, flat_idx, 1)
    np.bitwise_or.at(masks, flat_idx, contexts)
    columns = [
        *np.split(counts, len(_GROUP_COLUMNS)),
        *np.split(masks, len(_GROUP_COLUMNS)),
    ]
    return {
        "word": encoded.dictionary,
        **dict(zip(_GROUP_COLUMNS + _CONTEXT_COLUMNS, columns)),
    }


def _term_occurrences(
    texts: Ragged, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, group and context bitmap of each distinct term in each text."""
    words = _tokenize(texts)
    positions, hashes = _hash_terms(words)
    text_idx = words.starts.owners()
    prev_hashes = np.where(
        group_start_mask(text_idx), 0, np.roll(hashes[: len(text_idx)], 1)
    )
    order = np.argsort(text_idx[positions] << 40 | hashes & (2**40 - 1))
    positions = positions[order]
    hashes = hashes[order]
    run_starts = np.flatnonzero(group_start_mask(text_idx[positions], hashes))
    contexts = np.bitwise_or.reduceat(
        1 << (prev_hashes[positions] & (_CONTEXT_BITS - 1)), run_starts
    )
    return hashes[run_starts], groups[text_idx[positions[run_starts]]], contexts


def _compute_log_odds(
    examples: DataFrame, prior: float, max_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top words' hashes and log-odds: over all folds, then with each fold held out."""
    schema = ", ".join(
        f"{name} long" for name in ["word", *_GROUP_COLUMNS, *_CONTEXT_COLUMNS]
    )
    partial_counts = map_texts(
        examples.drop("doc_id"), _count_words, schema, _COUNTED_BYTES
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in _GROUP_COLUMNS]
    counts = store(
        partial_counts.groupBy("word").agg(
            *sums, *[bit_or(n).alias(n) for n in _CONTEXT_COLUMNS]
        )
    )
    totals = counts.agg(*sums).first()

    def capped_count(groups: list[str]) -> Column:
        """Cap document frequency at the linear counting estimate of distinct contexts."""
        set_bits = bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), (col(f"after_{g}") for g in groups))
        )
        return least(
            sum(map(col, groups)), -_CONTEXT_BITS * log(1 - set_bits / _CONTEXT_BITS)
        )

    def log_odds_excluding(fold: int | None) -> Column:
        clean, toxic = (
            [f"{label}_{n}" for n in range(_FOLDS) if n != fold]
            for label in _CLASS_NAMES
        )
        class_totals = [
            1 + sum(totals[group] for group in groups) for groups in (clean, toxic)
        ]
        toxic_share = class_totals[1] / sum(class_totals)
        return log(
            (capped_count(toxic) / toxic_share + prior)
            / (capped_count(clean) / (1 - toxic_share) + prior)
        )

    max_log_odds = array_max("log_odds")
    top_words = (
        counts.select(
            "word",
            array(*map(log_odds_excluding, [None, *range(_FOLDS)])).alias("log_odds"),
        )
        .filter(max_log_odds >= MIN_LOG_ODDS)
        .orderBy(max_log_odds.desc(), "word")
        .limit(max_words)
        .toArrow()
    )
    log_odds = Ragged.from_arrow(top_words["log_odds"]).values.reshape(-1, _FOLDS + 1)
    return top_words["word"].to_numpy(), log_odds


def _out_of_fold_segments(
    sample: DataFrame, lexicons: list[Lexicon]
) -> tuple[Segments, np.ndarray]:
    """Return the sample's segments and labels, scoring each fold with the lexicon excluding it."""
    lexicons_bc = sample.sparkSession.sparkContext.broadcast(lexicons)

    def score_batch(texts: Ragged, rows: pa.RecordBatch) -> Columns:
        fold_indices = [
            np.flatnonzero(rows["fold"].to_numpy() == fold) for fold in range(_FOLDS)
        ]
        fold_segments = [
            lexicon.segments(texts.take(idx))
            for lexicon, idx in zip(lexicons_bc.value, fold_indices)
        ]
        counts = np.concatenate(
            [
                np.bincount(part.texts, minlength=len(part.words))
                for part in fold_segments
            ]
        )
        return {
            **{
                name: rows[name].take(np.concatenate(fold_indices))
                for name in ("draw", "toxic")
            },
            "words": np.concatenate([part.words for part in fold_segments]),
            "scores": Ragged.of_lengths(
                np.concatenate([part.scores for part in fold_segments]), counts
            ),
        }

    schema = "draw double, toxic boolean, words long, scores array<double>"
    scored = map_texts(sample, score_batch, schema).toArrow().sort_by("draw")
    scores = Ragged.from_arrow(scored["scores"])
    empty_spans = np.zeros(0, np.int64)
    segments = Segments(
        scores.owners(),
        empty_spans,
        empty_spans,
        scores.values,
        scored["words"].to_numpy(),
    )
    return segments, scored["toxic"].to_numpy()


def _fit_logistic_curve(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the logistic intercept and slope with Newton's method.

    L2 regularization and one clean pseudo-example keep the coefficients finite.
    """
    features = np.stack([np.ones(len(evidence) + 1), np.append(evidence, 0)], axis=1)
    labels = np.append(is_toxic, False)
    weights = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(30):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    return float(weights[0]), float(weights[1])
