"""Score documents with a self-attention language model and a unigram baseline.

Each text is split into words, ASCII-lowercased, and terminated with an end-of-text token. Word
counts over the training set define the unigram model, and the corresponding subword counts provide
the network's vocabulary and initial frequencies. The network is warmed up on a bounded sample on
the driver. The training set is then sharded, one replica is trained per shard on the executors, and
the replicas' weights are averaged.

The most frequent words are broadcast with their counts and subword ids. Counts for the remaining
words come from a join, so the unigram score is exact regardless of vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log10,
    make_valid_utf8,
    pmod,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.attention import STEP_WINDOWS, STRIDE, Vocabulary, AttentionModel
from snapmart.llm.frames import (
    bounded_sample,
    seeded_uniform,
    store,
    materialize_with_row_ids,
)
from snapmart.llm.ragged import Ragged
from snapmart.llm.subwords import SubwordTokenizer, expand_to_subword_ids
from snapmart.llm.tasks import (
    BATCH_BYTES,
    VOCABULARY_BATCH_BYTES,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    text_bytes,
)
from snapmart.llm.text import Words, is_space, lower_case

SMOOTHING = 0.1

_MAX_COMMON_WORD_LENGTH = 32
_EXCERPT_CHARACTERS = 2000
_MAX_WARM_UP_EPOCHS = 8
# Each task sorts the texts in its shards and pre-aggregates their weight deltas before the shuffle.
_MAX_SHARDS_PER_TASK = 16
# Fixed-point scale for weight deltas. Summing integers makes the result order-independent.
_WEIGHT_UNIT = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training budget and in-memory vocabulary limits."""

    #: Number of warm-up steps, and the approximate cap on sampled documents (one excerpt each).
    warm_up_steps: int = 700
    warm_up_examples: int = 3000
    #: Fraction of training documents used after warm-up, and the approximate size of each shard.
    refine_share: float = 1.0
    shard_bytes: int = 2**22
    #: Network vocabulary limit. If None, every subword in the training set gets its own symbol.
    max_symbols: int | None = None
    max_common_words: int = 2**19
    seed: int = 0


@dataclass(frozen=True)
class _WordEncoder:
    """Encodes words as subword ids. `common` caches `word`, `count` and `ids` for common words."""

    subwords: SubwordTokenizer
    common: pa.Table

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, Ragged]:
        """Return each word's count (0 if it is not in `common`) and its subword ids."""
        indices = pc.index_in(words, self.common["word"]).fill_null(-1).to_numpy()
        is_rare = indices < 0
        counts = np.zeros(len(words), np.int64)
        counts[~is_rare] = self.common["count"].to_numpy()[indices[~is_rare]]
        cached = Ragged.from_arrow(self.common["ids"]).take(indices[~is_rare])
        encoded = _encode_words(self.subwords, words.filter(is_rare))
        ids = Ragged.of_lengths(
            np.append(cached.values, encoded.values),
            np.append(cached.lengths, encoded.lengths),
        )
        return counts, ids.take(
            np.where(is_rare, len(cached) + np.cumsum(is_rare), np.cumsum(~is_rare)) - 1
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode the words of each text as subword ids."""
        word_ids, words = _number_words(texts)
        return expand_to_subword_ids(word_ids, self.look_up(words)[1])


@dataclass(frozen=True)
class CorpusModel:
    """A trained network and its training word counts, which are stored in the scratch directory."""

    network: AttentionModel
    speller: Broadcast[_WordEncoder]
    rare_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each row in `docs` (`doc_id`, `text`).

        Returns one row per input row with `doc_id`, `n_tokens` (words plus the end-of-text token),
        `n_known` (tokens seen in training), `train_tokens`, and the log10 probability under the
        smoothed unigram model (`base_score`) and under the network (`score`).

        Null or blank text has only the end-of-text token, and invalid UTF-8 is replaced with
        U+FFFD. Rows are scored independently, including those with a null or duplicate `doc_id`.
        Empty input returns no rows.
        """
        encoder_bc = self.speller
        network_bc = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_batch(texts: Ragged, batch: pa.RecordBatch) -> Columns:
            return {
                "doc_id": batch["doc_id"],
                **_score_texts(network_bc.value, encoder_bc.value, texts),
            }

        schema = (
            "doc_id long, words long, score double, common double, rare array<binary>"
        )
        scored = materialize_with_row_ids(
            map_texts(
                _prepare_texts(docs), score_batch, schema, VOCABULARY_BATCH_BYTES
            ),
            "row",
        )
        rare_word_stats = (
            scored.select("row", explode("rare").alias("word"))
            .join(self.rare_counts, "word", "left")
            .groupBy("row")
            .agg(
                count_if(col("count").isNull()).alias("unknown"),
                F.sum(log10(zeroifnull("count") + SMOOTHING)).alias("uncommon"),
            )
        )
        n_tokens = col("words") + 1
        log_numerator = (
            col("common") + zeroifnull("uncommon") + math.log10(self.texts + SMOOTHING)
        )
        log_denominator = math.log10(
            self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return scored.join(rare_word_stats, "row", "left").select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("words") - zeroifnull("unknown") + min(self.texts, 1)).alias(
                "n_known"
            ),
            lit(self.tokens).cast("long").alias("train_tokens"),
            (log_numerator - n_tokens * log_denominator).alias("base_score"),
            "score",
        )


def fit_corpus_model(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig = TrainingConfig(),
) -> CorpusModel:
    """Fit the unigram model and the network on `docs` (`doc_id`, `text`).

    Null text is treated as empty, and rows are not deduplicated. With empty input, all tokens are
    unknown and the network predicts a uniform distribution over subwords.
    """
    docs = _prepare_texts(docs)
    word_counts = store(_with_subword_ids(_count_words(docs), tokenizer))
    # The count threshold for common words is a power of two. The empty word represents end-of-text.
    length = F.length("word")
    count_bucket = when(
        length.between(1, _MAX_COMMON_WORD_LENGTH), F.length(F.bin("count"))
    ).otherwise(0)
    histogram = word_counts.groupBy(count_bucket.alias("order")).agg(
        count("*").alias("distinct"),
        F.sum("count").alias("tokens"),
        F.sum(when(length == 0, col("count")).otherwise(0)).alias("texts"),
        F.sum((length + 1) * col("count")).alias("bytes"),
    )
    histogram = histogram.toArrow().sort_by([("order", "descending")]).to_pydict()
    within_limit = np.cumsum(histogram["distinct"]) <= config.max_common_words
    is_common = count_bucket > int(
        np.array(histogram["order"])[~within_limit].max(initial=0)
    )
    common_words = word_counts.filter(is_common).toArrow().combine_chunks()
    encoder_bc = docs.sparkSession.sparkContext.broadcast(
        _WordEncoder(tokenizer, common_words)
    )

    totals = {name: sum(column) for name, column in histogram.items()}
    vocabulary = _build_vocabulary(word_counts, tokenizer, totals["texts"], config)
    network = _warm_up(
        AttentionModel.untrained(vocabulary, config.seed),
        docs,
        encoder_bc.value,
        config,
    )
    network = _train_and_average_shards(
        network, docs, encoder_bc, totals["bytes"], config
    )
    rare_counts = word_counts.filter(~is_common).select("word", "count")
    return CorpusModel(
        network,
        encoder_bc,
        rare_counts,
        totals["texts"],
        totals["tokens"],
        totals["distinct"],
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )


def _number_words(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode words, returning each text's word ids and the dictionary."""
    words, counts = [], [np.zeros(0, np.int64)]
    for _, chunk in texts.portions(BATCH_BYTES):
        word_mask = ~is_space(chunk.values)
        chunk_words = Words.of(lower_case(chunk), word_mask)
        words.append(
            Ragged.of_lengths(chunk_words.data[word_mask], chunk_words.lengths)
            .to_binary()
            .cast("binary")
        )
        counts.append(chunk_words.starts.lengths)
    encoded = pa.chunked_array(words, "binary").dictionary_encode().combine_chunks()
    return (
        Ragged.of_lengths(encoded.indices.to_numpy(), np.concatenate(counts)),
        encoded.dictionary,
    )


def _encode_words(tokenizer: SubwordTokenizer, words: pa.Array) -> Ragged:
    return tokenizer.encode_each(pc.binary_join_element_wise(b"", words, b" "))


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch(texts: Ragged, _: pa.RecordBatch) -> Columns:
        word_ids, words = _number_words(texts)
        return {
            "word": pa.concat_arrays([words, pa.array([b""])]),
            "count": np.append(np.bincount(word_ids.values), len(texts)),
        }

    partial_counts = map_texts(
        docs.select("text"),
        count_batch,
        "word binary, count long",
        VOCABULARY_BATCH_BYTES,
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _with_subword_ids(word_counts: DataFrame, tokenizer: SubwordTokenizer) -> DataFrame:
    tokenizer_bc = word_counts.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {
                "word": batch["word"],
                "count": batch["count"],
                "ids": _encode_words(tokenizer_bc.value, batch["word"]),
            }

    return map_batches(
        word_counts, encode_batches, "word binary, count long, ids array<int>"
    )


def _build_vocabulary(
    word_counts: DataFrame,
    tokenizer: SubwordTokenizer,
    num_texts: int,
    config: TrainingConfig,
) -> Vocabulary:
    occurrences = word_counts.filter(F.length("word") > 0).select(
        "count", explode("ids").alias("id")
    )
    totals = occurrences.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["id"].to_numpy(), totals["count"].to_numpy(), tokenizer.size
    )
    return Vocabulary.from_counts(np.append(counts, num_texts), config.max_symbols)


def _warm_up(
    network: AttentionModel,
    docs: DataFrame,
    encoder: _WordEncoder,
    config: TrainingConfig,
) -> AttentionModel:
    max_start = greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, lit(1))
    excerpt = substring(
        "text", (pmod(xxhash64("draw"), max_start) + 1).cast("int"), _EXCERPT_CHARACTERS
    )
    sample = bounded_sample(docs, config.warm_up_examples, config.seed)
    excerpts = (
        sample.select("draw", text_bytes(excerpt).alias("text"))
        .toArrow()
        .sort_by("draw")
    )
    ids = encoder.encode(Ragged.from_arrow(excerpts["text"]))
    epochs = config.warm_up_steps * STEP_WINDOWS * STRIDE / max(1, len(ids.values))
    return network.trained(
        ids, min(epochs, _MAX_WARM_UP_EPOCHS), rate=0.03, seed=config.seed
    )


def _train_and_average_shards(
    network: AttentionModel,
    docs: DataFrame,
    encoder_bc: Broadcast[_WordEncoder],
    size: int,
    config: TrainingConfig,
) -> AttentionModel:
    """Train one replica of the network per document shard and average their weights."""
    network_bc = docs.sparkSession.sparkContext.broadcast(network)

    def train_shard(shard: pa.Table) -> Columns:
        ids = encoder_bc.value.encode(Ragged.from_arrow(shard.sort_by("draw")["text"]))
        trained_weights = network_bc.value.trained(
            ids, passes=1, rate=0.01, seed=config.seed
        ).weights
        delta = np.concatenate(
            [
                (trained_weights[name] - w).ravel()
                for name, w in network_bc.value.weights.items()
            ]
        )
        return {
            "weight": np.arange(len(delta)),
            "change": (delta / _WEIGHT_UNIT).astype(np.int64),
        }

    num_shards = max(1, math.ceil(size * config.refine_share / config.shard_bytes))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(
        num_shards,
        partitions * math.ceil(num_shards / (partitions * _MAX_SHARDS_PER_TASK)),
    )
    sharded_docs = (
        docs.select(
            seeded_uniform(config.seed + 1).alias("draw"), text_bytes().alias("text")
        )
        .filter(col("draw") < config.refine_share)
        .withColumn("shard", pmod(xxhash64("draw"), lit(num_shards)).cast("int"))
        # Shards are few and expensive, so assign them round-robin to avoid hash partitioning skew.
        .repartitionById(num_tasks, "shard")
    )
    shard_deltas = map_groups(
        sharded_docs, ["shard"], train_shard, "weight int, change long"
    ).groupBy("weight")
    means = shard_deltas.agg((F.sum("change") / count("*")).alias("change")).toArrow()
    sizes = [weights.size for weights in network.weights.values()]
    mean_delta = np.bincount(
        means["weight"].to_numpy(), means["change"].to_numpy(), sum(sizes)
    )
    updates = Ragged.of_lengths(
        (mean_delta * _WEIGHT_UNIT).astype(np.float32), np.array(sizes)
    )
    averaged_weights = {
        name: w + update.reshape(w.shape)
        for (name, w), update in zip(network.weights.items(), updates)
    }
    return AttentionModel(network.alphabet, averaged_weights)


def _score_texts(
    network: AttentionModel, encoder: _WordEncoder, texts: Ragged
) -> Columns:
    """Return each text's word count, network score, common-word log numerator and rare words."""
    word_ids, words = _number_words(texts)
    counts, subword_ids = encoder.look_up(words)
    log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
    scores, common_sums = [], []
    for _, chunk in word_ids.portions(2**16):
        scores.append(
            network.log_probabilities(expand_to_subword_ids(chunk, subword_ids))
        )
        common_sums.append(chunk.holding(log_counts[chunk.values]).sums())
    rare_idx = np.flatnonzero((counts == 0)[word_ids.values])
    return {
        "words": word_ids.lengths,
        "score": np.concatenate(scores) / math.log(10),
        "common": np.concatenate(common_sums),
        "rare": Ragged(
            words.take(word_ids.values[rare_idx]),
            np.searchsorted(rare_idx, word_ids.offsets),
        ),
    }
