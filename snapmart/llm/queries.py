"""Queries that run each operator on a full table in a corpus folder, with production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from snapmart.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    packing,
    quality,
    suffix_dedup,
    toxicity,
)
from snapmart.llm.subwords import SubwordTokenizer
from snapmart.llm.tables import (
    is_held_out,
    read_labelled_examples,
    read_documents,
    read_embeddings,
    training_split,
)

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
# Hold out one in N documents when training the classifiers and the language model, respectively.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def definition(name: str) -> str:
    """Return the reference SQL (DuckDB dialect) for a query that has an exact result."""
    return Path(__file__).with_name("sql").joinpath(f"{name}.sql").read_text("utf-8")


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", is_held_out(CLASSIFIER_FOLDS), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 5, 2, 1."""
    mix = mixing.mix_sources(
        read_documents(spark, folder), mixing.cycling_weights(*SOURCE_WEIGHTS)
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, based on its most toxic passages."""
    model = toxicity.fit_toxicity(
        read_labelled_examples(spark, folder, "toxic", CLASSIFIER_FOLDS)
    )
    return _with_predictions(
        read_documents(spark, folder), model.assess()["score"], threshold=0.5
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalized text."""
    return exact_dedup.exact_duplicates(read_documents(spark, folder)).drop("keeper")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_documents(spark, folder)
    return jaccard_join.near_duplicates(docs, shingle_words=3, threshold=0.9).drop(
        "keeper"
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that have the same label and a cosine similarity of at least 0.93."""
    config = embedding_dedup.SearchConfig(threshold=0.93)
    return embedding_dedup.near_duplicate_vectors(
        read_embeddings(spark, folder), config
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its bytes."""
    docs = read_documents(spark, folder)
    prediction = language_id.fit_language_id(
        training_split(docs, CLASSIFIER_FOLDS)
    ).identify()
    scored = docs.select(
        "doc_id", is_held_out(CLASSIFIER_FOLDS), prediction.alias("guess")
    )
    return scored.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a self-attention model and a unigram model."""
    docs = read_documents(spark, folder)
    train_docs = training_split(docs, LANGUAGE_MODEL_FOLDS)
    scores = lm_scoring.fit_corpus_model(
        train_docs, SubwordTokenizer.load(tokenizer)
    ).score(docs)
    return scores.select(
        "doc_id", is_held_out(LANGUAGE_MODEL_FOLDS), *scores.columns[1:]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing previously seen spans of at least 100 bytes."""
    return suffix_dedup.remove_repeats(
        read_documents(spark, folder), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    docs = read_documents(spark, folder)
    pieces = packing.tokenize_and_split(
        docs, SubwordTokenizer.load(tokenizer), SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    checksummed = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, using attention over passages."""
    model = quality.fit_quality(
        read_labelled_examples(spark, folder, "quality", CLASSIFIER_FOLDS)
    )
    return _with_predictions(
        read_documents(spark, folder), model.rate()["score"], threshold=0.3
    )
