"""From raw documents to packed training sequences, in five stages.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns. The logic depends only on `doc_id`, `text` and
`source`, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from snapmart.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from snapmart.llm.frames import store
from snapmart.llm.queries import CLASSIFIER_FOLDS, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from snapmart.llm.subwords import SubwordTokenizer
from snapmart.llm.tables import read_labelled_examples, read_documents
from snapmart.runtime import discard_materialized
from snapmart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the corpus labels and drop toxic rows. Null and empty texts are kept."""
    model = toxicity.fit_toxicity(
        read_labelled_examples(spark, sf_dir, "toxic", CLASSIFIER_FOLDS)
    )
    return toxicity.drop_toxic(docs, model)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the smallest `doc_id`. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each group of near-duplicates. Blank texts are kept."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their `doc_id`.

    Texts with no words are dropped, null counts as a source, and one text per source may be
    truncated.
    """
    mix = mixing.mix_sources(docs, mixing.cycling_weights(*SOURCE_WEIGHTS))
    mixed_df = mixing.apply_mix(docs, mix)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a sequence.

    Repeated rows are packed once per occurrence. Null text yields only the end-of-document token.
    """
    chunks = packing.tokenize_and_split(docs, SubwordTokenizer.load(), SEQUENCE_TOKENS)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir))
        discard_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    packed = run(build_session("corpus-pipeline"), arguments.corpus)
    packing.assemble_sequences(packed, SEQUENCE_TOKENS).write.parquet(arguments.output)
