"""Readers for corpus tables stored in a directory on any Spark-supported file system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from snapmart.llm.frames import materialize_for_join
from snapmart.sources import files

# Below this on-disk size, repartitioning is not worth the shuffle.
_MIN_REPARTITION_BYTES = 2**20
# At this many bytes per core, Spark's own file splitting already gives full parallelism.
_SPLIT_SIZE = 128 * 2**20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it has too few files to use all cores."""
    path = files.join(corpus_dir, "documents.parquet")
    docs = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(docs.inputFiles()) < num_cores
    if (
        has_few_files
        and _MIN_REPARTITION_BYTES
        < files.get_folder_size(spark, path)
        < num_cores * _SPLIT_SIZE
    ):
        return docs.repartition(num_cores)
    return docs


def read_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `embeddings` table."""
    return spark.read.parquet(files.join(corpus_dir, "embeddings.parquet"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the one fold out of `num_folds` that is held out for model evaluation."""
    return _assign_fold(num_folds).eqNullSafe(0).alias("held_out")


def training_split(df: DataFrame, num_folds: int) -> DataFrame:
    """Return the training rows: those with a non-null `doc_id` outside the held-out fold."""
    return df.filter(_assign_fold(num_folds) != 0)


def read_labelled_examples(
    spark: SparkSession, corpus_dir: str, label_col: str, num_folds: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for training documents labelled in the `labels` table.

    If a document has multiple labels, the maximum is used.
    """
    labels_df = training_split(
        spark.read.parquet(files.join(corpus_dir, "labels.parquet")), num_folds
    )
    max_labels_df = (
        labels_df.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    )
    texts_df = read_documents(spark, corpus_dir).select("doc_id", "text")
    return texts_df.join(materialize_for_join(max_labels_df), "doc_id")
