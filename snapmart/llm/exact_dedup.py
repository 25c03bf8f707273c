"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash and represented by its recipe: the
ordered list of its chunk IDs. Two texts are equal if and only if their recipes are equal, so
documents can be compared without shuffling their full text.

A chunk ID consists of a fingerprint and a variant number. Chunks that share a fingerprint are
compared byte by byte and assigned distinct variants if they differ, so fingerprint collisions
cannot affect the result. Duplicate chunks and recipes are combined map-side.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
)

from snapmart.llm.frames import (
    identity_key,
    select_canonical_rows,
    store,
    materialize_with_count,
    materialize_for_join,
)
from snapmart.llm.ragged import Ragged
from snapmart.llm.tasks import Columns, apply_text_udf
from snapmart.llm.text import rolling_hashes, collapse_whitespace

# Size in bytes of the rolling hash window that precedes a chunk boundary.
_WINDOW = 8


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking and fingerprinting settings. Neither affects the deduplication result."""

    mean_bytes: int = 2048
    fingerprint_bits: int = 64

    def cut(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split texts into chunks and return them with the offsets that group them by text."""
        min_bytes = max(_WINDOW, self.mean_bytes // 4)
        max_bytes = 4 * self.mean_bytes
        is_candidate = rolling_hashes(texts.values, _WINDOW) < 2**32 // self.mean_bytes
        candidates = np.append(
            np.flatnonzero(is_candidate) + _WINDOW, np.iinfo(np.int64).max
        ).tolist()
        boundaries = [0]
        for start, end in pairwise(texts.offsets.tolist()):
            while start < end:
                start = min(
                    candidates[bisect_left(candidates, start + min_bytes)],
                    start + max_bytes,
                    end,
                )
                boundaries.append(start)
        return Ragged(texts.values, np.array(boundaries)), np.searchsorted(
            boundaries, texts.offsets
        )

    def fingerprints(self, chunks: Ragged) -> np.ndarray:
        """Return the hash of each chunk, truncated to `fingerprint_bits`."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
        )
        return hashes >> np.uint64(64 - self.fingerprint_bits)


def exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group `docs` (`doc_id`, `text`) by text, collapsing each run of whitespace to one space.

    Returns one row per input row with `doc_id`; `keep_id`, the smallest ID in its group;
    `group_size`; `kept`; `text_sha256` of the normalised text; and `keeper`, the identity key of
    the canonical row.

    Null text is treated as empty. A null `doc_id` sorts last, so it is the `keep_id` only if the
    group has no other ID. Identical rows are all counted and returned with the same result. Empty
    input produces an empty result.
    """
    recipes = _resolve_hash_collisions(
        store(_fingerprint_documents(docs, chunking)),
        _split_into_chunks(docs, chunking),
    )
    groups = recipes.groupBy("recipe").agg(
        F.min("identity").alias("first"), count("*").alias("copies")
    )
    return (
        recipes.join(store(groups.filter(col("copies") > 1)), "recipe", "left")
        .withColumn("keeper", coalesce("first", "identity"))
        .select(
            "identity.doc_id",
            col("keeper.doc_id").alias("keep_id"),
            coalesce("copies", lit(1)).alias("group_size"),
            col("identity.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "keeper",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return exactly one row per `exact_duplicates` group, with all columns of `docs`."""
    return select_canonical_rows(docs, exact_duplicates(docs, chunking))


def _fingerprint_documents(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Compute each row's `identity`, text `digest` and chunk `fingerprints`."""

    def fingerprint_texts(texts: Ragged) -> Columns:
        texts = collapse_whitespace(texts)
        chunks, text_offsets = chunking.cut(texts)
        return {
            "digest": [hashlib.sha256(text).digest() for text in texts],
            "fingerprints": Ragged(chunking.fingerprints(chunks), text_offsets),
        }

    hashes_col = apply_text_udf(
        "text", fingerprint_texts, "digest binary, fingerprints array<long>"
    )
    return docs.select(identity_key("text"), hashes_col.alias("cut")).select(
        "identity", "cut.*"
    )


def _split_into_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each chunk's document `identity`, position (`place`), `fingerprint` and `bytes`."""

    def chunk_texts(texts: Ragged) -> Columns:
        chunks, text_offsets = chunking.cut(collapse_whitespace(texts))
        chunk_fields = {"fingerprint": chunking.fingerprints(chunks), "bytes": chunks}
        return {"chunks": Ragged(chunk_fields, text_offsets)}

    chunks_col = apply_text_udf(
        "text", chunk_texts, "chunks array<struct<fingerprint long, bytes binary>>"
    )
    chunks = docs.select(
        identity_key("text"),
        posexplode_outer(chunks_col["chunks"]).alias("place", "chunk"),
    )
    return chunks.select("identity", "place", "chunk.*")


def _resolve_hash_collisions(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add a `recipe` key: the fingerprints, plus positions and variants to resolve collisions."""
    by_fingerprint = recipes.select(
        explode("fingerprints").alias("fingerprint")
    ).groupBy("fingerprint")
    shared_fingerprints = materialize_for_join(
        by_fingerprint.count().filter(col("count") > 1).drop("count")
    )
    # A null-safe join stops Spark from inferring a null filter that would rerun the chunking UDF.
    join_condition = chunks["fingerprint"].eqNullSafe(
        shared_fingerprints["fingerprint"]
    )
    distinct_chunks = (
        chunks.join(shared_fingerprints, join_condition, "semi")
        .select("fingerprint", "bytes")
        .distinct()
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("bytes")) - 1
    collisions, collision_count = materialize_with_count(
        distinct_chunks.withColumn("variant", variant).filter("variant > 0")
    )
    if not collision_count:
        return recipes.withColumnRenamed("fingerprints", "recipe")

    variants_agg = sort_array(collect_set(struct("place", "variant"))).alias("variants")
    variants = store(
        chunks.join(collisions, ["fingerprint", "bytes"])
        .groupBy("identity")
        .agg(variants_agg)
    )
    with_variants = recipes.join(variants, "identity", "left")
    return with_variants.withColumn("recipe", struct("fingerprints", "variants"))
