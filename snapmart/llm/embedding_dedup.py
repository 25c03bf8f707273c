"""Detect near-duplicate embeddings using randomly rotated binary codes.

Each unit vector is randomly rotated and quantized to the signs of its coordinates, plus a
correction factor: its inner product with the unit vector those signs represent. Dividing a code's
inner product with another vector by that factor gives an unbiased estimate of their cosine
similarity with a known error variance (Gao and Long, "RaBitQ", 2024). A pair is verified exactly
only if the confidence bound of its estimate reaches the threshold, and full vectors are fetched
only for these candidate pairs.

Pairs are generated within locality-sensitive hashing (LSH) buckets, identified by `cell`. Each hash
table keys the codes on enough of their bits to keep a label's buckets small, and enough tables are
used to keep the false negative probability below `miss_rate`. Buckets that are still too large are
split into tiles that cover all of their pairs.

An oversized bucket usually holds a cluster of near duplicates. Vectors within half the threshold
angle of a cluster's centre form a *ball*. By the triangle inequality they all link, so their links
are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    forall,
    greatest,
    least,
    lit,
    log2,
    mode,
    size,
    xxhash64,
    zeroifnull,
)

from snapmart.llm import linking
from snapmart.llm.frames import store, materialize_with_count, materialize_with_row_ids
from snapmart.llm.ragged import Ragged
from snapmart.llm.tasks import Columns, map_batches, map_groups
from snapmart.operators.keyed import top_per_key
from snapmart.runtime import self_contained

# Minimum code length in bits. Bucket keys use a subset of these bits.
_ROUTING_BITS = 128
# Beyond this many key bits, the extra hash tables would cost more than larger buckets do.
_MAX_KEY_BITS = 24
# The query side of an estimate is quantized to 4 bits per coordinate.
_QUANTIZATION_LEVELS = 15
# Maximum array elements per batch when computing estimates or exact dot products.
_MAX_BATCH_ELEMENTS = 2**19
# Maximum number of hot buckets to compute centres for, and vectors sampled per bucket.
_MOST_CENTRES, _VECTORS_PER_CENTRE = 256, 32

_BUCKET_KEYS = ("space", "key_bits", "table", "cell")
_PLACEMENT_COLUMNS = ("node", "ball", *_BUCKET_KEYS, "slice", *linking.TILE_KEYS)
_CODES_SCHEMA = (
    "node long, code array<long>, factor float, levels binary, floor float, step float"
)


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and recall settings for the near-duplicate search."""

    threshold: float = 0.93
    #: Probability that a pair exactly at the threshold shares no bucket. Lower for closer pairs.
    miss_rate: float = 0.002
    #: Width of the confidence bound, in standard deviations.
    confidence: float = 4.0
    #: Target number of rows per bucket. Tile slices have twice as many rows.
    cell_rows: int = 1024
    seed: int = 0


@self_contained
def near_duplicate_vectors(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link `vectors` (`vec_id`, `embedding`, `label`) by cosine similarity within each label.

    Returns one row per input row with its `vec_id`; `n_links`, the number of directly linked rows;
    `component_id`, the smallest id in its connected component; and `kept`, true if it has that id.
    Every link holds in double precision, and the threshold is inclusive.

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different dimensions never link. A null `vec_id` sorts last, and
    duplicate rows link to each other. Empty input produces an empty result.
    """
    if not (0 < search.threshold <= 1 and 0 < search.miss_rate < 1):
        raise ValueError("the threshold must lie in (0, 1] and the miss rate in (0, 1)")
    input_df = vectors.select(
        "vec_id", "label", "embedding", _is_comparable().alias("comparable")
    )
    duplicate_groups = input_df.filter("comparable").groupBy("label", "embedding")
    distinct_df = materialize_with_row_ids(
        duplicate_groups.agg(
            F.count("*").alias("weight"), F.min("vec_id").alias("first")
        ),
        "node",
    )
    codes_df = store(
        map_batches(
            distinct_df.select("node", "embedding"),
            partial(_encode_batches, search),
            _CODES_SCHEMA,
        )
    )

    members_df = _assign_buckets(distinct_df, codes_df, search)
    members_df, known_link_dfs = _assign_balls(
        members_df,
        distinct_df,
        _find_hot_bucket_centres(members_df, distinct_df, search),
        search,
    )
    tiles_df = linking.tiled(members_df, _BUCKET_KEYS, lit(1 / (2 * search.cell_rows)))
    keys = [*_BUCKET_KEYS, *linking.TILE_KEYS]
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    candidates_df = map_groups(
        tiles_df, keys, partial(_find_candidate_members, search), schema
    )
    candidate_vectors_df = candidates_df.join(codes_df, "node").join(
        distinct_df.drop("label", "first"), "node"
    )
    links_df = map_groups(
        candidate_vectors_df,
        keys,
        partial(_verify_candidates, search),
        linking.LINK_RESULTS_SCHEMA,
    )

    links_df = store(reduce(DataFrame.unionByName, known_link_dfs, links_df))
    components_df = linking.resolve_components(distinct_df, links_df)
    component_id = coalesce("keeper", "vec_id").cast("long")
    result_df = input_df.join(components_df, ["label", "embedding"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
    return store(result_df)


def _is_comparable() -> Column:
    # Spark sorts NaN above infinity, so this check also rejects NaN.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale them by powers of two so that squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield (node ids, vector matrix) in size-limited batches of equal-dimension vectors."""
    for batch in batches:
        for chunk, vectors in Ragged.from_arrow(batch["embedding"]).portions(
            _MAX_BATCH_ELEMENTS
        ):
            for dim in np.unique(vectors.lengths):
                rows = np.flatnonzero(vectors.lengths == dim)
                yield batch["node"][chunk].take(rows), vectors.take(
                    rows
                ).values.reshape(-1, dim)


@cache
def _random_rotation(dimensions: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a random rotation with one output dimension per code bit, and rounding offsets."""
    num_bits = max(_ROUTING_BITS, -(-dimensions // 64) * 64)
    rng = np.random.default_rng([seed, dimensions])
    q, r = np.linalg.qr(rng.standard_normal((num_bits, dimensions)))
    return (q * np.sign(np.diag(r))).T, rng.random(num_bits)


def encode(vectors: np.ndarray, seed: int = 0) -> dict[str, np.ndarray]:
    """Return each vector's `code`, `factor` and coordinates quantized to `floor + step * levels`."""
    rotation, offsets = _random_rotation(vectors.shape[1], seed)
    rotated = _normalize_vectors(vectors) @ rotation
    floor = rotated.min(axis=1)
    step = np.ptp(rotated, axis=1) / _QUANTIZATION_LEVELS
    # Stochastic rounding keeps the estimate unbiased.
    levels = np.minimum(
        (rotated - floor[:, None]) / step[:, None] + offsets, _QUANTIZATION_LEVELS
    )
    low_nibbles, high_nibbles = np.hsplit(levels.astype(np.uint8), 2)
    return {
        "code": np.packbits(rotated > 0, axis=1).view(np.int64),
        "factor": np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1]),
        "levels": low_nibbles | high_nibbles << 4,
        "floor": floor,
        "step": step,
    }


def cosine_estimators(codes: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices `a` and `b` where `a[i] @ b[j]` estimates the cosine of vectors i and j."""
    signs = (
        np.unpackbits(codes["code"].view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    )
    corrected = signs / (codes["factor"][:, None] * math.sqrt(signs.shape[1]))
    levels = np.hstack([codes["levels"] & 15, codes["levels"] >> 4])
    return corrected, codes["floor"][:, None] + codes["step"][:, None] * levels


def _encode_batches(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for nodes, vectors in _batch_by_dimension(batches):
        codes = encode(vectors, search.seed)
        for name in ("code", "levels"):
            widths = np.full(len(nodes), codes[name].shape[1])
            codes[name] = Ragged.of_lengths(codes[name].ravel(), widths)
        yield codes | {"node": nodes}


@cache
def _key_mask(key_bits: int, table: int, seed: int) -> np.ndarray:
    is_key_bit = (
        np.random.default_rng([seed, key_bits, table]).permutation(_ROUTING_BITS)
        < key_bits
    )
    return np.packbits(is_key_bit).view(np.int64)


def _min_hash_tables(key_bits: int, search: SearchConfig) -> int:
    """Return the minimum number of hash tables that meets `miss_rate` at the threshold."""
    num_bits = _ROUTING_BITS
    flip_prob = math.acos(search.threshold) / math.pi
    hamming_distances = range(num_bits + 1)
    distance_probs = np.array(
        [
            math.comb(num_bits, n) * flip_prob**n * (1 - flip_prob) ** (num_bits - n)
            for n in hamming_distances
        ]
    )
    miss_probs = np.array(
        [
            1 - math.comb(num_bits - n, key_bits) / math.comb(num_bits, key_bits)
            for n in hamming_distances
        ]
    )
    return next(
        num_tables
        for num_tables in count(1)
        if distance_probs @ miss_probs**num_tables <= search.miss_rate
    )


def _assign_buckets(
    distinct_df: DataFrame, codes_df: DataFrame, search: SearchConfig
) -> DataFrame:
    """Assign each code a bucket in every hash table of its `space` (label and dimension group)."""
    dimensions_df = distinct_df.select(
        "node", "label", size("embedding").alias("dimensions")
    )
    target_bits = greatest(ceil(log2(F.count("*") / search.cell_rows)), lit(0))
    spaces_df = store(
        dimensions_df.groupBy("label", "dimensions").agg(
            F.min("node").alias("space"),
            least(target_bits, lit(_MAX_KEY_BITS)).alias("key_bits"),
        )
    )
    masks = [
        (key_bits, table, *_key_mask(key_bits, table, search.seed))
        for (key_bits,) in spaces_df.select("key_bits").distinct().collect()
        for table in range(_min_hash_tables(key_bits, search))
    ]
    columns = list(np.array(masks, np.int64).reshape(-1, 4).T)
    masks_df = codes_df.sparkSession.createDataFrame(
        pa.table(columns, ["key_bits", "table", "a", "b"])
    )
    bucket_id = xxhash64(
        col("code")[0].bitwiseAND(col("a")), col("code")[1].bitwiseAND(col("b"))
    )
    return (
        codes_df.join(dimensions_df, "node")
        .join(spaces_df, ["label", "dimensions"])
        .join(masks_df, "key_bits")
        .select(
            *codes_df.columns, "space", "key_bits", "table", bucket_id.alias("cell")
        )
    )


def _find_hot_bucket_centres(
    members_df: DataFrame, distinct_df: DataFrame, search: SearchConfig
) -> list[np.ndarray]:
    """Estimate hot bucket centres, largest bucket first. The choice does not affect the links."""
    first_table_df = members_df.filter(col("table") == 0).select(
        "node", "space", "cell"
    )
    bucket_sizes_df = first_table_df.groupBy("space", "cell").count()
    oversized_df = bucket_sizes_df.filter(col("count") > 4 * search.cell_rows)
    hot_buckets_df, num_hot_buckets = materialize_with_count(
        oversized_df.orderBy(desc("count"), "cell").limit(_MOST_CENTRES)
    )
    if not num_hot_buckets:
        return []
    hot_members_df = first_table_df.join(hot_buckets_df, ["space", "cell"]).join(
        distinct_df, "node"
    )
    sampled_df = top_per_key(
        hot_members_df,
        ["space", "cell"],
        [xxhash64("embedding")],
        _VECTORS_PER_CENTRE,
        "n",
    )
    bucket_samples_df = sampled_df.groupBy("space", "cell", "count").agg(
        collect_list("embedding").alias("vectors")
    )
    samples = bucket_samples_df.orderBy(desc("count"), "cell").collect()
    medians = [
        np.median(_normalize_vectors(np.array(row["vectors"])), axis=0)
        for row in samples
    ]
    return [median / np.linalg.norm(median) for median in medians if median.any()]


def _assign_balls(
    members_df: DataFrame,
    distinct_df: DataFrame,
    centres: list[np.ndarray],
    search: SearchConfig,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the members with their `ball` id (0 for none), and the links implied by the balls.

    In each bucket, members of the largest ball are marked `home = false`, so they are not compared
    with each other.
    """
    if not centres:
        return members_df.withColumns({"ball": lit(0), "home": lit(True)}), []
    min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-9

    def assign_ball_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for nodes, vectors in _batch_by_dimension(batches):
            same_dim_centres = [
                centre for centre in centres if len(centre) == vectors.shape[1]
            ]
            in_ball = (
                _normalize_vectors(vectors)
                @ np.array([0 * vectors[0], *same_dim_centres]).T
                >= min_cosine
            )
            yield {"node": nodes, "ball": in_ball.argmax(axis=1)}

    assignments_df = map_batches(
        distinct_df.select("node", "embedding"), assign_ball_ids, "node long, ball long"
    )
    balls_df = store(assignments_df.filter(col("ball") > 0))
    ball_members_df = members_df.join(balls_df, "node")
    largest_ball_df = store(
        ball_members_df.groupBy(*_BUCKET_KEYS).agg(mode("ball").alias("largest"))
    )
    annotated_df = members_df.join(balls_df, "node", "left").join(
        largest_ball_df, list(_BUCKET_KEYS), "left"
    )
    ball_id = zeroifnull("ball")

    weighted_df = ball_members_df.filter(col("table") == 0).join(
        distinct_df.select("node", "weight"), "node"
    )
    totals_df = weighted_df.groupBy("space", "ball").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    known_links_df = weighted_df.join(store(totals_df), ["space", "ball"]).selectExpr(
        "node", "total - weight AS links", "root"
    )
    return annotated_df.withColumns(
        {"ball": ball_id, "home": ~ball_id.eqNullSafe(col("largest"))}
    ), [known_links_df]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_arrow(column).values.reshape(len(column), -1)


def _candidate_pairs(
    search: SearchConfig, tile: linking.Tile
) -> Iterator[linking.Pairs]:
    """Yield pairs whose confidence bound reaches the threshold.

    Skips pairs that share a ball or already collided in an earlier hash table.
    """
    codes = {name: tile.rows[name].to_numpy() for name in ("factor", "floor", "step")}
    codes |= {name: _to_matrix(tile.rows[name]) for name in ("code", "levels")}
    corrected, dequantized = cosine_estimators(codes)
    # Standard error for a pair exactly at the threshold, from binary encoding and rounding.
    variance = (
        (1 - codes["factor"] ** 2)
        * (1 - search.threshold**2)
        / (corrected.shape[1] - 1)
    )
    std_error = np.sqrt(variance + codes["step"].max() ** 2 / 4) / codes["factor"]
    min_estimate = search.threshold - search.confidence * std_error

    key_bits, table = (tile.rows[name][0].as_py() for name in ("key_bits", "table"))
    ball_ids = tile.rows["ball"].to_numpy()
    right_vectors = dequantized[tile.right].T
    batch_size = max(1, _MAX_BATCH_ELEMENTS // len(tile.rows))
    for start in range(0, len(tile.left), batch_size):
        batch = tile.left[start : start + batch_size]
        left, right = np.nonzero(
            corrected[batch] @ right_vectors >= min_estimate[batch, None]
        )
        left, right = batch[left], tile.right[right]
        is_new = tile.counts_once(left, right) & (
            (ball_ids[left] != ball_ids[right]) | (ball_ids[left] == 0)
        )
        low_xor, high_xor = (
            codes["code"][left, word] ^ codes["code"][right, word] for word in (0, 1)
        )
        for earlier_table in range(table):
            mask = _key_mask(key_bits, earlier_table, search.seed)
            is_new &= (low_xor & mask[0]) | (high_xor & mask[1]) != 0
        yield left[is_new], right[is_new]


def _find_candidate_members(search: SearchConfig, rows: pa.Table) -> Columns:
    """Return the tile members whose full vectors are needed to verify a candidate pair."""
    is_candidate = np.zeros(len(rows), bool)
    for left, right in _candidate_pairs(search, linking.Tile(rows)):
        is_candidate[left] = is_candidate[right] = True
    return {name: rows[name].filter(is_candidate) for name in _PLACEMENT_COLUMNS}


def _verify_candidates(search: SearchConfig, rows: pa.Table) -> Columns:
    tile = linking.Tile(rows)
    vectors = _rescale_vectors(_to_matrix(tile.rows["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    batch_size = max(1, _MAX_BATCH_ELEMENTS // vectors.shape[1])

    def iter_verified_pairs() -> Iterator[linking.Pairs]:
        for left_indices, right_indices in _candidate_pairs(search, tile):
            for start in range(0, len(left_indices), batch_size):
                left = left_indices[start : start + batch_size]
                right = right_indices[start : start + batch_size]
                dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
                is_match = (
                    dot_products / (norms[left] * norms[right]) >= search.threshold
                )
                yield left[is_match], right[is_match]

    return tile.findings(iter_verified_pairs())
