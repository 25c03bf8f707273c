"""Nearest neighbours among sets by Jaccard similarity, without comparing all pairs.

Items unique to one set cannot be in an intersection, so each set is reduced to its *core* (the
remaining items) and its original size. Sets with the same core and size form an equivalence
*class*, which is searched once regardless of how many sets it contains.

Short cores are indexed by every subset they could share with a neighbour. Within a subset's bucket,
the classes with the smallest set size are the most similar to all the others, so keeping only a few
per bucket loses no neighbours and the cost stays linear in the bucket size.

Long cores have too many subsets, so they use prefix filtering instead. Their blocking *keys* are
all combinations of a few items that could be the rarest ones shared with a neighbour. Neighbours
always share such a key, so none is missed. Each bucket is compared in tiles of bounded size.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    explode_outer,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from snapmart.operators.keyed import top_per_key
from snapmart.operators.skew import skew_safe_left_join
from snapmart.runtime import materialize

# Cores up to this size are indexed by subset. A core of n items has 2**n subsets.
MAX_SHORT_CORE_SIZE = 10
# (min core size, max core size, key length), selected by the longer core of a pair.
# At a threshold of 0.6, a core has fewer than 500 keys of each length above one.
KEY_LENGTHS = (
    (MAX_SHORT_CORE_SIZE + 1, 20, 4),
    (21, 32, 3),
    (33, 75, 2),
    (76, math.inf, 1),
)
# Approximate maximum number of classes on each side of a comparison tile.
TILE_SIDE = 512

# Prevents floating-point error from rounding an integer-valued product up to the next integer.
_EPSILON = 1e-9


def _min_overlap(threshold: float) -> Column:
    return greatest(ceil(col("size") * threshold - _EPSILON).cast("int"), lit(1))


def _build_cores(sets: DataFrame, threshold: float) -> DataFrame:
    """Build each set's core, rarest item first, and drop sets that cannot reach `threshold`."""
    entries = materialize(
        sets.select("id", size("items").alias("size"), explode("items").alias("item"))
    )
    shared_items = entries.groupBy("item").count().filter(col("count") > 1)
    shared_entry = when(col("count").isNotNull(), struct("count", "item"))
    sorted_items = sort_array(collect_list(shared_entry))["item"]
    cores = (
        skew_safe_left_join(entries, shared_items, "item")
        .groupBy("id", "size")
        .agg(sorted_items.alias("core"))
    )
    return cores.filter(size("core") >= _min_overlap(threshold))


def _index_by_subset(classes: DataFrame, threshold: float) -> DataFrame:
    """Index each short core by every subset that meets the minimum overlap."""
    max_mask = call_function("shiftleft", lit(1), size("hashes")) - 1
    subset_hashes = [
        when(getbit("mask", lit(bit)) == 1, get("hashes", bit))
        for bit in range(MAX_SHORT_CORE_SIZE)
    ]
    return (
        classes.filter(size("core") <= MAX_SHORT_CORE_SIZE)
        .select(
            "class_id", "size", transform("core", lambda x: xxhash64(x)).alias("hashes")
        )
        .withColumn("mask", explode(sequence(lit(1), max_mask)))
        .filter(bit_count("mask") >= _min_overlap(threshold))
        .select("class_id", "size", xxhash64(*subset_hashes).alias("bucket"))
    )


def _index_by_key(
    classes: DataFrame, threshold: float, min_size: int, max_size: float, length: int
) -> DataFrame:
    """Generate blocking keys for cores in a size range and shorter cores that could match them.

    `lead` flags cores within the range. `position` is the index of the key's last item in the core.
    """
    required_overlap = max(1, math.ceil(min_size * threshold - _EPSILON))
    length = min(length, required_overlap)
    slack = size("core") - greatest(_min_overlap(threshold), lit(required_overlap))
    indexed = classes.filter((slack >= 0) & (size("core") <= max_size)).withColumns(
        {"bucket": lit(min_size), "position": lit(0), "lead": size("core") >= min_size}
    )
    for prefix_length in range(1, length + 1):
        next_position = explode(sequence(col("position") + 1, slack + prefix_length))
        next_bucket = xxhash64("bucket", element_at("core", col("position")))
        indexed = indexed.withColumn("position", next_position).withColumn(
            "bucket", next_bucket
        )
    return indexed.select(
        "class_id", "bucket", "lead", "position", lit(length).alias("length")
    )


def _find_key_collisions(classes: DataFrame, threshold: float) -> DataFrame:
    """Return members of buckets with a candidate pair. `rest` is the core suffix after the key."""
    indexed = reduce(
        DataFrame.unionByName,
        (_index_by_key(classes, threshold, *spec) for spec in KEY_LENGTHS),
    )
    bucket_stats = (
        indexed.groupBy("bucket")
        .agg(F.count("*").alias("crowd"), F.max("lead").alias("led"))
        .filter(col("led") & (col("crowd") > 1))
    )
    suffix = F.slice("core", col("position") + 1, size("core"))
    return (
        skew_safe_left_join(indexed, bucket_stats, "bucket")
        .filter("led")
        .join(classes, "class_id")
        .withColumn("rest", transform(suffix, lambda item: xxhash64(item)))
        .select("bucket", "crowd", "length", "class_id", "lead", "size", "rest")
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def generate_comparison_pairs(
    classes: DataFrame, keep: int, threshold: float
) -> DataFrame:
    """Generate, by tile, pairs that share a blocking key and whose sizes can reach `threshold`.

    Classes with the same suffix after a key yield the same overlap for that key. As with subset
    buckets, only the `keep` smallest are needed, since the others can never score higher.
    """

    def num_tiles(count: str) -> Column:
        return ceil(col(count) / TILE_SIDE)

    members = materialize(_find_key_collisions(classes, threshold))
    other_cols = [col(name).alias(f"other_{name}") for name in ("lead", "size", "rest")]
    candidates = top_per_key(
        members, ["bucket", "lead", "rest"], ["size", "class_id"], keep, "place"
    ).select("bucket", "crowd", col("class_id").alias("other_id"), *other_cols)
    candidate_counts = candidates.groupBy("bucket", "other_lead").agg(
        F.count("*").alias("offers")
    )
    left = (
        skew_safe_left_join(members, candidate_counts, "bucket")
        .filter(col("lead") | col("other_lead"))
        .withColumn("row", pmod(xxhash64("class_id"), num_tiles("crowd")))
        .withColumn("column", explode(sequence(lit(0), num_tiles("offers") - 1)))
    )
    right = (
        skew_safe_left_join(candidates, candidate_counts, "bucket", "other_lead")
        .withColumn("row", explode(sequence(lit(0), num_tiles("crowd") - 1)))
        .withColumn("column", pmod(xxhash64("other_id"), num_tiles("offers")))
        .drop("crowd", "offers")
    )
    upper_bound = _jaccard(col("length") + least(size("rest"), size("other_rest")))
    # Force a sort-merge join: a broadcast would leave all of a bucket's tiles in the same task.
    pairs = left.join(right.hint("merge"), ["bucket", "other_lead", "row", "column"])
    return pairs.filter(
        (col("class_id") != col("other_id")) & (upper_bound >= threshold)
    )


def _nearest_by_key(classes: DataFrame, keep: int, threshold: float) -> DataFrame:
    # Exact for the key made of the pair's rarest shared items; an underestimate for any other key.
    lower_bound = _jaccard(col("length") + size(array_intersect("rest", "other_rest")))
    matches = (
        generate_comparison_pairs(classes, keep, threshold)
        .select("class_id", "bucket", "other_id", lower_bound.alias("jaccard"))
        .filter(col("jaccard") >= threshold)
    )
    top_matches = top_per_key(
        matches, ["class_id", "bucket"], [desc("jaccard"), "other_id"], keep, "place"
    )
    return top_matches.select("class_id", "other_id")


def _nearest_by_subset(classes: DataFrame, keep: int, threshold: float) -> DataFrame:
    indexed = _index_by_subset(classes, threshold)
    order_by = ["size", xxhash64("bucket", "class_id")]
    smallest = top_per_key(indexed, ["bucket"], order_by, keep, "place")
    candidates = smallest.groupBy("bucket").agg(
        collect_list("class_id").alias("others")
    )
    matched = skew_safe_left_join(
        indexed, candidates.filter(size("others") > 1), "bucket"
    )
    return matched.select(
        "class_id", explode_outer("others").alias("other_id")
    ).dropna()


def generate_candidate_pairs(
    classes: DataFrame, keep: int, threshold: float
) -> DataFrame:
    """Pair each class with at most `keep` top candidates from each of its buckets.

    All cores must list their items in the same order.
    """
    subset_pairs = _nearest_by_subset(classes, keep, threshold)
    return subset_pairs.unionByName(_nearest_by_key(classes, keep, threshold))


def find_nearest_sets(sets: DataFrame, count: int, threshold: float) -> DataFrame:
    """For each (`id`, `items`), find the `count` most similar other sets that reach `threshold`.

    `items` must contain no duplicates. The result has `id`, `neighbour_id` and `jaccard`. Ties are
    broken arbitrarily but deterministically.
    """
    keep = count + 1
    cores = materialize(_build_cores(sets, threshold))
    classes = materialize(
        top_per_key(cores, ["core", "size"], ["id"], keep, "place")
        .groupBy("core", "size")
        .agg(F.min("id").alias("class_id"), collect_list("id").alias("members"))
    )
    candidates = classes.select(
        "class_id", col("class_id").alias("other_id")
    ).unionByName(generate_candidate_pairs(classes, keep, threshold))

    other_classes = classes.select(
        *[col(name).alias(f"other_{name}") for name in classes.columns]
    )
    overlap = size(array_intersect("core", "other_core"))
    scored = (
        candidates.distinct()
        .join(other_classes, col("other_id") == col("other_class_id"))
        .join(classes.drop("members"), "class_id")
        .withColumn("jaccard", _jaccard(overlap))
        .filter(col("jaccard") >= threshold)
        .select(
            "core", "size", "jaccard", explode("other_members").alias("neighbour_id")
        )
    )
    # Keep one extra neighbour per class, since the list may include a self-match.
    order_by = [desc("jaccard"), "neighbour_id"]
    entry = struct("place", "neighbour_id", "jaccard")
    class_neighbours = (
        top_per_key(scored, ["core", "size"], order_by, keep, "place")
        .groupBy("core", "size")
        .agg(sort_array(collect_list(entry)).alias("best"))
    )
    without_self = F.filter(
        "best", lambda neighbour: neighbour["neighbour_id"] != col("id")
    )
    neighbours = skew_safe_left_join(cores, class_neighbours, "core", "size")
    return neighbours.select("id", inline(F.slice(without_self, 1, count))).drop(
        "place"
    )
