"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so this is a metric-space join (Jacox and Samet, "Metric Space
Similarity Joins", 2008). Pivots partition a region into Voronoi cells. By the triangle inequality,
a document can have a match in another cell only if that cell's pivot is at most twice the join
radius farther away than its nearest pivot; documents in that window are replicated. The cells are
then joined recursively: in Spark while they are too large for one task, then locally in the task.

Pivots cannot provide the initial partitioning, because unrelated texts are at distance 1 from
everything and so fall into every window. The initial regions are instead the connected components
formed by shared signatures, which no matching pair can span. Large regions are pruned as described
in `crowds`, and any that pivots still cannot split are joined in tiles of bounded size.

Shingles are compared as 64-bit hashes and whole sets as 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from snapmart.llm import crowds, frames, linking
from snapmart.llm.frames import (
    identity_key,
    store,
    materialize_with_count,
    materialize_for_join,
)
from snapmart.llm.ragged import Ragged
from snapmart.llm.shingles import SIGNATURES_SCHEMA, overlaps, shingle_sets, signatures
from snapmart.llm.tasks import Columns, map_groups, map_cogroups, apply_text_udf
from snapmart.operators.graph import connected_components
from snapmart.operators.keyed import deduplicate_by_key, top_per_key
from snapmart.operators.skew import skew_safe_left_join
from snapmart.runtime import self_contained

PIVOTS = 8
# Up to this many pairs are compared directly, since computing pivot distances would cost as much.
_MAX_BRUTE_FORCE_PAIRS = 2 * PIVOTS**2
# Fixed load per document on top of its shingle count. This also caps the documents per task.
_LOAD_PER_DOCUMENT = 512


@self_contained
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = 2**20,
) -> DataFrame:
    """Link all `docs` (`doc_id`, `text`) whose shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per input row with `doc_id`; `n_shingles`; `component_id`, the smallest ID in
    its connected component; `n_links`, the number of other rows it matches directly; and `keeper`,
    the identity key of the row with that smallest ID. `task_load` is the approximate number of
    shingles per slice of a region and only affects performance.

    Text is tokenized on whitespace, with A to Z lowercased. Text shorter than one shingle is
    treated as a single shingle. Null or blank text has no shingles and matches nothing. The
    threshold is inclusive. A null `doc_id` sorts last, and duplicate rows match each other.
    Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("a shingle needs a word, and the threshold must lie in (0, 1]")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    sketches = frames.materialize_with_row_ids(
        _compute_sketches(docs, shingle_words, exact_threshold), "row"
    )
    classes = store(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.min("row").alias("node"),
            count("*").alias("weight"),
            F.min("identity").alias("first"),
        )
    )
    members = _with_shingles(
        docs, _assign_candidate_regions(sketches, classes), shingle_words
    )
    link_results = _join_regions(
        members, exact_threshold, (size("shingles") + _LOAD_PER_DOCUMENT) / task_load
    )
    components = linking.resolve_components(classes, link_results)
    canonical_key = coalesce("keeper", "identity")
    result = sketches.join(components, "set_key", "left").select(
        "identity.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        canonical_key.alias("keeper"),
    )
    return store(result)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return exactly one row per `near_duplicates` component, with all columns of `docs`."""
    return frames.select_canonical_rows(
        docs, near_duplicates(docs, shingle_words, threshold)
    )


def _compute_sketches(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    def sketch_texts(texts: Ragged) -> Columns:
        sets = shingle_sets(texts, shingle_words)
        return {
            "n_shingles": sets.lengths,
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signatures": signatures(sets, threshold),
        }

    sketch_col = apply_text_udf(
        "text",
        sketch_texts,
        f"n_shingles long, set_key binary, signatures {SIGNATURES_SCHEMA}",
    )
    return docs.select(identity_key("text"), sketch_col.alias("sketch")).select(
        "identity", "sketch.*"
    )


def _assign_candidate_regions(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Assign each equivalence class that may have a match to a `region` with all its matches.

    A matching pair shares `needed` signatures, so the rarest shared one survives when each side
    drops its `needed - 1` most frequent. This prefix filter stops boilerplate from connecting
    every document.
    """
    duplicate_classes = store(
        classes.filter(col("weight") > 1).select("set_key", "node")
    )
    duplicate_rows = (
        rows.join(duplicate_classes, "set_key")
        .filter(col("row") != col("node"))
        .select("row")
    )
    node_signatures = (
        rows.join(materialize_for_join(duplicate_rows), "row", "anti")
        .select(col("row").alias("node"), inline("signatures"))
        .select("node", "parts", "needed", explode("hashes").alias("hash"))
    )
    shared_signatures = store(
        node_signatures.groupBy("hash").agg(count("*").alias("uses")).filter("uses > 1")
    )
    rarest_first = sort_array(collect_list(struct("uses", "hash")))["hash"]
    prefix_length = greatest(size("hashes") - col("needed") + 1, lit(0)).cast("int")
    prefix_signatures = store(
        node_signatures.join(shared_signatures.hint("merge"), "hash")
        .groupBy("node", "parts", "needed")
        .agg(rarest_first.alias("hashes"))
        .select("node", explode(F.slice("hashes", 1, prefix_length)).alias("hash"))
    )
    hubs = prefix_signatures.groupBy("hash").agg(F.min("node").alias("hub"))
    edges = (
        skew_safe_left_join(prefix_signatures, hubs, "hash")
        .select("node", "hub")
        .toDF("a", "b")
        .distinct()
    )
    return (
        connected_components(classes.drop("set_key"), edges)
        .filter(col("component_size") > 1)
        .select(
            col("component").alias("region"),
            "node",
            "weight",
            col("first").alias("identity"),
        )
    )


def _with_shingles(
    docs: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    """Add `shingles` to each member and mark it as primary (`home`) in its initial region."""
    texts = docs.select(identity_key("text"), "text").join(
        materialize_for_join(members), "identity"
    )
    shingles_col = apply_text_udf(
        "text",
        lambda batch: {"shingles": shingle_sets(batch, shingle_words)},
        "shingles array<long>",
    )
    columns = [
        "region",
        "node",
        "weight",
        lit(True).alias("home"),
        shingles_col["shingles"].alias("shingles"),
    ]
    return store(deduplicate_by_key(texts, ["node"]).select(*columns))


def _join_regions(
    members: DataFrame, threshold: Fraction, task_share: Column
) -> DataFrame:
    """Compute link results for all members. `task_share` is the fraction of a slice each uses."""

    def join_tiles(candidates: DataFrame) -> DataFrame:
        tiles = linking.tiled(candidates, ["region"], task_share)
        keys = ["region", *linking.TILE_KEYS]
        return store(
            map_groups(
                tiles, keys, partial(_join_tile, threshold), linking.LINK_RESULTS_SCHEMA
            )
        )

    oversized_regions, region_count = _find_oversized_regions(members, task_share)
    if not region_count:
        return join_tiles(members)
    roles = store(
        crowds.assign_dense_region_roles(
            members.join(oversized_regions, "region"), threshold
        )
    )
    representatives = store(crowds.select_representatives(members, roles))
    return crowds.propagate_links(
        join_tiles(_split_regions(representatives, threshold, task_share)), roles
    )


def _find_oversized_regions(
    members: DataFrame, task_share: Column
) -> tuple[DataFrame, int]:
    """Return the regions too large for one task (with `rows` and `slices`) and their count."""
    size_aggs = count("*").alias("rows"), ceil(F.sum(task_share)).alias("slices")
    return materialize_with_count(
        members.groupBy("region").agg(*size_aggs).filter(col("slices") > 1)
    )


def _split_regions(
    members: DataFrame, threshold: Fraction, task_share: Column
) -> DataFrame:
    """Split oversized regions into Voronoi cells while that at least halves the candidate pairs.

    A document is primary (`home`) in one region and a replica in any others. Replicas are compared
    only with primaries, so every pair is compared in at most one region.
    """
    pair_count = linking.estimate_pair_count()
    finalized = []
    while True:
        oversized_regions, region_count = _find_oversized_regions(members, task_share)
        if not region_count:
            break
        members_to_split = members.join(oversized_regions, "region")
        assignments = store(_place_in_cells(members_to_split, threshold))
        pairs_before = members_to_split.groupBy("region").agg(
            pair_count.alias("before")
        )
        pairs_per_cell = assignments.groupBy("region", "cell").agg(
            pair_count.alias("pairs")
        )
        pairs_after = pairs_per_cell.groupBy("region").agg(
            F.sum("pairs").alias("after")
        )
        regions_to_split, region_count = materialize_with_count(
            pairs_before.join(pairs_after, "region").filter("2 * after <= before")
        )
        if not region_count:
            break
        finalized.append(members.join(regions_to_split, "region", "anti"))
        cell_members = assignments.join(regions_to_split, "region", "semi").join(
            members.drop("home"), ["region", "node"]
        )
        members = store(
            cell_members.withColumn("region", xxhash64("region", "cell")).drop("cell")
        )
    return reduce(DataFrame.unionByName, finalized, members)


def _place_in_cells(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign members to cells, replicating boundary primaries only into lower-numbered cells."""

    def assign_cells(rows: pa.Table, pivots: pa.Table) -> Columns:
        sets = Ragged.from_arrow(rows["shingles"])
        pivot_sets = Ragged.from_arrow(pivots.sort_by("pivot")["shingles"])
        in_window = is_primary_cell = np.zeros((0, 0), bool)
        if len(sets) and len(pivot_sets):
            nearest, in_window = _assign_voronoi_cells(sets, pivot_sets, threshold)
            is_primary = rows["home"].to_numpy()[:, None]
            cells = np.arange(len(pivot_sets))
            in_window &= ~is_primary | (cells <= nearest[:, None])
            is_primary_cell = is_primary & (cells == nearest[:, None])
        member_idx, cell_idx = np.nonzero(in_window)
        key_columns = {name: rows[name].take(member_idx) for name in ("region", "node")}
        return key_columns | {
            "cell": cell_idx,
            "home": is_primary_cell[member_idx, cell_idx],
        }

    sampled_pivots = top_per_key(
        members.filter("home"),
        ["region"],
        [xxhash64("region", "node")],
        PIVOTS,
        "pivot",
    )
    pivots = sampled_pivots.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    sliced_members = members.withColumn("slice", linking.assign_slice("slices"))
    schema = "region long, node long, cell long, home boolean"
    return map_cogroups(
        sliced_members, pivots, ["region", "slice"], assign_cells, schema
    )


def _assign_voronoi_cells(
    sets: Ragged, pivots: Ragged, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a mask of the pivots whose cell or window contains it."""
    intersection_sizes = overlaps(sets, pivots)
    distances = 1 - intersection_sizes / (
        sets.lengths[:, None] + pivots.lengths - intersection_sizes
    )
    max_distance = (
        distances.min(axis=1, keepdims=True) + 2 * float(1 - threshold) + 1e-9
    )
    return distances.argmin(axis=1), distances <= max_distance


def _join_tile(threshold: Fraction, rows: pa.Table) -> Columns:
    tile = linking.Tile(rows)
    sets = Ragged.from_arrow(tile.rows["shingles"])
    is_primary = tile.rows["home"].to_numpy()

    def iter_unique_links() -> Iterator[linking.Pairs]:
        for left_idx, right_idx in _similar_pairs(
            sets, tile.left, tile.right, threshold
        ):
            mask = tile.counts_once(left_idx, right_idx) & (
                is_primary[left_idx] | is_primary[right_idx]
            )
            yield left_idx[mask], right_idx[mask]

    return tile.findings(iter_unique_links())


def _similar_pairs(
    sets: Ragged, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> Iterator[linking.Pairs]:
    """Yield all similar pairs between `left` and `right`, recursing into cells when cheaper."""
    left_sets = sets.take(left)
    right_sets = sets.take(right)
    if len(left) * len(right) > _MAX_BRUTE_FORCE_PAIRS:
        pivots = sets.take(np.random.default_rng(len(left)).permutation(left)[:PIVOTS])
        nearest, _ = _assign_voronoi_cells(left_sets, pivots, threshold)
        _, in_window = _assign_voronoi_cells(right_sets, pivots, threshold)
        cells = [
            (left[nearest == cell], right[in_window[:, cell]])
            for cell in range(len(pivots))
        ]
        if 2 * sum(
            len(cell_left) * len(cell_right) for cell_left, cell_right in cells
        ) <= len(left) * len(right):
            for cell_left, cell_right in cells:
                yield from _similar_pairs(sets, cell_left, cell_right, threshold)
            return
    if len(left) and len(right):
        intersection_sizes = overlaps(left_sets, right_sets)
        for start in range(0, len(left), 256):
            intersection = intersection_sizes[start : start + 256].astype(np.int64)
            union = (
                left_sets.lengths[start : start + 256, None]
                + right_sets.lengths
                - intersection
            )
            left_idx, right_idx = np.nonzero(
                intersection * threshold.denominator >= union * threshold.numerator
            )
            yield left[start + left_idx], right[right_idx]
