"""Similarity join helpers: bounded-size tasks and connected components without a full edge list.

Both joins operate on equivalence classes of identical rows. Each class is a `node` whose `weight`
is its row count. A task emits only a link count and one spanning forest edge per node, so shuffle
size stays linear even when the number of links does not.

A group member is either primary (`home`) or a replica. Replicas are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.frames import store
from snapmart.llm.tasks import Columns
from snapmart.operators.graph import connected_components
from snapmart.operators.skew import skew_safe_left_join

LINK_RESULTS_SCHEMA = "node long, links long, root long"
TILE_KEYS = ("low", "high")

# Minimum rows per slice when splitting only to increase parallelism.
_MIN_ROWS = 64
_TILES_PER_TASK = 2

Pairs = tuple[np.ndarray, np.ndarray]


def estimate_pair_count() -> Column:
    """Return an aggregate expression that estimates the number of candidate pairs in a group."""
    primary_count = count_if("home")
    return primary_count * (primary_count / 2 + count_if(~col("home")))


def assign_slice(num_slices: Column | str) -> Column:
    """Hash each node into one of `num_slices` slices."""
    return pmod(xxhash64("node"), num_slices)


def tiled(members: DataFrame, group: Sequence[str], task_share: Column) -> DataFrame:
    """Partition each group into tiles (pairs of slices), with each candidate pair in exactly one.

    Each group gets enough slices to fit into tasks, and more if its share of all pairs would
    otherwise make it a straggler. Replicas are sliced separately from primaries.
    """
    is_primary = col("home")
    group_stats = members.groupBy(*group).agg(
        estimate_pair_count().alias("pairs"),
        *[
            struct(
                count_if(condition).alias("rows"),
                F.sum(when(condition, task_share)).alias("load"),
            ).alias(role)
            for role, condition in (("homes", is_primary), ("visitors", ~is_primary))
        ],
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_rows = sqrt(
        group_stats.agg(F.sum("pairs")).scalar() / (_TILES_PER_TASK * num_partitions)
    )

    def count_slices(role: str) -> Column:
        row_count = col(f"{role}.rows")
        load = col(f"{role}.load")
        return greatest(
            ceil(load), floor(row_count / greatest(target_rows, lit(_MIN_ROWS)))
        )

    slice_counts = group_stats.select(
        *group, *[count_slices(role).alias(role) for role in ("homes", "visitors")]
    )
    slice_id = when(is_primary, assign_slice("homes")).otherwise(
        col("homes") + assign_slice("visitors")
    )
    num_paired_slices = col("homes") + when(is_primary, col("visitors")).otherwise(0)
    return (
        members.join(
            store(slice_counts.filter("homes != 1 OR visitors > 0")),
            list(group),
            "left",
        )
        .fillna({"homes": 1, "visitors": 0})
        .filter(col("homes") > 0)
        .withColumn("slice", slice_id)
        .withColumn("other", explode(sequence(lit(0), num_paired_slices - 1)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("homes", "visitors", "other")
    )


class Tile:
    """The rows of one tile, whose candidate pairs are the cross product of `left` and `right`."""

    def __init__(self, rows: pa.Table) -> None:
        # Sort so that each component's root is its smallest node.
        self.rows = rows = rows.sort_by("node")
        low, high = (rows[name][0].as_py() for name in TILE_KEYS)
        slice_ids = rows["slice"].to_numpy()
        self.left = np.flatnonzero(slice_ids == low)
        self.right = np.flatnonzero(slice_ids == high)
        self._two_slices = low != high

    def counts_once(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates pairs, which a single-slice tile sees in both orders."""
        return self._two_slices | (left_idx < right_idx)

    def findings(self, links: Iterable[Pairs]) -> Columns:
        """Return each linked node's count of linked rows and its component `root` in this tile."""
        nodes = self.rows["node"].to_numpy()
        weights = self.rows["weight"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left_idx, right_idx in links:
            np.add.at(link_counts, left_idx, weights[right_idx])
            np.add.at(link_counts, right_idx, weights[left_idx])
            roots = _union_components(roots, left_idx, right_idx)
        has_links = link_counts > 0
        return {
            "node": nodes[has_links],
            "links": link_counts[has_links],
            "root": nodes[roots[has_links]],
        }


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def resolve_components(classes: DataFrame, link_results: DataFrame) -> DataFrame:
    """Return linked classes with `n_links` and `keeper`, the minimum `first` in their component."""
    nodes = (
        classes.join(
            link_results.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .withColumn("n_links", col("weight") - 1 + zeroifnull("links"))
        .filter(col("n_links") > 0)
    )
    components = store(
        connected_components(nodes, link_results.select("node", "root").toDF("a", "b"))
    )
    canonical_keys = components.groupBy("component").agg(F.min("first").alias("keeper"))
    return skew_safe_left_join(components, canonical_keys, "component")
