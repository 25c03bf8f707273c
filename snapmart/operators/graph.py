"""Algorithms on undirected graphs given as edge tables with the columns `a` and `b`.

Iterations are checkpointed to the shared scratch directory to truncate lineage, so a lost executor
costs at most the work since the last checkpoint. Only counts are collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from snapmart.operators.cooccurrence import symmetrize_pairs
from snapmart.operators.skew import fits_broadcast, skew_safe_left_join
from snapmart.runtime import discard_materialized, materialize, materialize_with_metric

# Number of PageRank iterations that run as one plan between checkpoints.
CHECKPOINT_INTERVAL = 7


def _join_with_optional_broadcast(
    df: DataFrame, lookup: DataFrame, key: str, use_broadcast: bool
) -> DataFrame:
    """Left-join a lookup table with at most one row per link, optionally broadcasting it."""
    return (
        df.join(broadcast(lookup), key, "left")
        if use_broadcast
        else skew_safe_left_join(df, lookup, key)
    )


def _with_min_parent(
    links: DataFrame, endpoint_col: str, use_broadcast: bool
) -> DataFrame:
    """Add the minimum parent of each link's `endpoint_col` as `lowest`, or null if it has none."""
    min_parents = links.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("parent").alias("lowest")
    )
    return _join_with_optional_broadcast(
        links, min_parents, endpoint_col, use_broadcast
    )


def _small_star(links: DataFrame, use_broadcast: bool) -> DataFrame:
    """Keep each node's minimum parent and link its other parents to that minimum."""
    joined = _with_min_parent(links, "node", use_broadcast)
    is_changed = col("parent") != col("lowest")
    return joined.select(
        when(is_changed, col("parent")).otherwise(col("node")).alias("node"),
        col("lowest").alias("parent"),
        (col("moved") | is_changed).alias("moved"),
    )


def _large_star(links: DataFrame, use_broadcast: bool) -> DataFrame:
    """Relink each node to its parent's minimum parent, if there is one."""
    return _with_min_parent(links, "parent", use_broadcast).select(
        "node",
        coalesce("lowest", "parent").alias("parent"),
        (col("moved") | col("lowest").isNotNull()).alias("moved"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's `component`, identified by its minimum `node`, and `component_size`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node. The
    number of iterations grows with the logarithm of the component size, not with its diameter.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    links, link_count = materialize_with_metric(
        edges.filter("a != b").select(*endpoints), count("*")
    )
    # The link count never grows. String IDs take several times the space of numeric ones.
    use_broadcast = fits_broadcast(4 * link_count)
    changed_count = link_count
    while changed_count:
        updated = _small_star(
            _large_star(links.withColumn("moved", lit(False)), use_broadcast),
            use_broadcast,
        )
        deduplicated = updated.groupBy("node", "parent").agg(
            bool_or("moved").alias("moved")
        )
        previous_links = links
        links, changed_count = materialize_with_metric(deduplicated, count_if("moved"))
        discard_materialized(previous_links)

    sizes = links.groupBy(col("parent").alias("component")).agg(
        (count("*") + 1).alias("size")
    )
    members = nodes.join(links.drop("moved"), "node", "left").select(
        *nodes.columns, coalesce("parent", "node").alias("component")
    )
    return _join_with_optional_broadcast(
        members, sizes, "component", use_broadcast
    ).select(*members.columns, coalesce("size", lit(1)).alias("component_size"))


def breadth_first_search(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` reachable from `sources` with its `hops` and minimum predecessor `via`.

    In an undirected graph a level's neighbours are in the previous, current or next level, so only
    the last two levels are needed to exclude visited nodes.
    """
    directed_edges = materialize(symmetrize_pairs(edges.select("a", "b"), "a", "b"))
    null_node = lit(None).cast(sources.schema["node"].dataType)
    frontier, frontier_size = materialize_with_metric(
        sources.select("node", null_node.alias("via")), count("*")
    )
    levels = [frontier]
    while frontier_size:
        neighbours = (
            directed_edges.join(frontier.select(col("node").alias("a")), "a")
            .groupBy(col("b").alias("node"))
            .agg(F.min("a").alias("via"))
        )
        unvisited = neighbours.join(
            reduce(DataFrame.unionByName, levels[-2:]), "node", "anti"
        )
        frontier, frontier_size = materialize_with_metric(unvisited, count("*"))
        levels.append(frontier)
    levels_with_hops = [
        level.select("node", lit(hops).cast("long").alias("hops"), "via")
        for hops, level in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, levels_with_hops)


def pagerank(
    nodes: DataFrame, edges: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Compute the `degree` and PageRank `score` of every `node`, using the edges' `weight`.

    Isolated nodes distribute their score evenly over all nodes. They receive nothing along edges,
    so they all share one score, which is tracked as a scalar on the driver. Other nodes get numeric
    IDs to avoid carrying their names through the iterations.
    """
    directed_edges = symmetrize_pairs(
        materialize(edges.select("a", "b", "weight")), "a", "b"
    )
    node_stats = directed_edges.groupBy(col("a").alias("node")).agg(
        count("*").alias("degree"), F.sum("weight").alias("strength")
    )
    linked_nodes, linked_count = materialize_with_metric(
        node_stats.withColumn("id", monotonically_increasing_id()), count("*")
    )
    transitions = materialize(
        directed_edges.join(linked_nodes.withColumnRenamed("node", "a"), "a", "left")
        .join(
            linked_nodes.select(col("node").alias("b"), col("id").alias("target")),
            "b",
            "left",
        )
        .select("id", "target", (col("weight") / col("strength")).alias("share"))
    )

    node_count = max(nodes.count(), 1)
    base_score = 1 / node_count
    scores = checkpoint = linked_nodes.select("id", lit(base_score).alias("score"))
    for iteration in range(1, passes + 1):
        base_score = (
            1 - damping + damping * base_score * (node_count - linked_count)
        ) / node_count
        if fits_broadcast(linked_count):
            # Iterations within one plan reuse this shuffle and need no other.
            contributions = transitions.repartition("target").join(
                broadcast(scores), "id", "left"
            )
        else:
            contributions = skew_safe_left_join(transitions, scores, "id")
        score = base_score + damping * F.sum(col("score") * col("share"))
        scores = contributions.groupBy(col("target").alias("id")).agg(
            score.alias("score")
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            discard_materialized(checkpoint)
            checkpoint = scores

    return nodes.join(scores.join(linked_nodes, "id"), "node", "left").select(
        "node",
        coalesce("degree", lit(0)).alias("degree"),
        coalesce("score", lit(base_score)).alias("score"),
    )
