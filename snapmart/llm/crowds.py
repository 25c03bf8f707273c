"""Prune most pairwise comparisons in dense regions of similar shingle sets.

Pivots cannot partition pages generated from one template, or a cluster of near duplicates. However,
a shingle unique to one member only affects that member's size, so overlap depends only on its
*core*, the shingles it shares with other members:

- *Equivalent* members have the same core and size, and therefore the same links. Only one
  representative needs to be compared.
- An *outlier* has too small a core to link with an equivalent member, so no two outliers can link.
- An *inlier* lies within half the join radius of the region's centre, the set of shingles that most
  members have. By the triangle inequality any two inliers link, so they form a clique.

The larger of the outlier and inlier groups is marked `home = false`, which skips all comparisons
within that group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    explode,
    expr,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.llm.frames import store

_EQUIVALENCE_KEYS = ["region", "size", "core", "central", "mark", "second_mark"]


def assign_dense_region_roles(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a comparison role to each dense region member, given its region's size in `rows`.

    Returns each `node` with its representative (`proxy`), the number of rows represented
    (`twin_weight`) and its `home` flag. `known_links` counts the links inferred without comparison.
    A node with any link is in the same connected component as `root`.
    """

    def meets_jaccard_threshold(
        overlap: Column, size_sum: Column, minimum: Fraction
    ) -> Column:
        return overlap * minimum.denominator >= (size_sum - overlap) * minimum.numerator

    profiles_df, centres_df = _build_profiles(members_df)
    equivalence_classes_df = store(
        profiles_df.groupBy(*_EQUIVALENCE_KEYS)
        .agg(F.min("node").alias("proxy"), F.sum("weight").alias("twin_weight"))
        .join(centres_df, "region", "left")
    )
    is_outlier = ~meets_jaccard_threshold(col("core"), 2 * col("size"), threshold)
    is_inlier = meets_jaccard_threshold(
        col("central"), col("size") + zeroifnull("centre"), (1 + threshold) / 2
    )
    cliques_df = equivalence_classes_df.groupBy("region").agg(
        (count_if(is_inlier) > count_if(is_outlier)).alias("close_knit"),
        F.sum(when(is_inlier, col("twin_weight"))).alias("circle_weight"),
        F.min(when(is_inlier, col("proxy"))).alias("circle_root"),
    )
    in_clique = col("close_knit") & is_inlier
    linked_weight = when(in_clique, col("circle_weight")).when(
        ~is_outlier, col("twin_weight")
    )
    return (
        profiles_df.join(equivalence_classes_df, _EQUIVALENCE_KEYS)
        .join(store(cliques_df), "region")
        .select(
            "node",
            "proxy",
            "twin_weight",
            (~when(col("close_knit"), is_inlier).otherwise(is_outlier)).alias("home"),
            zeroifnull(linked_weight - col("weight")).alias("known_links"),
            when(in_clique, col("circle_root")).otherwise(col("proxy")).alias("root"),
        )
    )


def select_representatives(members_df: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Return the members to compare: representatives and all members outside dense regions."""
    representative_roles_df = roles_df.filter(col("node") == col("proxy")).select(
        "node", "twin_weight", "home"
    )
    representatives_df = members_df.drop("weight", "home").join(
        representative_roles_df.toDF("node", "weight", "home"), "node"
    )
    return members_df.join(roles_df, "node", "anti").unionByName(representatives_df)


def propagate_links(links_df: DataFrame, roles_df: DataFrame) -> DataFrame:
    """Propagate each representative's links to its equivalent members and add the known links."""
    link_counts_df = store(
        links_df.groupBy(col("node").alias("proxy")).agg(F.sum("links").alias("found"))
    )
    inherited_links = zeroifnull(when(col("node") != col("proxy"), col("found")))
    links = (col("known_links") + inherited_links).alias("links")
    inferred_df = roles_df.join(link_counts_df, "proxy", "left").select(
        "node", links, "root"
    )
    return links_df.unionByName(inferred_df.filter(col("links") > 0))


def _build_profiles(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return member profiles (core size, hashes, `central` count) and region `centre` sizes."""
    size = F.size("shingles").cast("long").alias("size")
    member_cols = ["region", "rows", "node", "weight"]
    exploded_df = members_df.select(
        *member_cols, size, explode("shingles").alias("shingle")
    )
    counts_df = (
        exploded_df.groupBy("region", "rows", "shingle")
        .count()
        .filter(col("count") > 1)
    )
    shared_df = store(
        counts_df.select(
            "region", "shingle", expr("2 * count > rows").alias("is_central")
        )
    )
    shared_shingle = when(col("is_central").isNotNull(), col("shingle"))
    profiles_df = (
        exploded_df.join(shared_df, ["region", "shingle"], "left")
        .groupBy(*member_cols, "size")
        .agg(
            count(shared_shingle).alias("core"),
            count_if("is_central").alias("central"),
            zeroifnull(bit_xor(shared_shingle)).alias("mark"),
            bit_xor(xxhash64(shared_shingle)).alias("second_mark"),
        )
    )
    centres_df = shared_df.groupBy("region").agg(count_if("is_central").alias("centre"))
    return store(profiles_df), store(centres_df)
