"""Co-occurrence counts for items in baskets, such as a repo's tags or languages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from snapmart.runtime import materialize

# Baskets up to this size are expanded into pairs directly; larger ones are pruned and split first.
MAX_SMALL_BASKET_SIZE = 64


@dataclass(frozen=True)
class Baskets:
    """Itemsets, with identical sets aggregated into one weighted row.

    `sets` has the columns `set_id`, `items` (sorted) and `weight`; `counts` has `item` and
    `baskets`, the number of baskets containing the item.
    """

    sets: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, items_col: str) -> Baskets:
        """Build one basket per row from an array column with no duplicates or nulls."""
        weighted_sets = (
            df.filter(size(items_col) > 0)
            .groupBy(sort_array(items_col).alias("items"))
            .agg(count("*").alias("weight"))
        )
        sets = materialize(
            weighted_sets.withColumn("set_id", monotonically_increasing_id())
        )
        counts = (
            sets.select(explode("items").alias("item"), "weight")
            .groupBy("item")
            .agg(F.sum("weight").alias("baskets"))
        )
        return cls(sets, materialize(counts))

    def total(self) -> Column:
        """Return the number of non-empty baskets as a scalar subquery."""
        return self.sets.agg(F.sum("weight")).scalar()

    def pairs(self, min_support: int = 1) -> DataFrame:
        """Return pairs `item_a` < `item_b` that occur `together` in at least `min_support` baskets.

        There is no self-join of baskets, so very frequent items do not cause skew. Counts are
        partially aggregated before the shuffle.
        """
        small_sets = self.sets.filter(size("items") <= MAX_SMALL_BASKET_SIZE)
        chunks = small_sets.select(
            "items", "weight", lit(0).alias("start")
        ).unionByName(self._pieces_of_long_sets(min_support))
        left_items = F.slice("items", col("start") + 1, MAX_SMALL_BASKET_SIZE)
        exploded = chunks.select("*", posexplode(left_items).alias("at", "item_a"))
        right_items = F.slice("items", col("start") + col("at") + 2, size("items"))
        return (
            exploded.select("item_a", explode(right_items).alias("item_b"), "weight")
            .groupBy("item_a", "item_b")
            .agg(F.sum("weight").alias("together"))
            .filter(col("together") >= min_support)
        )

    def overlaps(self, min_support: int = 1) -> DataFrame:
        """Return `pairs` with item counts (`baskets_a`, `baskets_b`) and union size (`either`)."""
        pairs = self.pairs(min_support)
        for side in ("a", "b"):
            item_counts = self.counts.toDF(f"item_{side}", f"baskets_{side}")
            pairs = pairs.join(item_counts, f"item_{side}")
        union_size = col("baskets_a") + col("baskets_b") - col("together")
        return pairs.withColumn("either", union_size)

    def _pieces_of_long_sets(self, min_support: int) -> DataFrame:
        """Prune infrequent items from large sets and emit one row per chunk of `item_a` values."""
        frequent_items = self.counts.filter(col("baskets") >= min_support)
        pruned = (
            self.sets.filter(size("items") > MAX_SMALL_BASKET_SIZE)
            .select("set_id", "weight", explode("items").alias("item"))
            .join(frequent_items, "item", "semi")
            .groupBy("set_id", "weight")
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        offsets = sequence(lit(0), size("items") - 1, lit(MAX_SMALL_BASKET_SIZE))
        chunks = pruned.select("items", "weight", explode(offsets).alias("start"))
        # Set the partition count explicitly: a chunk takes far more work than its size suggests.
        return chunks.repartition(chunks.sparkSession.sparkContext.defaultParallelism)


def symmetrize_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return every pair in both directions, scanning `pairs` only once."""
    directions = array(
        struct(left_col, right_col),
        struct(col(right_col).alias(left_col), col(left_col).alias(right_col)),
    )
    return pairs.select(
        inline(directions),
        *[c for c in pairs.columns if c not in (left_col, right_col)],
    )
