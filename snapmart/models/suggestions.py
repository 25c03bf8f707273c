"""Suggest tags for a repo based on co-occurrence with its existing tags.

The model is a table of association rules (tag A -> tag B), limited to the highest-confidence rules
per tag. A candidate's score is the summed confidence of the rules from the repo's tags to that
candidate. Any remaining slots are filled with the most frequent tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_mod,
    when,
    zeroifnull,
)

from snapmart.operators.cooccurrence import Baskets, symmetrize_pairs
from snapmart.operators.keyed import top_per_key
from snapmart.operators.skew import skew_safe_left_join
from snapmart.runtime import materialize_with_metric

NUM_SUGGESTIONS = 5
# Minimum number of repos that must have both tags of a rule.
MIN_SUPPORT = 2
# Pseudo-count added to the antecedent's count, so that rare tags do not yield overconfident rules.
SMOOTHING = 5
RULES_PER_TAG = 20
# Confidence is stored as a fixed-point integer, so that sums are order-independent.
CONFIDENCE_SCALE = 10**6

HOLD_OUT_EVERY = 5
HOLD_OUT_MIN_TAGS = 3


def hold_out_tags(repos: DataFrame, every_n: int = HOLD_OUT_EVERY) -> DataFrame:
    """Move one of the sorted `tags` to `hidden_tag` for one in `every_n` repos; 0 disables this.

    The model can then be evaluated by its hit rate on the held-out tags.
    """
    num_tags = size("tags")
    stride = nullifzero(lit(every_n))
    is_held_out = (num_tags >= HOLD_OUT_MIN_TAGS) & (col("repo_id") % stride == 0)
    position = try_mod(call_function("div", "repo_id", stride), num_tags).cast("int")
    with_hidden_tag = repos.withColumn(
        "hidden_tag", when(is_held_out, get("tags", position))
    )
    remaining_tags = coalesce(array_remove("tags", col("hidden_tag")), "tags")
    return with_hidden_tag.withColumn("tags", remaining_tags)


def _mine_association_rules(baskets: Baskets, rules_per_tag: int) -> DataFrame:
    """Return the top `rules` per `item`, each a consequent `tag` and its smoothed confidence."""
    pairs = symmetrize_pairs(baskets.pairs(MIN_SUPPORT), "item_a", "item_b").toDF(
        "item", "tag", "both"
    )
    confidence = call_function(
        "div", col("both") * CONFIDENCE_SCALE, col("baskets") + SMOOTHING
    )
    rules = pairs.join(baskets.counts, "item").select(
        "item", "tag", confidence.alias("strength")
    )
    top_rules = top_per_key(
        rules, ["item"], [desc("strength"), "tag"], rules_per_tag, "place"
    )
    return top_rules.groupBy("item").agg(
        collect_list(struct("tag", "strength")).alias("rules")
    )


def _most_frequent_tags(baskets: Baskets, k: int) -> Column:
    """Return a scalar subquery with an array of the top `k` tags, most frequent first."""
    top_tags = baskets.counts.orderBy(desc("baskets"), "item").limit(k)
    sorted_tags = sort_array(collect_list(struct(-col("baskets"), "item")))["item"]
    return top_tags.agg(sorted_tags).scalar()


def suggest_tags(
    repos: DataFrame, k: int = NUM_SUGGESTIONS, rules_per_tag: int = RULES_PER_TAG
) -> DataFrame:
    """Suggest the top `k` new tags for each (`repo_id`, `tags`) row with at least one tag."""
    tagged_repos, max_tags = materialize_with_metric(
        repos.filter(size("tags") > 0).select("repo_id", "tags"),
        zeroifnull(F.max(size("tags"))),
    )
    baskets = Baskets.of(tagged_repos, "tags")
    antecedents = tagged_repos.withColumn("item", explode("tags"))
    rule_candidates = (
        skew_safe_left_join(
            antecedents, _mine_association_rules(baskets, rules_per_tag), "item"
        )
        .select("repo_id", "tags", inline_outer("rules"))
        .filter(~array_contains("tags", col("tag")))
        .drop("tags")
    )
    popular_tags = F.slice(
        _most_frequent_tags(baskets, max_tags + k), 1, size("tags") + k
    )
    # Negative strengths rank the popularity fallback below every rule-based candidate.
    fallback_candidates = (
        tagged_repos.withColumn(
            "lacking", F.slice(array_except(popular_tags, "tags"), 1, k)
        )
        .select("repo_id", posexplode_outer("lacking").alias("place", "tag"))
        .select("repo_id", "tag", (-1 - col("place")).alias("strength"))
        .dropna()
    )
    score = coalesce(
        F.sum(when(col("strength") >= 0, col("strength"))), F.max("strength")
    )
    candidates = rule_candidates.unionByName(fallback_candidates).repartition("repo_id")
    scored = candidates.groupBy("repo_id", "tag").agg(score.alias("support"))
    top_suggestions = top_per_key(
        scored, ["repo_id"], [desc("support"), "tag"], k, "suggestion_rank"
    )
    return top_suggestions.select(
        "repo_id", "suggestion_rank", col("tag").alias("suggested_tag")
    )
