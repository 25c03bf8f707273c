"""Cluster repo descriptions into themes and compute their topic coverage and weekly stars.

Descriptions are clustered by the cosine distance between their word vectors. No stop words are
removed. Instead, each word is weighted by its IDF and by how similar the descriptions containing it
are otherwise. Stop words in any language co-occur with everything and get a near-zero weight, while
the words of a large theme keep theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from snapmart.functions.dates import week_of
from snapmart.functions.repos import description_words, tags
from snapmart.models.clustering import k_means, sparse_vector
from snapmart.operators.keyed import top_per_key
from snapmart.operators.skew import skew_safe_left_join
from snapmart.plans.staging import current_repos, daily_gains
from snapmart.runtime import materialize, materialize_with_metric

NUM_THEMES = 20
NUM_KEYWORDS = 6
# Theme ID for repos whose description has no words.
NO_THEME = -1
# Words are hashed into this many features, so model size is independent of vocabulary size.
NUM_WORD_FEATURES = 1 << 13
# Dimension of the sketches used to estimate similarity between descriptions.
NUM_SKETCH_FEATURES = 64
MAX_ITERATIONS = 10
# A topic is overrepresented in a theme if it reaches both this lift over the repos outside the
# theme and this log-likelihood ratio.
MIN_TOPIC_LIFT = 2
MIN_TOPIC_EVIDENCE = 4
# A theme is flagged as missed if its overrepresented search topics cover less than this fraction.
MIN_COVERAGE = 0.2

# Lower bound on word cohesion, so that no description ends up as a zero vector.
_MIN_COHESION = 1e-6


def _feature_index(num_features: int) -> Column:
    return pmod(xxhash64("word"), lit(num_features)).alias("axis")


def _sum_pairwise_products(value: Column) -> Column:
    """Return an aggregate that sums the products of `value` over all pairs of different rows."""
    return F.sum(value) ** 2 - F.sum(value**2)


def _compute_word_weights(words: DataFrame, num_docs: int) -> DataFrame:
    """Compute each word's `weight` as its inverse document frequency times its cohesion.

    Cohesion is the mean cosine similarity of descriptions containing the word minus that of all
    descriptions, both excluding the word itself. Summing sketches avoids comparing repos pairwise.
    """
    idf = (
        words.groupBy("word")
        .count()
        .withColumn("idf", log((num_docs + 1) / col("count")))
    )
    norm = sqrt(F.sum(col("idf") ** 2).over(Window.partitionBy("repo_id")))
    signed_weight = signum(F.hash("word")) * col("idf") / norm
    contributions = materialize(
        skew_safe_left_join(words, idf, "word").select(
            "*", _feature_index(NUM_SKETCH_FEATURES), signed_weight.alias("part")
        )
    )
    sketches = contributions.groupBy("repo_id", col("axis").alias("along")).agg(
        F.sum("part").alias("sum")
    )

    by_feature = sketches.groupBy("along").agg(
        _sum_pairwise_products(col("sum")).alias("overlap")
    )
    self_weight = when(col("axis") == col("along"), col("part")).otherwise(0)
    baseline = (by_feature.agg(F.sum("overlap")).scalar() - col("own")) / num_docs**2
    cohesion = greatest(
        col("others") / col("count") ** 2 - baseline, lit(_MIN_COHESION)
    )
    return (
        contributions.join(sketches, "repo_id")
        .groupBy("word", "count", "idf", "along")
        .agg(
            _sum_pairwise_products(col("sum") - self_weight).alias("others"),
            _sum_pairwise_products(self_weight).alias("own"),
        )
        .groupBy("word", "count", "idf")
        .agg(F.sum("others").alias("others"), F.sum("own").alias("own"))
        .select("word", (col("idf") * cohesion).cast("float").alias("weight"))
    )


def assign_themes(
    raw_repos: DataFrame, count: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Return each current repo with its `words`, `tags` and assigned `theme_id`."""
    all_tags = array_union(tags(), array("source_topic")).alias("tags")
    repos, num_docs = materialize_with_metric(
        current_repos(raw_repos).select(
            "repo_id", all_tags, description_words().alias("words")
        ),
        count_if(size("words") > 0),
    )
    if not num_docs:
        return repos.withColumn("theme_id", lit(NO_THEME))
    words = repos.select("repo_id", explode("words").alias("word"))
    vector = sparse_vector(
        NUM_WORD_FEATURES, col("entries.axis"), col("entries.weight")
    )
    features = materialize(
        skew_safe_left_join(words, _compute_word_weights(words, num_docs), "word")
        .groupBy("repo_id", _feature_index(NUM_WORD_FEATURES))
        .agg(F.sum("weight").alias("weight"))
        .groupBy("repo_id")
        .agg(sort_array(collect_list(struct("axis", "weight"))).alias("entries"))
        .select("repo_id", vector.alias("features"))
    )
    params = {
        "k": count,
        "seed": seed,
        "maxIter": MAX_ITERATIONS,
        "distanceMeasure": "cosine",
    }
    clustered = k_means(features, "theme_id", **params).drop("features")
    return materialize(
        repos.join(clustered, "repo_id", "left").fillna(NO_THEME, ["theme_id"])
    )


def _extract_keywords(assignments: DataFrame) -> DataFrame:
    """Return each theme's top words, scored by frequency and specificity to the theme."""
    words = assignments.select("theme_id", explode("words").alias("word"))
    counts = words.groupBy("theme_id", "word").count()
    total_count = F.sum("count").over(Window.partitionBy("word"))
    scored = counts.withColumn(
        "score", col("count") * F.pow(col("count") / total_count, 2)
    )
    top_words = top_per_key(
        scored, ["theme_id"], [desc("score"), "word"], NUM_KEYWORDS, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme_id").agg(
        array_join(sorted_words, ", ").alias("keywords")
    )


def _is_overrepresented(in_theme: Column, total: Column, theme_share: Column) -> Column:
    """Check whether a topic is overrepresented in a theme.

    The theme contains `in_theme` of the topic's `total` repos and `theme_share` of all repos.
    """
    out_of_theme = total - in_theme
    log_likelihood_ratio = in_theme * log(in_theme / total / theme_share) + zeroifnull(
        out_of_theme * log(try_divide(out_of_theme / total, 1 - theme_share))
    )
    has_min_lift = (
        in_theme * (1 - theme_share) >= MIN_TOPIC_LIFT * out_of_theme * theme_share
    )
    return has_min_lift & (in_theme > 1) & (log_likelihood_ratio >= MIN_TOPIC_EVIDENCE)


def _compute_topic_coverage(assignments: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Compute each theme's repo count and its coverage by overrepresented search topics."""
    sizes = assignments.groupBy("theme_id").agg(F.count("*").alias("theme_repos"))
    repo_topics = assignments.select(
        "repo_id", "theme_id", explode("tags").alias("topic")
    )
    search_topics = raw_repos.select(col("source_topic").alias("topic")).distinct()
    topic_repo_count = F.sum("shared").over(Window.partitionBy("topic"))
    theme_share = col("theme_repos") / assignments.agg(F.count("*")).scalar()
    overrepresented = (
        repo_topics.groupBy("theme_id", "topic")
        .agg(F.count("*").alias("shared"))
        .join(search_topics, "topic", "semi")
        .join(sizes, "theme_id")
        .withColumn(
            "typical", _is_overrepresented(col("shared"), topic_repo_count, theme_share)
        )
        .filter("typical")
    )
    closest_topic = min_by("topic", struct(-col("shared"), "topic")).alias(
        "closest_topic"
    )
    matched = skew_safe_left_join(
        repo_topics, overrepresented, "theme_id", "topic"
    ).dropna(subset="shared")
    covered = matched.groupBy("theme_id").agg(
        closest_topic, count_distinct("repo_id").alias("found")
    )
    coverage = (zeroifnull("found") / col("theme_repos")).alias("topic_coverage")
    return sizes.join(covered, "theme_id", "left").select(
        *sizes.columns, "closest_topic", coverage
    )


def weekly_themes(
    raw_repos: DataFrame, count: int = NUM_THEMES, seed: int = 0
) -> DataFrame:
    """Return one row per theme and week, with the theme's keywords, coverage and star metrics.

    `topic_coverage` is the fraction of the theme's repos that have any of its overrepresented
    search topics, of which `closest_topic` matches the most. A theme flagged as `missed` warrants
    its own search. `total_stars` sums the latest star count of each repo seen that week;
    `stars_gained` is unaffected by repos entering or leaving the dataset.
    """
    assignments = assign_themes(raw_repos, count, seed)
    is_missed = (col("theme_id") != NO_THEME) & (col("topic_coverage") < MIN_COVERAGE)
    coverage = _compute_topic_coverage(assignments, raw_repos).withColumn(
        "missed", is_missed
    )
    weekly_stars = (
        daily_gains(raw_repos)
        .groupBy("repo_id", week_of("snapshot_date").alias("week_start"))
        .agg(
            max_by("stars", "snapshot_date").alias("stars"),
            F.sum("star_delta").alias("gain"),
        )
        .join(assignments.select("repo_id", "theme_id"), "repo_id")
        .groupBy("theme_id", "week_start")
        .agg(
            F.count("*").alias("repos_seen"),
            F.sum("stars").alias("total_stars"),
            zeroifnull(F.sum("gain")).alias("stars_gained"),
        )
    )
    return (
        _extract_keywords(assignments)
        .join(coverage, "theme_id", "right")
        .join(weekly_stars, "theme_id")
    )
