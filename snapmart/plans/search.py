"""Run topic searches against the host's catalog and measure their coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    struct,
    trim,
)

from snapmart.operators.keyed import first_per_key, deduplicate_by_key, top_per_key
from snapmart.sources.responses import flatten_repo

# Topic search defaults and the host's limit on results per search.
REPOS_PER_TOPIC = 50
MIN_STARS = 100
MAX_REPOS_PER_TOPIC = 100


def _deduplicate_topics(tracked_topics: DataFrame) -> DataFrame:
    """Deduplicate the tracked topics, keeping each topic's earliest position."""
    return tracked_topics.groupBy(trim("topic").alias("source_topic")).agg(
        F.min("topic_pos").alias("topic_pos")
    )


def _find_matching_repos(catalog: DataFrame, min_stars: int) -> DataFrame:
    """Return one raw row per repo and tag for repos with at least `min_stars` stars."""
    eligible = catalog.filter(col("stargazers_count") >= min_stars)
    records = eligible.select(struct("*").alias("record"))
    repos = records.select(*flatten_repo("record"), col("record.topics").alias("tags"))
    deduplicated = deduplicate_by_key(repos, ["repo_id"])
    return deduplicated.withColumn(
        "source_topic", explode(array_distinct("tags"))
    ).drop("tags")


def _rank_search_results(
    matches: DataFrame, topics: DataFrame, per_topic: int
) -> DataFrame:
    """Return the top search results for each tracked topic, with their `topic_rank`."""
    page_size = min(per_topic, MAX_REPOS_PER_TOPIC)
    order = [desc("stars"), "repo_id"]
    # Rank before joining so that even the most common tag sends at most one page to the join.
    ranked = top_per_key(matches, ["source_topic"], order, page_size, "topic_rank")
    return ranked.join(topics, "source_topic")


def top_repos_per_topic(
    catalog: DataFrame,
    tracked_topics: DataFrame,
    per_topic: int = REPOS_PER_TOPIC,
    min_stars: int = MIN_STARS,
) -> DataFrame:
    """Return the most starred repos for each tracked topic.

    A repo selected by several topics is kept only under the first, and the other topics get no
    replacement for it. The result has the raw repo columns, `topic_pos` and `topic_rank`.
    """
    results = _rank_search_results(
        _find_matching_repos(catalog, min_stars),
        _deduplicate_topics(tracked_topics),
        per_topic,
    )
    return first_per_key(results, ["repo_id"], "topic_pos")


def search_coverage(
    catalog: DataFrame,
    tracked_topics: DataFrame,
    per_topic: int = REPOS_PER_TOPIC,
    min_stars: int = MIN_STARS,
) -> DataFrame:
    """Count the repos that each tracked topic matches, selects and is the first to select.

    A topic with far more matches than it selects misses every repo below its `lowest_stars`. A
    topic that is never the first to select a repo uses requests without adding coverage.
    """
    matches = _find_matching_repos(catalog, min_stars).select(
        "repo_id", "stars", "source_topic"
    )
    topics = _deduplicate_topics(tracked_topics)
    is_first = col("topic_pos") == F.min("topic_pos").over(
        Window.partitionBy("repo_id")
    )
    selected = (
        _rank_search_results(matches, topics, per_topic)
        .withColumn("credited", is_first)
        .groupBy("source_topic")
        .agg(
            count("*").alias("selected_repos"),
            count_if("credited").alias("credited_repos"),
            F.min("stars").alias("lowest_stars"),
        )
    )
    matching = matches.groupBy("source_topic").agg(count("*").alias("matching_repos"))
    coverage = topics.join(matching, "source_topic", "left").join(
        selected, "source_topic", "left"
    )
    return coverage.fillna(0, ["matching_repos", "selected_repos", "credited_repos"])
