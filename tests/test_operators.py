"""Compare the reusable operators with brute force, using many partitions to simulate a cluster."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from snapmart.operators import graph, timeline
from snapmart.operators.cooccurrence import MAX_SMALL_BASKET_SIZE, Baskets
from snapmart.operators.keyed import latest_per_key
from snapmart.operators.ranking import with_running_totals
from snapmart.operators.skew import apply_by_key, combine_by_key, find_hot_keys
from tests.support import parse_timestamp, sort_rows, table, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

# Thresholds at which no key, only key 0, or every key counts as hot.
HOT_KEY_THRESHOLDS = pytest.mark.parametrize(
    "hot_rows", [10**6, 25, 1], ids=["none_hot", "one_hot", "all_hot"]
)


def test_finds_hot_key_with_a_third_of_the_rows(spark):
    skewed_df = spark.range(90_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    assert find_hot_keys(skewed_df.toDF("key"), "key") == [-1]


@HOT_KEY_THRESHOLDS
@pytest.mark.parametrize("by_key", [apply_by_key, combine_by_key])
def test_hot_key_routing_preserves_all_rows(spark, by_key, hot_rows):
    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    keys = [0] * 40 + [1, 1, 2, None, None]
    input_df = table(spark, "key long, count long", [(key, 1) for key in keys])
    counts_df = by_key(input_df, "key", sum_counts, hot_rows=hot_rows)
    assert collect_sorted_tuples(counts_df) == sort_rows(Counter(keys).items())


def test_hot_key_is_pre_aggregated_before_repartitioning_by_key(spark):
    def get_latest_per_day(df):
        return latest_per_key(df, ["key", "day"], "id")

    def record_and_repartition(df):
        shuffle_inputs.append(df)
        return df.repartition("key")

    shuffle_inputs = []
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", "id % 7 AS day"
    )
    assert (
        combine_by_key(
            skewed_df, "key", get_latest_per_day, record_and_repartition
        ).count()
        == 60_007
    )
    assert shuffle_inputs[0].filter("key = -1").count() == 7


def generate_events(seed):
    """Return sorted, distinct (key, timestamp, value) rows. Key 0 has several in most minutes."""
    rng = random.Random(seed)
    start = parse_timestamp("2025-03-09 01:55")
    offsets_by_key = {key: rng.sample(range(90), 4 if key else 60) for key in range(6)}
    return [
        (key, start + timedelta(seconds=10 * offset), rng.choice([None, 1, 1, 1, 2]))
        for key, offsets in offsets_by_key.items()
        for offset in sorted(offsets)
    ]


def make_df_with_duplicates(spark, rows):
    return table(spark, "key long, stamp timestamp_ntz, value long", rows + rows[::3])


@HOT_KEY_THRESHOLDS
def test_as_of_join(spark, hot_rows):
    rows = generate_events(1)
    states = generate_events(2)
    expected = [
        (
            key,
            ts,
            *max((s[1:] for s in states if s[0] == key and s[1] <= ts), default=()),
        )
        for key, ts, _ in rows
    ]
    left_df = make_df_with_duplicates(spark, rows)
    right_df = make_df_with_duplicates(spark, states)
    joined_df = timeline.as_of_join(
        left_df, right_df, "key", "stamp", "state", hot_rows
    )
    result = joined_df.select(
        "key", "stamp", col("state.stamp").alias("since"), "state.value"
    )
    assert collect_sorted_tuples(result) == [(*row, None, None)[:4] for row in expected]


@HOT_KEY_THRESHOLDS
def test_previous_rows(spark, hot_rows):
    rows = generate_events(3)
    expected = [
        (key, ts, prev_row[1] if prev_row[0] == key else None)
        for prev_row, (key, ts, _) in itertools.pairwise([(None,), *rows])
    ]
    duplicated_df = make_df_with_duplicates(spark, rows)
    result = timeline.with_previous(
        duplicated_df, "key", "stamp", ["stamp"], "previous", hot_rows
    )
    assert (
        collect_sorted_tuples(
            result, "key", "stamp", col("previous.stamp").alias("before")
        )
        == expected
    )


@HOT_KEY_THRESHOLDS
def test_validity_periods(spark, hot_rows):
    rows, expected = generate_events(4), []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected.append((key, version, run[0][2], run[0][1], end_time, len(run)))
    result = timeline.build_validity_periods(
        make_df_with_duplicates(spark, rows), "key", "stamp", ["value"], hot_rows
    )
    assert collect_sorted_tuples(result) == expected


@pytest.mark.parametrize("groups", [["team"], []])
def test_running_totals_accumulate_across_partitions(spark, groups):
    rng = random.Random(5)
    rows = [
        (rng.choice("abbbbbbcd"), place, rng.randrange(-5, 50)) for place in range(500)
    ]
    totals, expected = Counter(), []
    for team, place, amount in reversed(rows):
        group = team if groups else None
        totals[group] += amount
        expected.append((team, place, amount, totals[group]))
    df = table(spark, "team string, place long, amount long", rows)
    result = with_running_totals(df, groups, [desc("place")], {"total": col("amount")})
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize("at_least", [1, 3])
def test_pair_counts_are_exact_for_large_and_duplicate_baskets(spark, at_least):
    rng = random.Random(6)
    sizes = [
        0,
        1,
        2,
        5,
        MAX_SMALL_BASKET_SIZE,
        MAX_SMALL_BASKET_SIZE + 1,
        2 * MAX_SMALL_BASKET_SIZE,
        150,
    ]
    baskets = [rng.sample(range(160), size) for size in sizes] + [[2, 1, 3]] * 5
    baskets.append(list(range(1000, 1100)))
    pair_counts = Counter(
        p for basket in baskets for p in itertools.combinations(sorted(basket), 2)
    )
    baskets_df = table(spark, "items array<long>", [(basket,) for basket in baskets])
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    )
    assert (
        collect_sorted_tuples(Baskets.of(baskets_df, "items").pairs(at_least))
        == expected
    )


NODES = range(150)


@pytest.fixture
def links():
    """Return edges for a long random chain, a hub and triangles on a tail. Some nodes are isolated."""
    chain = random.Random(7).sample(range(80), 80)
    hub = [(100, leaf) for leaf in range(80, 120) if leaf != 100]
    triangle = [(119, 120), (120, 121), (121, 122), (120, 122), (121, 123), (122, 123)]
    return [(a, b, 1 + a % 3) for a, b in [*itertools.pairwise(chain), *hub, *triangle]]


def make_graph_tables(spark, edges):
    return spark.range(len(NODES)).toDF("node"), table(
        spark, "a long, b long, weight long", edges
    )


def build_adjacency_list(edges):
    neighbours = defaultdict(dict)
    for a, b, weight in edges:
        neighbours[a][b] = neighbours[b][a] = weight
    return neighbours


def traverse_graph(start, neighbours):
    visited, frontier = {start: (0, None)}, [start]
    while frontier:
        parents = {b: a for a in frontier for b in neighbours[a] if b not in visited}
        visited |= {b: (visited[a][0] + 1, a) for b, a in parents.items()}
        frontier = sorted(parents, reverse=True)
    return visited


@pytest.mark.parametrize("broadcast_up_to", [0, 10**6], ids=["shuffled", "broadcast"])
def test_connected_components(spark, monkeypatch, links, broadcast_up_to):
    monkeypatch.setattr("snapmart.operators.skew.MAX_BROADCAST_ROWS", broadcast_up_to)
    components = [traverse_graph(node, build_adjacency_list(links)) for node in NODES]
    result = graph.connected_components(
        *make_graph_tables(spark, [*links, *links[:9], (140, 140, 1)])
    )
    assert collect_sorted_tuples(result) == [
        (node, min(c), len(c)) for node, c in zip(NODES, components)
    ]


def test_breadth_first_search(spark, links):
    nodes_df, edges_df = make_graph_tables(spark, links)
    expected = sorted(
        (node, *depth_and_parent)
        for node, depth_and_parent in traverse_graph(
            80, build_adjacency_list(links)
        ).items()
    )
    assert (
        collect_sorted_tuples(
            graph.breadth_first_search(nodes_df.filter("node = 80"), edges_df)
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_up_to", [0, 10**6], ids=["shuffled", "broadcast"])
def test_pagerank(spark, monkeypatch, links, broadcast_up_to):
    monkeypatch.setattr("snapmart.operators.skew.MAX_BROADCAST_ROWS", broadcast_up_to)
    neighbours = build_adjacency_list(links)
    num_nodes = len(NODES)
    scores = [1 / num_nodes] * num_nodes
    for _ in range(9):
        contributions = [
            sum(scores[node] for node in NODES if not neighbours[node]) / num_nodes
        ] * num_nodes
        for node, weights in neighbours.items():
            for neighbour, weight in weights.items():
                contributions[neighbour] += (
                    scores[node] * weight / sum(weights.values())
                )
        scores = [
            0.15 / num_nodes + 0.85 * contribution for contribution in contributions
        ]
    result = graph.pagerank(*make_graph_tables(spark, links), passes=9, damping=0.85)
    assert collect_sorted_tuples(result) == [
        (n, len(neighbours[n]), pytest.approx(scores[n])) for n in NODES
    ]
