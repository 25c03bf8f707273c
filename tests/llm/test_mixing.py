"""Tests for source mixing: word targets, block quotas and sampling."""

from collections import Counter, defaultdict

import pytest

from snapmart.llm.mixing import cycling_weights, mix_sources, apply_mix, named_weights
from tests.llm import brute
from tests.llm.corpora import documents, generate_text
from tests.support import collect_dicts, collect_sorted_tuples

# Number of documents per source. Each document has ten words.
SOURCE_COUNTS = {"B": 2, "a": 150, "é": 40, None: 8}
ROWS = [
    (n, generate_text(n, 10), s)
    for n, s in enumerate(s for s in SOURCE_COUNTS for _ in range(SOURCE_COUNTS[s]))
]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source string")


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cycling_weights(5, 2, 1), block_words=4, shard_blocks=70)


def test_redistributes_small_source_shortfall_by_weight(mix):
    assert collect_sorted_tuples(
        mix.documents.select("source", "source_size", "target").distinct()
    ) == [
        (None, 80, 240),
        ("B", 20, 60),
        ("a", 1500, pytest.approx(1700 * 2 / 3)),
        ("é", 400, pytest.approx(1700 / 3)),
    ]


def test_quotas_match_sequential_sainte_lague_allocation(mix):
    targets = dict(collect_sorted_tuples(mix.documents, "source", "target"))
    block_counts, quotas = Counter(), Counter()
    for block in range(2000 // 4):
        next_source = max(
            SOURCE_COUNTS,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[next_source] += 1
        quotas[block // 70, next_source] += 1
    assert {
        (shard, source): n for shard, source, n in collect_sorted_tuples(mix.quotas)
    } == quotas
    word_counts = collect_sorted_tuples(
        mix.pieces.groupBy("shard", "source").sum("words")
    )
    assert {
        (shard, source): num_words / 4 for shard, source, num_words in word_counts
    } == quotas


def test_samples_each_source_evenly_to_within_one_block_of_target(mix):
    by_source = defaultdict(list)
    for source, target, sampled_words in collect_sorted_tuples(
        mix.documents, "source", "target", "taken"
    ):
        by_source[source, target].append(sampled_words)
    for (source, target), sampled_words in by_source.items():
        assert (
            len(sampled_words) == SOURCE_COUNTS[source]
            and abs(sum(sampled_words) - target) <= 4
        )
        assert max(sampled_words) <= min(30, min(sampled_words) + 10)


def test_mixed_rows_contain_the_sampled_words(docs, mix):
    mixed_df = apply_mix(docs, mix)
    word_counts = Counter()
    assert mixed_df.columns == docs.columns
    for row in collect_dicts(mixed_df):
        assert ROWS[row["doc_id"]][1].startswith(row["text"])
        word_counts[row["doc_id"]] += len(brute.words(row["text"]))
    assert word_counts == Counter(
        dict(collect_sorted_tuples(mix.documents, "doc_id", "taken"))
    )


def test_sampling_depends_on_seed_but_not_partitioning(docs, mix, many_partitions):
    def sample_with_seed(seed):
        result = mix_sources(
            docs.repartition(7), cycling_weights(5, 2, 1), block_words=4, seed=seed
        )
        return collect_sorted_tuples(result.documents)

    assert (
        sample_with_seed(0)
        == collect_sorted_tuples(mix.documents)
        != sample_with_seed(1)
    )


def test_counts_edge_case_rows_independently(spark):
    rows = [
        (1, "a\tb\n", "x"),
        (1, "a\tb\n", "x"),
        (None, " c ", "x"),
        (2, None, "x"),
        (3, " ", "y"),
    ]
    rows.append((4, generate_text(4, 50_000), "unwanted"))
    docs = documents(spark, rows, "source string")
    mix = mix_sources(docs, named_weights({"x": 1, "y": 1}))
    assert collect_sorted_tuples(
        mix.documents, "doc_id", "size", "target", "taken"
    ) == [
        (None, 1, 15, 3),
        (1, 2, 15, 6),
        (1, 2, 15, 6),
        (2, 0, 15, 0),
        (3, 0, 0, 0),
        (4, 50_000, 0, 0),
    ]
    assert (
        collect_sorted_tuples(apply_mix(docs, mix), "text")
        == [(" c ",)] * 3 + [("a\tb\n",)] * 6
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    docs = documents(spark, rows, "source string")
    mix = mix_sources(docs, cycling_weights(1))
    assert collect_sorted_tuples(mix.documents, "target", "taken") == [(0, 0)] * len(
        rows
    )
    assert apply_mix(docs, mix).isEmpty()
