"""Tests for substring deduplication against a brute-force reference implementation."""

import random

import pytest

from snapmart.llm.suffix_dedup import remove_repeats
from tests.llm import brute
from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.support import collect_dicts, collect_sorted_tuples


def run_suffix_dedup(spark, texts, *dedup_args):
    rows = collect_dicts(
        remove_repeats(documents(spark, texts), *dedup_args).orderBy("doc_id")
    )
    return [(row["doc_id"], row["spans"], row["kept"]) for row in rows]


def generate_overlapping_texts(seed, count, max_slice_length):
    """Generate texts from slices of earlier texts, so duplicate spans overlap in arbitrary ways."""
    rng = random.Random(seed)
    texts = [generate_text(seed, max_slice_length, "south")]
    for _ in range(count):
        pieces = []
        for source in rng.choices(texts, k=rng.randrange(1, 6)):
            start = rng.randrange(len(source) + 1)
            pieces.append(
                source[start : start + rng.randrange(max_slice_length)]
                * rng.choice([1, 1, 1, 5])
            )
        texts.append("".join(pieces))
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def test_deduplicates_shared_passages_near_duplicates_and_periodic_text(spark):
    long_text = generate_text(0, 40_000)
    passage = generate_text(1, 40)
    texts = generate_overlapping_texts(0, 300, 400) | {
        1: long_text,
        2: replace_random_words(long_text, 0, 900),
        3: "ab" * 3000,
        4: "b" * 500,
    }
    texts |= {
        10 + n: f"{generate_text(n, 20)} {passage} {generate_text(-n - 1, 9)}"
        for n in range(100)
    }
    assert run_suffix_dedup(spark, texts) == brute.remove_duplicate_spans(texts, 100)


@pytest.mark.parametrize(("width", "seed_bytes"), [(13, 1), (40, 6), (5, 33)])
def test_prefix_doubling_with_small_blocks_and_skewed_keys(
    spark, many_partitions, width, seed_bytes
):
    rng = random.Random(width)
    texts = generate_overlapping_texts(width, 300, 3 * width)
    texts |= {n: "".join(rng.choices("ab", k=rng.randrange(60))) for n in range(200)}
    assert run_suffix_dedup(
        spark, texts, width, seed_bytes, 500, 40
    ) == brute.remove_duplicate_spans(texts, width)


def test_handles_nulls_duplicate_rows_and_boundary_lengths(spark):
    text = "".join(map(chr, range(0x100, 0x100 + 75)))
    rows = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text),
        (3, text),
        (None, text[:50]),
        (4, None),
        (5, ""),
    ]
    rows += [(6, text[:49] + "Ā"), (7, "x" * 100), (8, "y" * 101)]
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows)), "doc_id", "n_bytes", "kept"
    ) == [
        (None, 100, b""),
        (1, 80, text[:40].encode()),
        (2, 70, text[40:].encode()),
        (3, 150, b""),
        (3, 150, text.encode()),
        (4, 0, b""),
        (5, 0, b""),
        (6, 100, (text[:49] + "Ā").encode()),
        (7, 100, b"x" * 100),
        (8, 101, b"y"),
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}, {1: generate_text(1, 500)}])
def test_corpus_without_duplicates_is_unchanged(spark, texts):
    assert run_suffix_dedup(spark, texts) == [
        (doc_id, [], (text or "").encode()) for doc_id, text in texts.items()
    ]
