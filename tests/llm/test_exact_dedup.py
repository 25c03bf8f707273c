"""Tests for exact deduplication, verified by direct text comparison."""

import hashlib
import re

import numpy as np
import pytest

from snapmart.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_duplicates,
)
from snapmart.llm.ragged import Ragged
from tests.llm.corpora import documents, replace_random_words, generate_text, strings
from tests.support import sort_rows, collect_sorted_tuples

LONG_TEXT = generate_text(0, 60_000)
ROWS = [
    (1, "a b"),
    (2, "a \t\r\nb"),
    (3, " a b"),
    (4, "A b"),
    (5, "a\xa0b"),
    (6, None),
    (7, ""),
    (8, "\n"),
    (9, " \t"),
    (10, LONG_TEXT),
    (-11, LONG_TEXT.replace(" ", "\n\n")),
    (12, LONG_TEXT + "x"),
    (13, "twice"),
    (13, "twice"),
    (13, "same id"),
    (None, "a b"),
    (None, "no id"),
    *[
        (100 + n, replace_random_words(generate_text(1, 80), n % 30, 1))
        for n in range(90)
    ],
]


def expected_rows():
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in ROWS
    ]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        canonical_id = min(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(group), doc_id == canonical_id, hashlib.sha256(
            text.encode()
        ).hexdigest()


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(mean_bytes=64, fingerprint_bits=2)]
)
def test_groups_are_exact_despite_fingerprint_collisions(
    spark, many_partitions, chunking
):
    result_df = exact_duplicates(documents(spark, ROWS), chunking)
    assert collect_sorted_tuples(result_df.drop("keeper")) == sort_rows(expected_rows())


def test_keeps_one_full_row_per_group_with_broadcast_disabled(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr("snapmart.operators.skew.MAX_BROADCAST_ROWS", 0)
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    canonical_ids = {
        digest: (canonical_id,) for _, canonical_id, _, _, digest in expected_rows()
    }
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        canonical_ids.values()
    )


def test_insertion_changes_only_nearby_chunks():
    chunks, offsets = ChunkingConfig(256).cut(
        Ragged.from_arrow(strings([LONG_TEXT, "new " + LONG_TEXT]))
    )
    original, edited = (
        set(map(bytes, chunks.take(np.arange(*offsets[n : n + 2])))) for n in (0, 1)
    )
    assert len(original) > 500 and len(edited - original) < 4


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
