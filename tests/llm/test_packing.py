"""Tests that sequence packing preserves every token and minimizes padding."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from snapmart.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    find_best_fill,
    pack_pieces,
)
from snapmart.llm.subwords import SubwordTokenizer
from tests.llm.corpora import add_conflicting_columns, documents, generate_text
from tests.support import collect_dicts, table, collect_sorted_tuples


def test_best_fill_is_optimal_and_includes_longest_piece():
    rng = random.Random(0)
    for _ in range(300):
        *others, longest = sorted(rng.randint(1, 40) for _ in range(rng.randint(1, 9)))
        sums = [
            sum(subset)
            for n in range(len(others) + 1)
            for subset in combinations(others, n)
        ]
        remaining = Counter([*others, longest])
        selected = find_best_fill(remaining, 64)
        assert selected <= remaining and selected[longest]
        assert sum(selected.elements()) == longest + max(
            s for s in sums if s + longest <= 64
        )


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    texts = {n: generate_text(n, n % 70, "south") for n in range(600)}
    texts |= {
        -1: None,
        -2: " \n",
        -3: "a <|endoftext|>!",
        None: "no id",
        -4: generate_text(0, 30_000),
    }
    tokenizer = SubwordTokenizer.load()
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), tokenizer, 128), 128
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(assemble_sequences(packed_df, 128, pad_id=7))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row["length"] for row in sequences.values()) > 0.995 * 128 * len(
        sequences
    )

    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in collect_dicts(packed_df.orderBy("sequence_id", "offset")):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in collect_dicts(packed_df.orderBy("start")):
        ids = np.frombuffer(sequences[piece["sequence_id"]]["ids"], "<u4").tolist()
        assert len(ids) == 128 and set(
            ids[sequence_lengths[piece["sequence_id"]] :]
        ) <= {7}
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += ids[piece["offset"] :][: piece["length"]]
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    assert tokens_by_doc == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 0]
        for doc_id, text in texts.items()
    }
    assert dict(collect_sorted_tuples(packed_df, "doc_id", "doc_tokens")) == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }


def test_packing_preserves_duplicate_pieces_and_extra_columns(spark):
    rows = [(1, 0, 5), (2, 0, 4), (3, 0, 3), (3, 0, 3), (None, 0, 3), (4, 0, 2)]
    packed_df = pack_pieces(
        add_conflicting_columns(
            table(spark, "doc_id long, start long, length long", rows)
        ),
        10,
    )
    assert collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "doc_id", "row"
    ) == [
        (0, 0, 1, "clutter"),
        (0, 5, None, "clutter"),
        (0, 8, 4, "clutter"),
        (1, 0, 2, "clutter"),
        (1, 4, 3, "clutter"),
        (1, 7, 3, "clutter"),
    ]


def test_invalid_utf8_is_tokenized_as_replacement_character(spark):
    # The first text deliberately contains invalid UTF-8.
    df = table(spark, "doc_id long, text binary", [(1, b"a\xff"), (2, "a�".encode())])
    pieces_df = tokenize_and_split(
        df.withColumn("text", col("text").cast("string")), SubwordTokenizer.load()
    )
    assert len(set(collect_sorted_tuples(pieces_df, "ids"))) == 1


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack_pieces(
            table(spark, "doc_id long, start long, length long", [(1, 0, 11)]), 10
        )


def test_empty_input_produces_no_sequences(spark):
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), SubwordTokenizer.load())
    ).isEmpty()
