"""Tests comparing the array helpers with pure Python on generated texts."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapmart.llm.ragged import Ragged
from snapmart.llm.shingles import overlaps, shingle_sets, signatures
from snapmart.llm.subwords import SubwordTokenizer
from snapmart.llm.text import (
    Words,
    fold_case,
    lower_case,
    rolling_hashes,
    collapse_whitespace,
)
from tests.llm import brute
from tests.llm.corpora import strings

TEXT_FRAGMENTS = [
    *"aB é1.'s \t\n\r\x0b\x00\x1c\x85\xa0 語",
    "  ",
    "longerthaneight",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_ragged_array(values):
    return Ragged.from_arrow(strings(["cut off", *values])[1:])


@hypothesis_settings
@given(texts)
def test_collapses_whitespace_within_each_text(values):
    actual = [
        bytes(row).decode() for row in collapse_whitespace(make_ragged_array(values))
    ]
    assert actual == [re.sub(r"[\x20\x09-\x0D]+", " ", text) for text in values]


@hypothesis_settings
@given(texts)
def test_word_hashes_are_equal_iff_words_are_equal(values):
    hashes = Words.of(lower_case(make_ragged_array(values))).hashes()
    words = [word for text in values for word in brute.words(text)]
    assert hashes.lengths.tolist() == [len(brute.words(text)) for text in values]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


def test_case_folding_preserves_byte_offsets():
    folded = fold_case(make_ragged_array(["ÉTÉ ×", "", "ЖЕ Ω İ語Ñ"]))
    assert [bytes(row).decode() for row in folded] == ["été ×", "", "же ω İ語ñ"]


@pytest.mark.parametrize("width", [1, 3, 4, 9, 30])
def test_rolling_hash_depends_only_on_window_contents(width):
    data = np.random.default_rng(width).integers(97, 99, 400, np.uint8)
    windows = [bytes(data[i : i + width]) for i in range(len(data) - width + 1)]
    hashes = rolling_hashes(data, width)[: len(windows)]
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@pytest.fixture(scope="module")
def tokenizers():
    tokenizer = SubwordTokenizer.load()
    return tokenizer, Tokenizer.from_str(tokenizer.definition)


@hypothesis_settings
@given(values=texts)
def test_per_word_encoding_matches_full_text_encoding(tokenizers, values):
    tokenizer, reference = tokenizers
    actual = [
        row.tolist()
        for _, rows in tokenizer.encode(make_ragged_array(values))
        for row in rows
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in values
    ]


def test_rejects_tokenizer_that_alters_text(tokenizers, tmp_path):
    truncating_tokenizer = Tokenizer.from_str(tokenizers[0].definition)
    truncating_tokenizer.enable_truncation(8)
    truncating_tokenizer.save(str(tmp_path / "altering.json"))
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer.load(str(tmp_path / "altering.json"))


def test_overlaps_count_common_shingles():
    sets = shingle_sets(make_ragged_array(["a b c d", "B c d e b c", "a", "x y"]), 2)
    assert overlaps(sets, sets).tolist() == [
        [3, 2, 0, 0],
        [2, 4, 0, 0],
        [0, 0, 1, 0],
        [0, 0, 0, 1],
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_required_signatures(threshold):
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 60), *range(60, 2000, 7)]:
        union = rng.integers(0, 2**64, int(overlap / threshold), np.uint64)
        num_left_only = rng.choice([0, rng.integers(len(union) - overlap + 1)])
        pair = [
            np.sort(union[: num_left_only + overlap]),
            np.sort(union[num_left_only:]),
        ]
        sigs = signatures(
            Ragged.of_lengths(np.concatenate(pair), [*map(len, pair)]), threshold
        )
        entries = zip(
            sigs.values["parts"], sigs.values["needed"], map(set, sigs.values["hashes"])
        )
        assert any(
            a[0] == b[0] and len(a[2] & b[2]) >= min(a[1], b[1])
            for a, b in combinations(entries, 2)
        )
