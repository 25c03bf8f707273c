"""Vectorized tokenization and hashing for batches of UTF-8 texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from snapmart.llm.ragged import Ragged, concat_ranges

# Only ASCII whitespace separates words.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# SplitMix64 multipliers, and the 64-bit and 32-bit golden ratio constants.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_32 = 0x9E3779B1
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def lower_case(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return texts.holding(texts.values + is_upper.view(np.uint8) * np.uint8(0x20))


def fold_case(texts: Ragged) -> Ragged:
    """Lowercase ASCII, accented Latin, Greek and Cyrillic letters, preserving byte offsets."""
    data = lower_case(texts).values
    lead_idx = np.flatnonzero(data[:-1] >> 5 == 0b110)
    data[lead_idx], data[lead_idx + 1] = _two_byte_lower_case_table()[
        data[lead_idx], data[lead_idx + 1]
    ].T
    return texts.holding(data)


@cache
def _two_byte_lower_case_table() -> np.ndarray:
    table = np.stack(np.indices((256, 256), np.uint8), axis=-1)
    for letter in map(chr, range(0x80, 0x800)):
        if len(lowered := letter.lower().encode()) == 2:
            table[tuple(letter.encode())] = tuple(lowered)
    return table


def collapse_whitespace(texts: Ragged) -> Ragged:
    """Replace each run of whitespace with a single space."""
    space_mask = is_space(texts.values)
    repeat_mask = space_mask & np.roll(space_mask, 1)
    repeat_mask[texts.firsts()] = False
    normalized = np.maximum(texts.values, space_mask.view(np.uint8) * np.uint8(0x20))
    return texts.holding(normalized).without(repeat_mask)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. `starts` holds offsets into `data`, one row per text."""

    data: np.ndarray
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes selected by `word_mask` (non-whitespace by default)."""
        if word_mask is None:
            word_mask = ~is_space(texts.values)
        is_continuation = word_mask & np.roll(word_mask, 1)
        is_continuation[texts.firsts()] = False
        starts = np.flatnonzero(word_mask & ~is_continuation)
        lengths = np.flatnonzero(word_mask & ~np.roll(is_continuation, -1)) + 1 - starts
        return cls(
            texts.values,
            Ragged(starts, np.searchsorted(starts, texts.offsets)),
            lengths,
        )

    def hashes(self) -> Ragged:
        """Return the 64-bit hash of each word, one row per text."""
        return self.starts.holding(
            hash_spans(self.data, self.starts.values, self.lengths)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where every input bit affects all output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def pack_byte_windows(data: np.ndarray, size: int = 8) -> np.ndarray:
    """Pack the `size` bytes at each offset into a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(size, np.uint8)])
    return np.ndarray(len(data), f"<u{size}", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    blocks = pack_byte_windows(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64

    long_idx = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_idx] - 1) // 8
    span_idx = np.repeat(long_idx, block_counts)
    offsets = 8 * concat_ranges(1, block_counts)
    tail = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    tail = mix64(mix64(tail) + offsets.astype(np.uint64))
    hashes[long_idx] += Ragged.of_lengths(tail, block_counts).sums()
    return hashes


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a fast 32-bit hash of the `width` bytes at each offset, zero-padding the end."""
    hashed_width = 4 if width >= 4 else 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    hashes = pack_byte_windows(padded, hashed_width) * np.uint32(_GOLDEN_RATIO_32)
    hashes ^= hashes >> np.uint32(15)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        shifted = hashes[step:]
        hashes = hashes[:-step] * np.uint32(
            pow(_GOLDEN_RATIO_32, hashed_width + 1, 2**32)
        )
        hashes += shifted
        hashed_width += step
    hashes *= np.uint32(_GOLDEN_RATIO_32)
    return hashes[: len(data)]
