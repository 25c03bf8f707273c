"""Word shingle sets, intersection sizes and signatures for exact set-similarity joins."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from snapmart.llm.ragged import (
    Ragged,
    group_start_mask,
    lengths_to_offsets,
    concat_ranges,
)
from snapmart.llm.text import GOLDEN_RATIO_64, Words, lower_case, mix64

SIGNATURES_SCHEMA = "array<struct<parts long, needed long, hashes array<long>>>"

_MIN_PARTS = 64
# Maximum number of entries per indicator matrix in a single multiplication.
_MATRIX_ENTRIES = 2**22


def shingle_sets(texts: Ragged, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles of `shingle_size` lowercase words as sorted 64-bit hashes.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = Words.of(lower_case(texts)).hashes()
    padded = np.insert(words.values, np.repeat(words.offsets[1:], shingle_size - 1), 0)
    counts = np.maximum(words.lengths - shingle_size + 1, np.minimum(words.lengths, 1))
    shingle_starts = concat_ranges(
        words.starts + np.arange(len(words)) * (shingle_size - 1), counts
    )
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + padded[offset:][shingle_starts])

    sets = Ragged.of_lengths(hashes, counts)
    for shingles in sets:
        shingles.sort()
    is_duplicate = ~group_start_mask(hashes)
    is_duplicate[sets.firsts()] = False
    return sets.without(is_duplicate)


def overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the sets in `left` and `right`."""
    vocabulary, right_columns = np.unique(right.values, return_inverse=True)
    left_columns = np.searchsorted(vocabulary[:-1], left.values)
    left_mask = vocabulary[left_columns] == left.values
    is_shared = np.zeros(len(vocabulary), bool)
    is_shared[left_columns[left_mask]] = True
    shared_idx = np.cumsum(is_shared) - 1
    sides = [
        (left, left_columns, left_mask),
        (right, right_columns, is_shared[right_columns]),
    ]
    entries = [
        (len(sets), sets.owners()[mask], shared_idx[idx[mask]])
        for sets, idx, mask in sides
    ]

    sizes = np.zeros((len(left), len(right)), np.int32)
    num_shared = shared_idx[-1] + 1
    chunk_size = max(1, _MATRIX_ENTRIES // max(sizes.shape))
    for start in range(0, num_shared, chunk_size):
        matrices = []
        for num_rows, rows, columns in entries:
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            matrices.append(
                np.zeros((num_rows, min(chunk_size, num_shared - start)), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int32)
    return sizes


def signatures(sets: Ragged, threshold: Fraction) -> Ragged:
    """Compute signature lists so each set shares `needed` hashes of some list with any similar set.

    The hash space is split into equal partitions, and each signature hashes a set's shingles in one
    partition. Similar sets differ in few shingles and therefore in few partitions (Arasu et al.,
    "Efficient Exact Set-Similarity Joins", 2006). Signatures are emitted for a set's most populated
    partitions, somewhat more of them than can differ. Each set gets one list for its own partition
    count and one for that of any smaller set it could be similar to.
    """
    sizes = sets.lengths
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    min_bits, max_bits = (
        _part_bits(_max_symmetric_difference(n, threshold))
        for n in (min_match_sizes, sizes)
    )
    num_lists = np.where(sizes > 0, max_bits - min_bits + 1, 0)
    bits = concat_ranges(min_bits, num_lists)
    replicated = sets.take(np.repeat(np.arange(len(sets)), num_lists))
    num_parts = 1 << bits

    part_offsets = lengths_to_offsets(num_parts)
    shifts = np.repeat(64 - bits, replicated.lengths).view(np.uint64)
    part_idx = (replicated.values >> shifts).view(np.int64) + np.repeat(
        part_offsets[:-1], replicated.lengths
    )
    part_sizes = np.bincount(part_idx, minlength=part_offsets[-1])
    part_salts = concat_ranges(num_parts, num_parts).view(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(Ragged.of_lengths(replicated.values, part_sizes).sums() + part_salts)
    largest_first = np.argsort(
        np.repeat(np.arange(len(num_parts)) << 32, num_parts) - part_sizes,
        kind="stable",
    )

    max_diff = np.minimum(
        _max_symmetric_difference(replicated.lengths, threshold),
        (num_parts - 1) * 2 // 3,
    )
    num_non_empty = Ragged(np.minimum(part_sizes, 1), part_offsets).sums()
    # Short texts are often mostly boilerplate and cheap to hash, so use every non-empty partition.
    min_shared = np.where(
        num_parts == _MIN_PARTS, np.maximum(num_non_empty - max_diff, 1), num_parts // 8
    )
    selected = hashes[
        largest_first[concat_ranges(part_offsets[:-1], max_diff + min_shared)]
    ]
    columns = {
        "parts": num_parts,
        "needed": min_shared,
        "hashes": Ragged.of_lengths(selected, max_diff + min_shared),
    }
    return Ragged.of_lengths(columns, num_lists)


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum symmetric difference size of two similar sets, given the size of either."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _part_bits(max_diff: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(1.5 * max_diff + 1, _MIN_PARTS))).astype(np.int64)
