"""Ragged arrays: variable-length rows stored in two flat arrays for vectorised numpy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`.

    Texts are stored as rows of UTF-8 bytes.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        """Split `values` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        """Copy spans of `values` into rows, in chunks to keep the index array small."""
        result = cls.of_lengths(np.empty(lengths.sum(), values.dtype), lengths)
        for row_slice, chunk in result.portions(2**16):
            chunk.values[:] = values[
                concat_ranges(starts[row_slice], lengths[row_slice])
            ]
        return result

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> Ragged:
        """Create a view of an Arrow string, binary or numeric list column, which must have no nulls."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        if isinstance(array, (pa.ListArray, pa.LargeListArray)):
            offsets = array.offsets.to_numpy().astype(np.int64)
            values = array.values.to_numpy()
        else:
            array = array.cast(pa.large_binary())
            _, offsets_buffer, data_buffer = array.buffers()
            offsets = np.frombuffer(
                offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
            )
            values = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def firsts(self) -> np.ndarray:
        """Return the start offset of each non-empty row."""
        return self.starts[self.lengths > 0]

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def without(self, drop_mask: np.ndarray) -> Ragged:
        """Return the same rows without the values where `drop_mask` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(drop_mask), self.offsets)
        return Ragged(self.values[~drop_mask], self.offsets - dropped_before)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty_sums = np.add.reduceat(self.values, self.firsts())
        totals = np.zeros((len(self), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
        totals[self.lengths > 0] = non_empty_sums
        return totals

    def portions(self, chunk_size: int) -> Iterator[tuple[slice, Ragged]]:
        """Yield `(row_slice, chunk)` pairs of about `chunk_size` values, without splitting rows."""
        chunk_starts = np.flatnonzero(
            group_start_mask(self.starts // chunk_size)
        ).tolist()
        for start, end in pairwise([*chunk_starts, len(self)]):
            offsets = self.offsets[start : end + 1]
            values = self.values[offsets[0] : offsets[-1]]
            yield slice(start, end), Ragged(values, offsets - offsets[0])

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array with one value per row."""
        item_size = self.values.itemsize
        offsets_buffer = pa.py_buffer(
            self.offsets if item_size == 1 else self.offsets * item_size
        )
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        )
