"""Interval operations on sorted, disjoint ranges of positions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from snapmart.llm.ragged import group_start_mask


class Runs(NamedTuple):
    """Run-length encoded nonzero lags. Positions outside the runs have lag 0."""

    starts: np.ndarray
    lengths: np.ndarray
    lags: np.ndarray

    @classmethod
    def merged(cls, starts: np.ndarray, lengths: np.ndarray, lags: np.ndarray) -> Runs:
        """Sort disjoint ranges and merge adjacent ones with equal lags, dropping those with lag 0."""
        order = np.flatnonzero(lags)
        order = order[np.argsort(starts[order], kind="stable")]
        starts = starts[order]
        lengths = lengths[order]
        lags = lags[order]
        is_run_start = group_start_mask(lags)
        is_run_start[1:] |= starts[1:] != (starts + lengths)[:-1]
        first_idx = np.flatnonzero(is_run_start)
        return cls(
            starts[first_idx], np.add.reduceat(lengths, first_idx), lags[first_idx]
        )

    def lags_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up the lag at each position. Requires at least one run."""
        run_idx = np.searchsorted(self.starts, positions, "right") - 1
        in_run = (run_idx >= 0) & (
            positions < self.starts[run_idx] + self.lengths[run_idx]
        )
        return np.where(in_run, self.lags[run_idx], 0)


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges at `split_points` and return the starts and lengths, dropping empty ranges."""
    starts, ends = starts[lengths > 0], (starts + lengths)[lengths > 0]
    if not len(starts):
        return starts, ends
    boundaries = np.sort(np.concatenate([split_points, starts, ends]))
    boundaries = boundaries[group_start_mask(boundaries)]
    range_idx = np.searchsorted(starts, boundaries[:-1], "right") - 1
    in_range = (range_idx >= 0) & (boundaries[:-1] < ends[range_idx])
    return boundaries[:-1][in_range], np.diff(boundaries)[in_range]


def merge_covered_ranges(
    starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal ranges covered by `width`-byte substrings starting in the given ranges."""
    ends = starts + lengths + width - 1
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_range_start],
        ends[np.roll(is_range_start, -1)] - starts[is_range_start],
    )
