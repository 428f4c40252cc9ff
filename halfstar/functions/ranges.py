"""Vectorized NumPy helpers for index ranges and runs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to the start offsets of contiguous ranges, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all ranges, concatenated in input order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows that are equal in all columns, followed by the row count."""
    is_run_start = run_start_mask(columns[0])
    for values in columns[1:]:
        is_run_start |= run_start_mask(values)
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than ``limit``."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )
