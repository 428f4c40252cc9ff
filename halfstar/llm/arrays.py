"""NumPy helpers for spans, common prefixes and hashes."""

import numpy as np

COMPARISONS_PER_STEP = 1 << 18


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return their starts and ends in sorted order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return each suffix pair's common prefix length, capped at its limit. Limits must stay within both arrays."""
    lengths = np.zeros(len(limits), np.int64)
    active, width = np.flatnonzero(limits > 0), 1
    while len(active):
        offsets = lengths[active] + np.arange(width)[:, None]
        left_window = left.take(left_starts[active] + offsets, mode="clip")
        right_window = right.take(right_starts[active] + offsets, mode="clip")
        match_lengths = np.where(
            left_window == right_window, width, np.arange(width)[:, None]
        ).min(axis=0)
        lengths[active] += match_lengths
        active = active[(match_lengths == width) & (lengths[active] < limits[active])]
        width = max(1, min(2 * width, COMPARISONS_PER_STEP // (len(active) + 1)))
    return np.minimum(lengths, limits)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
