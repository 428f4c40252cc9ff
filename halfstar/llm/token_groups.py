"""Rows of a token-group matrix and the keys used to look them up (Li, Yu and Koudas, VLDB 2021).

A group's row is the union of its members' tokens. A query's overlap with the union is an upper bound on its overlap
with any member, so one intersection decides whether the group can be pruned. Members are stored as bitmaps over the
union, so verifying them only takes a popcount.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.arrays import splitmix64
from halfstar.llm.shingles import ShingleSets

# Minimum ratio of a set's parts to the parts that must be probed, so that its most frequent parts can be skipped.
PARTS_PER_PROBE = Fraction(5, 4)


def meets_threshold(threshold: Fraction, intersection_size, size, other_size):
    """Check whether the Jaccard similarity meets the threshold. Sizes may be scalars, arrays or columns."""
    return (
        intersection_size * threshold.denominator
        >= (size + other_size - intersection_size) * threshold.numerator
    )


@dataclass(frozen=True)
class TokenGroup:
    """The sorted ``union`` of a group of sets, and a bitmap of 64-bit words per set marking its tokens in the union."""

    union: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets) -> "TokenGroup":
        """Build a group from the given sets."""
        union, indices = np.unique(sets.hashes, return_inverse=True)
        return cls(
            union,
            np.array(
                [
                    _build_bitmap(set_indices, len(union))
                    for set_indices in np.split(indices, sets.offsets[1:-1])
                ]
            ),
        )

    def overlap(self, query: np.ndarray) -> np.ndarray:
        """Return the indices of the query's tokens in the union. Their count bounds the overlap with any member."""
        indices = self.union.searchsorted(query)
        return indices[self.union.take(indices, mode="clip") == query]

    def open(self, overlap: np.ndarray) -> np.ndarray:
        """Count the tokens each member shares with a query, given the result of :meth:`overlap`."""
        return np.bitwise_count(
            self.bitmaps & _build_bitmap(overlap, len(self.union))
        ).sum(axis=1, dtype=np.int64)


def part_keys(
    sets: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Partition sets by the leading bits of their tokens and hash each part (Arasu, Ganti and Kaushik, VLDB 2006).

    Similar sets differ in few tokens, each of which changes only one part, so the remaining parts must match. The
    number of parts is a power of two chosen for the smaller set, so a set is partitioned once per possible count.
    Returns each partitioning's set index and required number of matching parts, then all keys and their offsets.
    """
    sizes = np.diff(sets.offsets)
    set_indices, depths = _enumerate_partitionings(sizes, threshold)
    num_parts = 1 << depths
    offsets = lengths_to_offsets(num_parts)

    keys = splitmix64(expand_ranges(num_parts, num_parts).view(np.uint64))
    tokens = sets.hashes[expand_ranges(sets.offsets[set_indices], sizes[set_indices])]
    leading_bits = tokens >> np.repeat(64 - depths, sizes[set_indices]).view(np.uint64)
    np.add.at(
        keys,
        np.repeat(offsets[:-1], sizes[set_indices]) + leading_bits.view(np.int64),
        splitmix64(tokens),
    )
    min_matches = num_parts - np.minimum(
        _max_symmetric_difference(sizes, threshold)[set_indices],
        _max_difference_at_depth(depths),
    )
    return set_indices, min_matches, keys.view(np.int64), offsets


def covering_keys(
    sets: ShingleSets, threshold: Fraction, num_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute covering LSH keys of larger, overlapping parts. Similar sets always share one (Pagh, SODA 2016).

    Tokens are hashed into enough bins that two similar sets differ in fewer than ``num_bits`` tokens in some bin.
    Each token also gets a vector of ``num_bits`` bits. A bin has one part per nonzero vector, holding the tokens
    whose vectors are not orthogonal to it. At least one vector is orthogonal to all the differing tokens, so its
    part matches. Returns the set index of each key, and the keys.
    """
    sizes = np.diff(sets.offsets)
    vectors = np.arange(1, 1 << num_bits)
    set_indices, depths = _enumerate_partitionings(sizes, threshold)
    num_bins = _max_difference_at_depth(depths) // num_bits + 1
    offsets = lengths_to_offsets(key_counts := num_bins * len(vectors))

    hash_sums = np.zeros(offsets[-1], np.uint64)
    lengths = sizes[set_indices]
    tokens = sets.hashes[expand_ranges(sets.offsets[set_indices], lengths)]
    slots = (tokens >> 1).view(np.int64) % key_counts.repeat(lengths)
    np.add.at(hash_sums, offsets[:-1].repeat(lengths) + slots, splitmix64(tokens))
    # For each vector, the Walsh-Hadamard transform gives the sum of the orthogonal tokens minus the sum of the rest.
    signed_sums = np.pad(hash_sums.reshape(-1, len(vectors)), ((0, 0), (1, 0)))
    for _ in range(num_bits):
        signed_sums = np.hstack(
            (
                signed_sums[:, ::2] + signed_sums[:, 1::2],
                signed_sums[:, ::2] - signed_sums[:, 1::2],
            )
        )
    salts = splitmix64(expand_ranges(depths << 48, key_counts).view(np.uint64))
    return set_indices.repeat(key_counts), (
        salts + (signed_sums[:, :1] - signed_sums[:, 1:]).ravel()
    ).view(np.int64)


def _enumerate_partitionings(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and depth (log2 of the number of parts) of each partitioning."""
    max_diffs = _max_symmetric_difference(sizes, threshold)
    min_depths = _partition_depth(
        _max_symmetric_difference(
            -(-sizes * threshold.numerator // threshold.denominator), threshold
        )
    )
    # A set that allows no differing tokens can only match exact duplicates.
    counts = np.where(max_diffs > 0, _partition_depth(max_diffs) - min_depths + 1, 0)
    return np.repeat(np.arange(len(sizes)), counts), expand_ranges(min_depths, counts)


def _max_difference_at_depth(depths: np.ndarray) -> np.ndarray:
    """Return the maximum number of differing tokens between two sets compared at each depth."""
    return (1 << depths) * PARTS_PER_PROBE.denominator // PARTS_PER_PROBE.numerator - 1


def _max_symmetric_difference(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of the symmetric difference between each set and any similar set."""
    return sizes * (threshold.denominator - threshold.numerator) // threshold.numerator


def _partition_depth(max_diffs: np.ndarray) -> np.ndarray:
    min_parts = -(
        -(max_diffs + 1) * PARTS_PER_PROBE.numerator // PARTS_PER_PROBE.denominator
    )
    return np.frexp(min_parts - 1)[1].astype(np.int64)


def _build_bitmap(indices: np.ndarray, width: int) -> np.ndarray:
    bits = np.zeros(-(-width // 64) * 64, bool)
    bits[indices] = True
    return np.packbits(bits).view(np.uint64)
