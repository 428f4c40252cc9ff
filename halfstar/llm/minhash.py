"""b-bit MinHash sketches of word shingles (Li and König, WWW 2010)."""

import math
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import splitmix64
from halfstar.llm.shingles import ShingleSets, shingle_sets

# The bands in which two documents collide are stored as a bitmask in a single long.
MAX_BANDS = 63
# Cap the threshold so that longer bands always require more bands, which is not the case at a threshold of 1.
MAX_BANDED_THRESHOLD = 0.99


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters for finding texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A signature stores the low ``bits`` of each of the ``hashes`` minhash values. The LSH bands and the estimate
    cutoff are derived so that each has a false negative rate of at most ``miss_rate`` for a pair at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and up to 1"
            )
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "Signatures take 1, 2, 4 or 8 bits of each minimum and fill whole 64-bit words"
            )
        if not self.band_rows:
            raise ValueError(
                f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``, or 0 if there is none."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** self._bands(rows)
            for rows in range(1, self.hashes + 1)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=0,
        )

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate below which a pair is pruned, derived from the binomial CDF of its matching field count."""
        p_match = self.threshold + (1 - self.threshold) * 2**-self.bits
        n = self.hashes
        cdf = accumulate(
            math.comb(n, count) * p_match**count * (1 - p_match) ** (n - count)
            for count in range(n + 1)
        )
        return self._corrected(
            next(count for count, rate in enumerate(cdf) if rate > self.miss_rate)
        )

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return the distinct shingles of each text."""
        return shingle_sets(texts, self.shingle_words)

    def minima(self, sets: ShingleSets) -> np.ndarray:
        """Return one row of minhash values per set, mixed so that the low bits are as random as the high bits."""
        return _minima(sets, range(self.hashes))

    @property
    def banding(self) -> "Banding":
        """The LSH banding parameters used by :meth:`band_keys`."""
        threshold = min(self.threshold, MAX_BANDED_THRESHOLD)
        return Banding(
            threshold, self.miss_rate, self.band_rows, self._bands(self.band_rows)
        )

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one hash per band for each row of minhash values."""
        num_bands = self._bands(self.band_rows)
        return (
            minhashes[:, : num_bands * self.band_rows]
            .reshape(len(minhashes), num_bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of minhash values into 64-bit words."""
        fields = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(minhashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs using a popcount, corrected for random collisions."""
        diff_bits = signatures ^ other_signatures
        shift = self.bits
        while shift := shift // 2:
            diff_bits |= diff_bits >> shift
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.hashes
            - np.bitwise_count(diff_bits & low_bit_mask).sum(axis=-1, dtype=np.int64)
        )

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using integers to avoid rounding errors."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def _bands(self, rows: int) -> int:
        return min(self.hashes // rows, MAX_BANDS)

    def _corrected(self, matching_fields: np.ndarray | int) -> np.ndarray | float:
        p_collision = 2**-self.bits
        return (matching_fields / self.hashes - p_collision) / (1 - p_collision)


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` bands of ``rows`` minhash values, using hash functions starting at ``first_hash``.

    The probability that a pair of sets at the ``threshold`` shares no band is at most ``miss_rate``.
    """

    threshold: float
    miss_rate: float
    rows: int
    bands: int
    first_hash: int = 0

    def longer(self, extra_rows: int) -> "Banding":
        """Return a banding with more rows per band, new hash functions, and enough bands to preserve the miss rate."""
        rows = self.rows + extra_rows
        bands = math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**rows))
        )
        return replace(
            self,
            rows=rows,
            bands=bands,
            first_hash=self.first_hash + self.rows * (self.bands + 1),
        )

    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one hash per band for each set."""
        band_starts = range(
            self.first_hash, self.first_hash + self.rows * self.bands, self.rows
        )
        band_hashes = [
            _minima(sets, range(start, start + self.rows)).sum(axis=1)
            for start in band_starts
        ]
        return np.column_stack(band_hashes).view(np.int64)


def _minima(sets: ShingleSets, hash_indices: range) -> np.ndarray:
    non_empty = np.diff(sets.offsets) > 0
    starts = sets.offsets[:-1][non_empty]
    values = sets.hashes.astype(np.uint32)
    seeds = splitmix64(np.array(hash_indices, np.uint64) + 1)
    minhashes = np.zeros((len(non_empty), len(seeds)), np.uint64)
    permuted = np.empty_like(values)
    for column, multiplier in enumerate(seeds.astype(np.uint32) | 1):
        minhashes[non_empty, column] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return splitmix64(minhashes + seeds)
