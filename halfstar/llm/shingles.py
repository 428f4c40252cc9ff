"""Build sets of word n-grams (shingles) for comparing texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets, run_start_mask
from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import flatten_to_bytes
from halfstar.llm.words import NON_WHITESPACE_MASK, hash_words


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes per text. The set for text ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def read(cls, serialized: pa.Array) -> "ShingleSets":
        """Deserialize a binary column in which each value holds the raw bytes of one set's hashes."""
        data, offsets = flatten_to_bytes(serialized)
        return cls(data.view(np.uint64), offsets // 8)

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def fingerprints(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or ``None`` for an empty set."""
        return [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in self.each()
        ]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text. A shorter text has one, and a text with no words none."""
    word_hashes, word_offsets = hash_words(texts, NON_WHITESPACE_MASK)
    padded_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], width), 0)
    ngram_hashes = np.zeros(max(len(padded_hashes) - width, 0), np.uint64)
    for step in range(width):
        ngram_hashes = splitmix64(
            ngram_hashes + padded_hashes[step : step + len(ngram_hashes)]
        )

    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = ngram_hashes[
        expand_ranges(
            word_offsets[:-1] + width * np.arange(len(word_counts)), shingle_counts
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return ShingleSets(
        hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]
    )
