"""Vectorized tokenization of texts into word ids or word hashes."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import binary_array, flatten_to_bytes

# Lookup tables marking which byte values are word characters. Non-ASCII bytes always are.
NON_WHITESPACE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

CHUNK_BYTES = 8


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array, word_mask: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of bytes in ``word_mask``, lowercasing ASCII. Null texts have no words."""
    lowered, starts, ends, offsets = find_word_spans(texts, word_mask)
    word_data = lowered.translate(
        None, bytes(byte for byte in range(256) if not word_mask[byte])
    )
    words = binary_array(
        np.frombuffer(word_data, np.uint8), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(words.indices.to_numpy(), offsets, words.dictionary)


def hash_words(texts: pa.Array, word_mask: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word from :func:`split_words`, stable across tasks, and the per-text offsets."""
    lowered, starts, ends, offsets = find_word_spans(texts, word_mask)
    chunks_by_start = np.ndarray(
        len(lowered) + 1, "<u8", lowered + bytes(CHUNK_BYTES), strides=(1,)
    )

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the chunk at each start, shifting out bytes past the word's end and mixing in the remaining length."""
        remaining = (ends - starts).view(np.uint64)
        return splitmix64(
            splitmix64(
                chunks_by_start[starts]
                << 8 * (CHUNK_BYTES - np.minimum(remaining, CHUNK_BYTES))
            )
            + remaining
        )

    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > CHUNK_BYTES)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // CHUNK_BYTES
    word_idx = np.repeat(long_words, extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + CHUNK_BYTES * expand_ranges(1, extra_chunks),
            ends[word_idx],
        ),
    )
    return hashes, offsets


def find_word_spans(
    texts: pa.Array, word_mask: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated lowercase texts, each word's start and end offsets, and each text's first word index."""
    data, text_offsets = flatten_to_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = np.frombuffer(lowered.translate(word_mask), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return lowered, starts, ends, np.searchsorted(starts, text_offsets)
