"""Batch encoding of texts to token IDs, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.batches import binary_array, flatten_to_bytes, slice_texts

ID_TYPE = np.dtype("<u4")

REMEMBERED_WORDS = 500_000
WORDS_PER_TEXT = 128
BYTES_PER_CALL = 64 * 1024


class TextEncoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as plain text.

    A byte-level vocabulary never merges across word boundaries. For such vocabularies, each distinct word
    is encoded once and cached, which produces the same IDs several times faster.
    """

    def __init__(self, vocabulary_file: str):
        self._definition = Path(vocabulary_file).read_text(encoding="utf-8")
        self._by_word = _is_plain_byte_level(json.loads(self._definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = np.empty(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the ``len(texts) + 1`` text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._encode_each(texts.fill_null(""))
        data, text_offsets = flatten_to_bytes(texts)
        boundaries = _token_boundary_mask(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[words.indices.to_numpy()]
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Cache distinct words and return their cache indices. A full cache evicts its newer half, the rarer words."""
        if len(self._words) > REMEMBERED_WORDS:
            num_retained = REMEMBERED_WORDS // 2
            self._words, self._offsets = (
                self._words[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, offsets = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return cache_indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, concatenating those that cannot merge, and recover their offsets from token byte lengths."""
        data, word_offsets = flatten_to_bytes(words)
        split_mask = ~_token_boundary_mask(data)[word_offsets]
        split_mask[::WORDS_PER_TEXT] = True
        ids, _ = self._encode_each(
            binary_array(data, word_offsets[split_mask]).cast(pa.large_string())
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, ID_TYPE)], []
        for batch_slice in slice_texts(texts, BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), ID_TYPE))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets ``0..len(data)`` marking where the adjacent ASCII bytes guarantee a token boundary.

    A boundary is guaranteed before a space adjacent to a visible character, between a letter and a following
    non-letter, and after a single newline between visible characters.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_boundary[1:-2] |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    is_boundary[2:-1] |= (data[1:-1] == ord("\n")) & is_visible[:-2] & is_visible[2:]
    return is_boundary
