"""A word-level suffix array over a shard of texts, with vectorized search for many patterns at once."""

import numpy as np
import pyarrow.compute as pc

from halfstar.functions.ranges import run_start_mask
from halfstar.llm.arrays import common_prefix_lengths
from halfstar.llm.words import TokenizedTexts

# Reserved symbols: the end-of-text marker, and a pattern word that is not in the shard's vocabulary.
END, UNKNOWN, FIRST_WORD = range(3)


class SuffixIndex:
    """The sorted suffixes of a shard, supporting patterns of at most ``depth`` words.

    Patterns are passed as slices ``symbols[start:start + length]`` of the array returned by :meth:`encode`.
    """

    def __init__(self, words: TokenizedTexts, depth: int):
        self.vocabulary = words.vocabulary
        self.text_starts = words.offsets + np.arange(len(words.offsets))
        self.symbols = np.insert(words.ids + FIRST_WORD, words.offsets[1:], END)
        self.suffixes = sort_suffixes(self.symbols, depth)

    def encode(self, words: TokenizedTexts) -> np.ndarray:
        """Map the words of other texts to this shard's symbols."""
        vocab_indices = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            UNKNOWN - FIRST_WORD
        )
        return (vocab_indices.to_numpy() + FIRST_WORD)[words.ids]

    def longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each pattern's longest prefix that occurs in the shard."""
        ranks = self._bisect(symbols, starts, lengths, past_matches=False)
        neighbors = (
            self.suffixes.take(rank, mode="clip") for rank in (ranks - 1, ranks)
        )
        return np.maximum(
            *(
                common_prefix_lengths(self.symbols, suffix, symbols, starts, lengths)
                for suffix in neighbors
            )
        )

    def occurrences(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the rank of the first matching suffix and the number of matches for each pattern."""
        first_ranks = self._bisect(symbols, starts, lengths, past_matches=False)
        return (
            first_ranks,
            self._bisect(symbols, starts, lengths, past_matches=True) - first_ranks,
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.text_starts, positions, "right") - 1
        return text_indices, positions - self.text_starts[text_indices]

    def _bisect(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_matches: bool,
    ) -> np.ndarray:
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix = self.suffixes[middle]
            start = starts[active]
            length = lengths[active]
            prefix_length = common_prefix_lengths(
                self.symbols, suffix, symbols, start, length
            )
            is_smaller = self.symbols[suffix + prefix_length] < symbols.take(
                start + prefix_length, mode="clip"
            )
            go_right = np.where(prefix_length == length, past_matches, is_smaller)
            low[active[go_right]], high[active[~go_right]] = (
                middle[go_right] + 1,
                middle[~go_right],
            )
        return low


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first ``depth`` symbols, using prefix doubling on ties."""
    size = len(symbols)
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while True:
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        positions = suffixes[tied][order]
        suffixes[tied] = positions
        ranks[positions] = np.maximum.accumulate(tied * is_run_start) + 1
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        if prefix_length >= depth or not len(tied):
            return suffixes
        keys = ranks[suffixes[tied]] * (size + 1) + ranks.take(
            suffixes[tied] + prefix_length, mode="clip"
        )
        prefix_length *= 2
