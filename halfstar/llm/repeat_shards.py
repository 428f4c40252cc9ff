"""Suffix-sort one shard to find its repeated windows and the windows that must be compared across shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from halfstar.functions.ranges import (
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    slice_by_size,
)
from halfstar.llm.arrays import merge_ranges
from halfstar.llm.batches import Columns, flatten_to_bytes
from halfstar.llm.external import Workspace
from halfstar.llm.induced_sort import descending_suffixes
from halfstar.llm.repeat_routes import RepeatRule

# Each row is a run of window starts in a piece. If ``excerpt`` is null the windows repeat; otherwise they are
# candidates for the cross-shard merge.
FINDINGS_SCHEMA = (
    "piece BINARY, rule TINYINT, start INT, end INT, owner BIGINT, excerpt BINARY"
)


class SuffixShard:
    """Deduplicated pieces concatenated on disk, each with its number of ``copies`` and an ``owner``.

    Suffixes with a common prefix of at least the window width are adjacent in sorted order, and form one *group* of
    equal windows. A group repeats if the copies of its windows sum to two or more. For cross-document rules, copies
    with the same owner count once.
    """

    def __init__(
        self,
        rule_no: int,
        rule: RepeatRule,
        batches: Iterator[pa.RecordBatch],
        workspace: Workspace,
    ):
        self.rule_no = rule_no
        self.rule = rule
        self.workspace = workspace
        batch_metadata = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in batches:
                columns = (
                    np.array(batch[name])
                    for name in ("size", "copies", "owner", "is_spread")
                )
                batch_metadata.append(
                    (flatten_to_bytes(batch["piece"])[0].view("V16").copy(), *columns)
                )
                yield flatten_to_bytes(batch["text"])[0].view(rule.symbol)

        self.text = workspace.spill(iter_symbols(), rule.symbol)
        self.digests, self.sizes, self.copies, self.owners, self.is_spread = map(
            np.concatenate, zip(*batch_metadata)
        )
        self.borders, self.blocks = lengths_to_offsets(self.sizes), list(
            slice_by_size(self.sizes, workspace.block)
        )

    def findings(self) -> Iterator[Columns]:
        """Yield the repeated windows and, for each salted route, the sorted run to merge across shards.

        That run has one window from each group that repeats in this shard, plus every window that does not repeat.
        Consecutive windows are written as a single excerpt, so the run is never longer than the text.
        """
        group_by_position, copy_counts, first_positions = self._sort_into_kinds()
        for block in self.blocks:
            piece_indices, positions = self._windows(block)
            group_ids = group_by_position[positions]
            is_repeated = copy_counts[group_ids] > 1
            is_spread = self.is_spread[piece_indices]
            yield self._runs(positions[is_repeated])
            yield self._runs(
                positions[is_spread & (copy_counts[group_ids] == 1)], self.owners
            )
            # A repeated window already represents multiple documents, so give it a synthetic owner distinct from all.
            yield self._runs(
                positions[
                    is_spread & is_repeated & (first_positions[group_ids] == positions)
                ],
                self.digests.view("i8")[::2],
            )

    def _sort_into_kinds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group equal windows. Return the group id at each position, and each group's copy count and first position."""
        size, width = len(self.text), self.rule.width
        # Until the sort assigns a group id, each window position holds its negated 1-based piece index.
        group_by_position, first_positions, copy_counts = (
            self.workspace.zeros(size, dtype)
            for dtype in (np.int32, np.int32, np.int64)
        )
        for block in self.blocks:
            piece_indices, positions = self._windows(block)
            group_by_position[positions] = -1 - piece_indices
        first_positions[:] = size

        encoded_text, alphabet_size = self._names()
        group_offset, last_group_id, last_owner = 0, -1, 0
        for positions, _, lcp in descending_suffixes(
            encoded_text, width, self.workspace, alphabet_size
        ):
            group_ids = group_offset + lengths_to_offsets(lcp < width)
            window_indices = np.flatnonzero(group_by_position[positions] < 0)
            group_offset = group_ids[-1]
            group_ids = group_ids[window_indices]
            positions = positions[window_indices].astype(np.int32)
            piece_indices = -1 - group_by_position[positions]
            copies, group_by_position[positions] = self.copies[piece_indices], group_ids
            if self.rule.across_documents and len(window_indices):
                owners = self.owners[piece_indices]
                copies -= (group_ids == np.append(last_group_id, group_ids[:-1])) & (
                    owners == np.append(last_owner, owners[:-1])
                )
                last_group_id = group_ids[-1]
                last_owner = owners[-1]
            np.add.at(copy_counts, group_ids, copies)
            np.minimum.at(first_positions, group_ids, positions)
        return group_by_position, copy_counts, first_positions

    def _names(self) -> tuple[np.ndarray, int]:
        """Return the text encoded over a dense alphabet, and the alphabet size. The vocabulary is held in memory."""
        if not self.rule.in_words:
            return self.text, 256
        chunks = [
            slice(self.borders[block.start], self.borders[block.stop])
            for block in self.blocks
        ]
        vocabulary = np.empty(0, np.uint64)
        for chunk in chunks:
            merged = np.sort(np.append(vocabulary, self.text[chunk]))
            vocabulary = merged[run_start_mask(merged)]
        encoded_text = self.workspace.zeros(
            len(self.text), np.min_scalar_type(len(vocabulary) - 1)
        )
        for chunk in chunks:
            encoded_text[chunk] = vocabulary.searchsorted(self.text[chunk])
        return encoded_text, len(vocabulary)

    def _windows(self, block: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece index and position of every window in a block of pieces."""
        window_counts = self.sizes[block] - self.rule.width + 1
        return np.repeat(
            np.arange(block.start, block.stop), window_counts
        ), expand_ranges(self.borders[block], window_counts)

    def _runs(self, positions: np.ndarray, owners: np.ndarray | None = None) -> Columns:
        starts, ends = merge_ranges(positions, positions + 1)
        piece_indices = self.borders.searchsorted(starts, "right") - 1
        excerpt_columns = [[None] * len(starts)] * 2
        if owners is not None:
            bounds = zip(starts.tolist(), (ends + self.rule.width - 1).tolist())
            excerpt_columns = owners[piece_indices], [
                self.text[start:end].tobytes() for start, end in bounds
            ]
        relative_bounds = (
            starts - self.borders[piece_indices],
            ends - self.borders[piece_indices],
        )
        return (
            self.digests[piece_indices].tolist(),
            np.full(len(starts), self.rule_no, np.int8),
            *relative_bounds,
            *excerpt_columns,
        )
