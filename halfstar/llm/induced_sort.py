"""Build suffix and LCP arrays by external-memory induced sorting (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (``rising``) if it is smaller than the next suffix and *L-type* (``falling``) otherwise. An
*LMS* suffix (``valleys``) is an S-type suffix preceded by an L-type one. The LMS substrings (``stretches``) between
them are sorted and named by rank, and the reduced string of names, at most half as long, is sorted recursively.
An upward sweep then induces the L-type suffixes from the LMS suffixes, and a downward sweep induces the S-type from
the L-type. Each sweep drains a priority queue whose items hold a suffix's first symbol, its successor's rank, its
position and its longest common prefix (LCP) with its neighbor.

The queues spill sorted runs to disk, and the text and per-position arrays are memory-mapped when large.
The recursion stops once the reduced string fits in memory, where it is sorted by prefix doubling.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.functions.ranges import (
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    run_offsets,
)
from halfstar.llm.arrays import common_prefix_lengths
from halfstar.llm.batches import binary_array, flatten_to_bytes
from halfstar.llm.external import SpillQueue, Workspace

# Queue keys pack (bucket, rank), where bucket = 2 * symbol + is_seed. Values pack (position, LCP).
RANK_BITS, PREFIX_BITS = 32, 16
MAX_SYMBOLS = 2**31 - 1
MAX_PREFIX = 2**PREFIX_BITS - 2
NOWHERE = 2**62

LOOKAHEAD = range(512, 32_768)
MIN_STRINGS_PER_READ = 256
# A prefix-doubling sort key packs two ranks and a position into one int64.
DOUBLED_BITS, DOUBLED_KEY_BYTES = 21, 8


class AdjacentSuffixes(NamedTuple):
    """A block of sorted suffixes, each with the next suffix in sort order and the LCP length of the pair."""

    positions: np.ndarray
    followers: np.ndarray
    shared: np.ndarray


class _PoppedBatch(NamedTuple):
    buckets: np.ndarray
    positions: np.ndarray
    shared: np.ndarray
    targets: np.ndarray


def descending_suffixes(
    text: np.ndarray, max_lcp: int, workspace: Workspace, alphabet_size: int = 256
) -> Iterator[AdjacentSuffixes]:
    """Yield all suffixes in descending order, in blocks, with LCP lengths capped at ``max_lcp``.

    The smallest suffix is paired with itself and has an LCP of 0.
    """
    if len(text) > MAX_SYMBOLS or max_lcp > MAX_PREFIX:
        raise ValueError(
            f"A text has at most {MAX_SYMBOLS} symbols, and prefixes are counted up to {MAX_PREFIX}"
        )
    if not len(text):
        return
    level = _RecursionLevel(text, alphabet_size, max_lcp, workspace)
    upward_queue = SpillQueue(workspace)
    downward_queue = SpillQueue(workspace)
    level.seed(upward_queue, level.descending_valleys(), downward=False)
    # The empty suffix sorts first and induces the suffix at the last position.
    upward_queue.push(
        _pack_queue_items(
            2 * text[-1:].astype(np.int64), 0, np.array([len(text) - 1]), 0
        )
    )
    level.seed(
        downward_queue,
        level.falling_only(level.sweep(upward_queue, downward=False)),
        downward=True,
    )
    yield from level.sweep(downward_queue, downward=True)


def _sort_by_prefix_doubling(
    names: np.ndarray, max_lcp: int, workspace: Workspace
) -> Iterator[AdjacentSuffixes]:
    """Yield a short string's suffixes in descending order, using prefix doubling (Manber and Myers, 1993)."""
    size, rank_tables = len(names), []
    ranks = np.pad(names.astype(np.int32) + 1, (0, 1))
    for width in (1 << level for level in range(DOUBLED_BITS)):
        if width <= max_lcp:
            rank_tables.append((width, ranks))
        keys = ranks[:size].astype(np.int64) << DOUBLED_BITS
        keys[: size - width] |= ranks[width:size]
        keys = np.sort(keys << DOUBLED_BITS | np.arange(size))
        order = keys & (2**DOUBLED_BITS - 1)
        is_group_start = run_start_mask(keys >> DOUBLED_BITS)
        if is_group_start.all():
            break
        ranks = np.zeros(size + 1, np.int32)
        ranks[order] = is_group_start.cumsum(dtype=np.int32)

    for end in range(size, 0, -workspace.block):
        indices = np.arange(end - 1, max(end - workspace.block, 0) - 1, -1)
        positions = order[indices]
        neighbors = order.take(indices - 1, mode="clip")
        lcp = np.zeros(len(indices), np.int64)
        for width, table in reversed(rank_tables):
            lcp += width * (
                (table.take(positions + lcp) == table.take(neighbors + lcp))
                & (indices > 0)
            )
        yield AdjacentSuffixes(positions, neighbors, np.minimum(lcp, max_lcp))


class _RecursionLevel:
    """State for one recursion level: the text, its LMS positions, and per-position suffix types and run lengths."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: Workspace
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = max_lcp
        self.workspace = workspace
        size = len(text)
        self.rising = workspace.zeros(size, bool)
        self.runs = workspace.zeros(size, np.uint16)
        self.run_behind = workspace.zeros(size, np.int32)
        run_start = 0
        for start in range(0, size, workspace.block):
            positions = np.arange(start, end := min(start + workspace.block, size))
            run_starts = np.maximum.accumulate(
                np.where(text[start:end] != text[positions - 1], positions, run_start)
            )
            self.run_behind[start:end], run_start = (
                positions - run_starts,
                run_starts[-1],
            )
        lms_positions = workspace.zeros(size // 2, np.int32)
        write_idx = size // 2
        run_end = size - 1
        for end in range(size, 0, -workspace.block):
            start = max(end - workspace.block, 0)
            positions = np.arange(start, end)
            symbols = text[start:end]
            boundaries = np.where(
                symbols != text.take(positions + 1, mode="clip"), positions, run_end
            )
            run_ends = np.minimum.accumulate(boundaries[::-1])[::-1]
            self.runs[start:end] = np.minimum(run_ends - positions + 1, max_lcp)
            self.rising[start:end] = symbols < text.take(run_ends + 1, mode="clip")
            block_lms = start + np.flatnonzero(
                self.rising[start:end]
                & (text.take(positions - 1, mode="clip") > symbols)
            )
            lms_positions[write_idx - len(block_lms) : write_idx] = block_lms
            write_idx = write_idx - len(block_lms)
            run_end = run_ends[0]
        self.valleys = lms_positions[write_idx:]

    def descending_valleys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the LMS suffixes in descending order, with their LCPs.

        Each LCP in the reduced string is converted to symbols, then extended into the next LMS substring.
        """
        if not len(self.valleys):
            return
        (names, alphabet_size), max_lcp, workspace = (
            self._name_stretches(),
            -(-self.cap // 2),
            self.workspace,
        )
        fits_in_memory = len(names) < min(
            workspace.memory_bytes // DOUBLED_KEY_BYTES, 2**DOUBLED_BITS
        )
        blocks = (
            _sort_by_prefix_doubling(names, max_lcp, workspace)
            if fits_in_memory
            else descending_suffixes(names, max_lcp, workspace, alphabet_size)
        )
        for lms_idx, neighbor_idx, reduced_lcp in blocks:
            positions = self.valleys[lms_idx].astype(np.int64)
            tails = self.valleys[lms_idx + reduced_lcp]
            neighbor_tails = self.valleys[neighbor_idx + reduced_lcp]
            base_lcp = np.minimum(tails - positions, self.cap)
            limits = np.minimum(
                self.cap - base_lcp, len(self.text) - np.maximum(tails, neighbor_tails)
            )
            yield positions, base_lcp + common_prefix_lengths(
                self.text, tails, self.text, neighbor_tails, limits
            )

    def falling_only(
        self, blocks: Iterator[AdjacentSuffixes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keep only L-type suffixes. They are contiguous per symbol, so dropping LMS suffixes preserves their LCPs."""
        for positions, _, lcp in blocks:
            l_type_idx = np.flatnonzero(~self.rising.take(positions))
            yield positions[l_type_idx], lcp[l_type_idx]

    def seed(
        self,
        queue: SpillQueue,
        blocks: Iterator[tuple[np.ndarray, np.ndarray]],
        downward: bool,
    ) -> None:
        """Enqueue the seed suffixes for a sweep. ``blocks`` must be in reverse sweep order."""
        rank = len(self.text)
        for positions, lcp in blocks:
            positions, rank = positions[::-1], rank - len(positions)
            buckets = 2 * self._symbols(positions, downward) + 1
            queue.push(
                _pack_queue_items(
                    buckets, rank + np.arange(len(positions)), positions, lcp[::-1]
                )
            )

    def sweep(self, queue: SpillQueue, downward: bool) -> Iterator[AdjacentSuffixes]:
        """Yield seed and induced suffixes in order. Each is buffered until the next one supplies their LCP."""
        position_chunks = []
        lcp_chunks = []
        num_buffered = 0
        for positions, lcp in self._induce(queue, downward):
            position_chunks.append(positions)
            lcp_chunks.append(lcp)
            if (num_buffered := num_buffered + len(positions)) > self.workspace.block:
                block = np.concatenate(position_chunks)
                yield AdjacentSuffixes(
                    block[:-1], block[1:], np.concatenate(lcp_chunks)[1:]
                )
                position_chunks = [positions[-1:]]
                lcp_chunks = [lcp[-1:]]
                num_buffered = 1
        block = np.concatenate([*position_chunks, position_chunks[-1][-1:]])
        yield AdjacentSuffixes(
            block[:-1],
            block[1:],
            np.concatenate([*lcp_chunks, np.zeros(1, np.uint16)])[1:],
        )

    def _induce(
        self, queue: SpillQueue, downward: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pop suffixes, yield each with its LCP with the previously popped one, and push their predecessors."""
        lcp_inducer = _LcpInducer(
            self.workspace.zeros(self.alphabet, np.int32), self.cap
        )
        rank = 1
        lookahead = LOOKAHEAD.start
        last_bucket = -2
        last_position = 0
        while (items := queue.peek(lookahead)).size:
            num_popped, (buckets, positions, lcp, targets) = self._safe_pop(
                items, downward
            )
            queue.pop(num_popped)

            # At the boundary between a symbol's L-type and S-type suffixes, the LCP is the shorter run of that symbol.
            prev_buckets = np.concatenate(([last_bucket], buckets[:-1]))
            (boundaries,) = (buckets != prev_buckets).nonzero()
            prev_positions = np.where(
                boundaries > 0, positions[boundaries - 1], last_position
            )
            same_symbol = buckets[boundaries] >> 1 == prev_buckets[boundaries] >> 1
            lcp[boundaries] = same_symbol * np.minimum(
                self.runs[positions[boundaries]], self.runs[prev_positions]
            )
            yield positions, lcp

            (sources,) = (targets != NOWHERE).nonzero()
            sources = sources[
                (targets[sources] >> 1).astype(self.text.dtype).argsort(kind="stable")
            ]
            targets = targets[sources]
            induced_lcp = lcp_inducer.induce(lcp, rank, sources, targets >> 1)
            queue.push(
                _pack_queue_items(
                    targets, rank + sources, positions[sources] - 1, induced_lcp
                )
            )
            rank = rank + len(positions)
            last_bucket = buckets[-1]
            last_position = positions[-1]
            lookahead = min(
                max((3 * lookahead + 2 * num_popped) // 4, LOOKAHEAD.start),
                LOOKAHEAD.stop,
            )

    def _safe_pop(self, items: np.ndarray, downward: bool) -> tuple[int, _PoppedBatch]:
        """Return how many leading items can be popped as one batch, and the suffixes they represent.

        An item is safe to pop if it sorts before everything induced by the items ahead of it.
        """
        buckets = items[0] >> RANK_BITS
        positions = items[1] >> PREFIX_BITS
        targets = self._targets(positions, buckets, downward)
        (self_inducing,) = (targets == buckets).nonzero()
        if len(self_inducing):
            self_inducing = self._unrollable(self_inducing, buckets, positions)
            run_starts = (
                positions[self_inducing] - self.run_behind[positions[self_inducing]]
            )
            targets[self_inducing] = self._targets(
                run_starts, buckets[self_inducing], downward
            )
        min_targets = np.minimum.accumulate(targets)
        num_popped = len(buckets) - np.count_nonzero(buckets[1:] > min_targets[:-1])
        # A bucket that is still receiving suffixes is not fully within the lookahead window, so defer it.
        if (
            len(self_inducing)
            and min_targets[num_popped - 1]
            in buckets[self_inducing[self_inducing < num_popped]]
        ):
            num_popped = buckets.searchsorted(min_targets[num_popped - 1])
        batch = _PoppedBatch(
            buckets[:num_popped],
            positions[:num_popped],
            items[1, :num_popped].astype(np.uint16),
            targets[:num_popped],
        )
        self_inducing = self_inducing[self_inducing < num_popped]
        return num_popped, (
            self._unroll_runs(batch, self_inducing) if len(self_inducing) else batch
        )

    def _targets(
        self, positions: np.ndarray, buckets: np.ndarray, downward: bool
    ) -> np.ndarray:
        """Return the bucket of each suffix's predecessor, or ``NOWHERE`` if this sweep does not induce it."""
        targets = 2 * self._symbols(positions - 1, downward)
        return np.where((targets >= buckets) & (positions > 0), targets, NOWHERE)

    def _unrollable(
        self, self_inducing: np.ndarray, buckets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Filter the suffixes that induce into their own bucket to those whose run can be unrolled in one step.

        The bucket must be fully within the lookahead window, its suffixes must start with runs of equal length,
        and the unrolled runs must fit in memory.
        """
        starts, ends = (
            buckets.searchsorted(buckets[self_inducing], side)
            for side in ("left", "right")
        )
        self_inducing = self_inducing[
            (ends < len(buckets))
            & (self.runs[positions[starts]] == self.runs[positions[ends - 1]])
        ]
        over_budget = self_inducing[
            self.run_behind[positions[self_inducing]].cumsum() > self.workspace.block
        ]
        return (
            self_inducing[buckets[self_inducing] < buckets[over_budget[0]]]
            if len(over_budget)
            else self_inducing
        )

    def _unroll_runs(
        self, batch: _PoppedBatch, self_inducing: np.ndarray
    ) -> _PoppedBatch:
        """Extend the batch with the suffixes in the run preceding each ``self_inducing`` suffix.

        Within a bucket, suffixes are ordered by distance from their source suffix, then by source order.
        """
        run_offset = np.zeros(len(batch.positions), np.int64)
        run_offset[self_inducing] = self.run_behind[batch.positions[self_inducing]]
        sources, steps = np.repeat(
            np.arange(len(run_offset)), run_offset + 1
        ), expand_ranges(np.zeros_like(run_offset), run_offset + 1)
        order = (batch.buckets[sources] << RANK_BITS | steps).argsort(kind="stable")
        sources, steps = sources[order], steps[order]
        buckets, positions, lcp, targets = (values[sources] for values in batch)
        positions -= steps

        (added,) = steps.nonzero()
        lcp[added] = self.runs[positions[added - 1]]
        same_step = added[steps[added] == steps[added - 1]]
        source_lcp = _range_minima(
            batch.shared, sources[same_step - 1] + 1, sources[same_step]
        )
        lcp[same_step] = np.minimum(source_lcp + steps[same_step], self.cap)
        return _PoppedBatch(
            buckets,
            positions,
            lcp,
            np.where(steps == run_offset[sources], targets, NOWHERE),
        )

    def _symbols(self, positions: np.ndarray, downward: bool) -> np.ndarray:
        """Return the symbols at ``positions``. A downward sweep is an upward sweep over the reversed alphabet."""
        symbols = self.text.take(positions).astype(np.int64)
        return self.alphabet - 1 - symbols if downward else symbols

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return each LMS substring's dense rank and the distinct count, by merging one sorted run per block."""
        workspace = self.workspace
        lms_positions = self.valleys
        dtype = np.min_scalar_type(self.alphabet).newbyteorder(">")
        strings = workspace.zeros(
            (len(self.text) + 2 * len(lms_positions)) * dtype.itemsize, np.uint8
        )
        offsets = workspace.zeros(len(lms_positions) + 1, np.int64)
        string_ids = workspace.zeros(len(lms_positions), np.int32)
        starts = np.arange(0, len(self.text), workspace.block, dtype=np.int32)
        blocks = list(
            pairwise(
                np.unique([*lms_positions.searchsorted(starts), len(lms_positions)])
            )
        )
        runs = []
        num_stored = 0
        for first, end in blocks:
            encoded = self._stretches(first, end, dtype).dictionary_encode()
            order = pc.array_sort_indices(encoded.dictionary).to_numpy()
            data, local_offsets = flatten_to_bytes(encoded.dictionary.take(order))
            indices = np.empty(len(order), np.int32)
            indices[order] = num_stored + np.arange(len(order))
            string_ids[first:end] = indices[encoded.indices.to_numpy()]
            strings[offsets[num_stored] : offsets[num_stored] + len(data)] = data
            offsets[num_stored : num_stored + len(local_offsets)] = (
                offsets[num_stored] + local_offsets
            )
            runs.append(range(num_stored, num_stored + len(order)))
            num_stored += len(order)

        ranks = workspace.zeros(num_stored, np.int32)
        alphabet_size = 0
        for indices, batch in _merge_string_runs(
            strings, offsets, runs, workspace.block // 4
        ):
            batch_ranks = pc.rank(batch, tiebreaker="dense").to_numpy()
            ranks[indices], alphabet_size = (
                alphabet_size + batch_ranks - 1,
                alphabet_size + int(batch_ranks.max()),
            )
        names = workspace.zeros(
            len(lms_positions), np.min_scalar_type(alphabet_size - 1)
        )
        for first, end in blocks:
            names[first:end] = ranks[string_ids[first:end]]
        return names, alphabet_size

    def _stretches(self, first: int, end: int, dtype: np.dtype) -> pa.Array:
        """Encode LMS substrings, including the next LMS position, as byte strings that sort like their suffixes.

        An LMS substring ends on an S-type position, so it must sort after any longer one it is a prefix of.
        Appending a maximal sentinel symbol ensures this. The last substring runs to the end of the text, which
        sorts first, so it gets no sentinel.
        """
        starts = self.valleys[first:end].astype(np.int64)
        next_starts = self.valleys[first + 1 : end + 1]
        lengths = np.append(next_starts + 2, len(self.text))[: len(starts)] - starts
        offsets = lengths_to_offsets(lengths)
        symbols = self.text.take(expand_ranges(starts, lengths), mode="clip").astype(
            dtype
        )
        symbols[offsets[1 : len(next_starts) + 1] - 1] = self.alphabet
        return binary_array(symbols, offsets)


class _LcpInducer:
    """Computes the LCPs of induced suffixes with range minimum queries.

    The LCP of two suffixes induced consecutively into the same bucket is one more than the minimum LCP between
    their sources. Only the suffix minima of earlier batches are retained, so the state size is bounded by the LCP cap.
    """

    def __init__(self, last_source: np.ndarray, max_lcp: int):
        self._last_source = last_source
        self._cap = max_lcp
        self._ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, np.uint16)

    def induce(
        self, lcp: np.ndarray, start_rank: int, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes that ``sources`` induce into the buckets for ``symbols``.

        ``sources`` are indices into a batch that begins at ``start_rank``. ``symbols`` must be sorted ascending.
        """
        values = np.concatenate((self._minima, lcp))
        history_size = len(self._minima)
        rights = sources + history_size
        group_offsets = run_offsets(symbols)
        lefts = np.empty_like(rights)
        group_starts = group_offsets[:-1]
        lefts[1:] = rights[:-1] + 1
        lefts[group_starts] = self._ranks.searchsorted(
            self._last_source[symbols[group_starts]], "right"
        )
        self._last_source[symbols[group_starts]] = (
            start_rank + sources[group_offsets[1:] - 1]
        )

        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        minima_idx = run_offsets(suffix_minima)[1:] - 1
        num_retained = minima_idx.searchsorted(history_size)
        self._ranks = np.concatenate(
            (
                self._ranks[:num_retained],
                minima_idx[num_retained:] + (start_rank - history_size),
            )
        )
        self._minima = suffix_minima[minima_idx]
        return np.minimum(_range_minima(values, lefts, rights) + 1, self._cap)


def _range_minima(
    values: np.ndarray, lefts: np.ndarray, rights: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` over each inclusive range ``[left, right]``, using a sparse table."""
    size = len(values)
    levels = np.frexp(rights - lefts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, size), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * size
    return np.minimum(
        table.take(row_offsets + lefts),
        table.take(rights + (row_offsets + 1 - (1 << levels))),
    )


def _pack_queue_items(
    buckets: np.ndarray,
    ranks: np.ndarray | int,
    positions: np.ndarray,
    lcp: np.ndarray | int,
) -> np.ndarray:
    items = np.empty((2, len(buckets)), np.int64)
    np.bitwise_or(buckets << RANK_BITS, ranks, out=items[0])
    np.bitwise_or(positions << PREFIX_BITS, lcp, out=items[1])
    return items


def _merge_string_runs(
    strings: np.ndarray, offsets: np.ndarray, runs: list[range], count: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield ``(indices, strings)`` from sorted runs in batches of about ``count``.

    Batches are not sorted internally, but every string in a batch sorts before all strings in the next.
    """
    read_size = max(count // len(runs), MIN_STRINGS_PER_READ)
    while runs:
        heads = [
            binary_array(strings, offsets[run.start : run[:read_size].stop + 1])
            for run in runs
        ]
        if last_keys := [
            head[-1].as_py() for head, run in zip(heads, runs) if len(run) > read_size
        ]:
            bound = pa.scalar(min(last_keys), pa.large_binary())
            heads = [head[: pc.less_equal(head, bound).true_count] for head in heads]
        sizes = np.array([len(head) for head in heads])
        yield expand_ranges(
            np.array([run.start for run in runs]), sizes
        ), pa.concat_arrays(heads)
        runs = [run[size:] for run, size in zip(runs, sizes) if size < len(run)]
