"""Split a corpus into pieces and assign each a partition key (its *route*) so that equal windows share a route.

A *window* is a substring of the minimum repeat length. Each substring of length *span* in it has an *anchor*: its
minimizer, the smallest n-gram hash. A window with an anchor that occurs only once cannot repeat, so most text is
filtered out without being shuffled. Each recurring anchor maps to a *hub*, the smallest hashed key among the texts that
contain it, and a window's route is the largest hub of its anchors. The route depends only on the window's content, yet
stays constant across a whole passage, so pieces are long and overlap little. Hashes only determine partitioning, never
what is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ranges import (
    expand_ranges,
    run_start_mask,
    run_offsets,
    slice_by_size,
)
from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_to_bytes,
    map_batches,
    split_batches,
)
from halfstar.llm.induced_sort import MAX_PREFIX
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.llm.words import NON_WHITESPACE_MASK, hash_words
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import discard, stage

# Hashing makes many passes over a batch, so the batch should fit in the CPU cache.
HASH_BATCH_BYTES = 128 * 1024
# Maximum number of windows per piece, as a multiple of the window width.
PIECE_WIDTHS = 16
NO_ROUTE = np.iinfo(np.int64).max

ANCHORS_SCHEMA = (
    "doc BIGINT, variant BIGINT, rule TINYINT, anchor BIGINT, start INT, end INT"
)
PIECES_SCHEMA = "doc BIGINT, variant BIGINT, owner BIGINT, rule TINYINT, offset INT, route BIGINT, piece BINARY, text BINARY"


@dataclass(frozen=True)
class RepeatRule:
    """Defines a repeat as ``width`` bytes or words that also occur elsewhere, optionally only in another document."""

    width: int
    in_words: bool = False
    across_documents: bool = False

    def __post_init__(self) -> None:
        if not 2 <= self.width <= MAX_PREFIX:
            raise ValueError(
                f"The minimum length of a repeat lies between 2 and {MAX_PREFIX}"
            )

    @property
    def symbol(self) -> type:
        """The NumPy dtype of one symbol. Words are stored as 64-bit hashes."""
        return np.uint64 if self.in_words else np.uint8


@dataclass(frozen=True)
class RoutingConfig:
    """Settings for splitting texts: documents at ``depth`` 0, and excerpts of sorted runs to merge at greater depths.

    Excerpt anchors are hashes of whole windows. At depth 2 each window is its own piece, so no further merge is needed.
    """

    rules: tuple[RepeatRule, ...]
    depth: int = 0

    @property
    def is_last(self) -> bool:
        """Whether this is the final recursion level, where equal windows become equal pieces."""
        return self.depth == 2

    def gram_and_span(self, rule: RepeatRule) -> tuple[int, int]:
        """Return the n-gram and span lengths. N-grams of a third of a window leave no gaps between anchors."""
        gram_length = max(rule.width // 3, 1)
        return (
            (rule.width, rule.width)
            if self.depth
            else (gram_length, max(2 * gram_length - 1, 2))
        )

    def longest_single_run(self, rule: RepeatRule) -> int:
        """Return the longest anchor run that counts as one occurrence. A longer run may contain two equal windows."""
        gram_length, span_length = self.gram_and_span(rule)
        return min(span_length - gram_length, rule.width - span_length) + 1

    def across_documents(self) -> Column:
        """Return a boolean column that is true where the row's ``rule`` requires a match in another document."""
        return F.col("rule").isin(
            [
                rule_index
                for rule_index, rule in enumerate(self.rules)
                if rule.across_documents
            ]
        )

    def symbols(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the rule index, applicable rows, their symbols and their offsets for each batch slice and rule."""
        for batch in split_batches(batches, "text", HASH_BATCH_BYTES):
            for rule_index, rule in enumerate(self.rules):
                rule_batch = (
                    batch.filter(batch["rule"].to_numpy() == rule_index)
                    if self.depth
                    else batch
                )
                if rule.in_words and not self.depth:
                    yield rule_index, rule_batch, *hash_words(
                        rule_batch["text"], NON_WHITESPACE_MASK
                    )
                else:
                    data, offsets = flatten_to_bytes(rule_batch["text"])
                    yield rule_index, rule_batch, data.view(
                        rule.symbol
                    ), offsets // np.dtype(rule.symbol).itemsize


def routed_pieces(texts: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Return staged pieces covering every window that may repeat. ``texts`` is keyed by ``doc`` and ``variant``."""
    runs_table = _find_recurring_runs(texts, routing)
    pieces_df, _ = stage(
        map_batches(
            bloom_filtered_lookup(texts, runs_table, "inner"),
            partial(_split_into_pieces, routing),
            PIECES_SCHEMA,
        )
    )
    discard(runs_table.frame)
    return pieces_df


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, gram_length: int, span_length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of start positions whose next ``span_length`` symbols have the same minimizer (smallest n-gram hash).

    Returns each run's text index, hash, start and end. The start and end are positions in ``data``.
    """
    hashes = data.astype(np.uint64)
    for step, factor in zip(
        _doubling_steps(gram_length), splitmix64(np.arange(1, 65, dtype=np.uint64)) | 1
    ):
        hashes = hashes[:-step] * factor + hashes[step:]
    for step in _doubling_steps(span_length - gram_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    last_starts = offsets[1:] - span_length
    is_run_start = run_start_mask(hashes)
    is_run_start[offsets[:-1][offsets[:-1] <= last_starts]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(hashes))
    row_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid_runs = np.flatnonzero(bounds[:-1] <= last_starts[row_indices])
    row_indices = row_indices[valid_runs]
    starts = bounds[valid_runs]
    return (
        row_indices,
        hashes[starts].view(np.int64),
        starts,
        np.minimum(bounds[valid_runs + 1], last_starts[row_indices] + 1),
    )


def pack_range_sql(start: str, end: str) -> str:
    """Return SQL that packs a range into one BIGINT. Adding two packed ranges adds their starts and their ends."""
    return f"(shiftleft(bigint({start}), 32) + {end})"


def unpack_ranges(
    ranges: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each packed range, shifted by the offset of that row's text."""
    packed = ranges.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0))
    return (
        row_indices,
        offsets[row_indices] + (packed >> 32),
        offsets[row_indices] + (packed & 0xFFFFFFFF),
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that combine per-position values into sliding-window aggregates over ``width`` positions."""
    widths = [min(2**level, width) for level in range((width - 1).bit_length() + 1)]
    return [current - previous for previous, current in pairwise(widths)]


def _find_anchors(
    routing: RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rule_index, batch, data, offsets in routing.symbols(batches):
        row_indices, hashes, starts, ends = minimizer_runs(
            data, offsets, *routing.gram_and_span(routing.rules[rule_index])
        )
        keys = batch.select(["doc", "variant"]).take(row_indices).columns
        yield *keys, np.full(
            len(row_indices), rule_index, np.int8
        ), hashes, starts - offsets[row_indices], ends - offsets[row_indices]


def _find_recurring_runs(texts: DataFrame, routing: RoutingConfig) -> LookupTable:
    """Build a per-text lookup of the start ``ranges`` with recurring anchors, plus their ``hubs`` and ``rules``.

    Texts without a recurring anchor are omitted.
    """
    anchors_df, _ = stage(
        map_batches(texts, partial(_find_anchors, routing), ANCHORS_SCHEMA)
    )
    max_run_lengths = F.lit(list(map(routing.longest_single_run, routing.rules)))
    occurrences = F.when(
        F.col("end") - F.col("start") > max_run_lengths[F.col("rule")], 2
    ).otherwise(1)
    text_key = F.xxhash64("doc", "variant", "rule")
    within_doc_occurrences = F.when(~routing.across_documents(), occurrences)
    counts_df = (
        anchors_df.groupBy("anchor")
        .agg(F.min(text_key), F.max(text_key), F.sum(within_doc_occurrences))
        .toDF("anchor", "hub", "last", "n")
    )
    recurring_anchors = LookupTable.stage(
        counts_df.filter("hub < last OR n > 1").select("anchor", "hub"), "anchor"
    )

    by_text = lookup(anchors_df, recurring_anchors, how="inner", shuffle=True).groupBy(
        "doc", "variant"
    )
    runs_df = by_text.agg(
        F.expr("sort_array(collect_set(struct(rule, start, end, hub))) AS runs")
    )

    def boundary_runs_sql(field: str, step: int, neighbor_field: str) -> str:
        neighbor = f"get(runs, no + {step})"
        return f"filter(runs, (run, no) -> NOT ({neighbor}.{neighbor_field} <=> run.{field} AND {neighbor}.hub = run.hub))"

    boundaries_df = runs_df.selectExpr(
        "*",
        f"{boundary_runs_sql('start', -1, 'end')} AS heads",
        f"{boundary_runs_sql('end', 1, 'start')} AS tails",
    )
    ranges_expr = f"zip_with(heads.start, tails.end, (start, end) -> {pack_range_sql('start', 'end')}) AS ranges"
    merged_df = boundaries_df.selectExpr(
        "doc", "variant", ranges_expr, "heads.hub AS hubs", "heads.rule AS rules"
    )
    runs_table = LookupTable.stage(merged_df, "doc", "variant")
    discard(anchors_df, recurring_anchors.frame)
    return runs_table


def _split_into_pieces(
    routing: RoutingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rule_index, batch, data, offsets in routing.symbols(batches):
        rule, rule_mask = (
            routing.rules[rule_index],
            batch["rules"].flatten().to_numpy() == rule_index,
        )
        _, starts, ends = (
            values[rule_mask] for values in unpack_ranges(batch["ranges"], offsets)
        )
        routes = np.full(len(data), NO_ROUTE)
        routes[expand_ranges(starts, ends - starts)] = np.repeat(
            batch["hubs"].flatten().to_numpy()[rule_mask], ends - starts
        )
        for step in _doubling_steps(rule.width - routing.gram_and_span(rule)[1] + 1):
            routes = np.maximum(routes[:-step], routes[step:])
        bounds = run_offsets(routes)
        routed_runs = np.flatnonzero(routes[bounds[:-1]] != NO_ROUTE)

        max_windows = 1 if routing.is_last else PIECE_WIDTHS * rule.width
        piece_counts = -(-np.diff(bounds)[routed_runs] // max_windows)
        piece_starts = np.repeat(
            bounds[routed_runs], piece_counts
        ) + max_windows * expand_ranges(0, piece_counts)
        piece_ends = (
            np.minimum(
                piece_starts + max_windows,
                np.repeat(bounds[routed_runs + 1], piece_counts),
            )
            + rule.width
            - 1
        )
        for chunk in slice_by_size(
            (piece_ends - piece_starts) * data.itemsize, SLICE_BYTES
        ):
            starts, row_indices = (
                piece_starts[chunk],
                offsets.searchsorted(piece_starts[chunk], "right") - 1,
            )
            pieces = [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), piece_ends[chunk].tolist())
            ]
            keys = *batch.select(["doc", "variant", "owner"]).take(
                row_indices
            ).columns, np.full(len(pieces), rule_index, np.int8)
            digests = [xxhash.xxh3_128_digest(piece, rule_index) for piece in pieces]
            yield *keys, starts - offsets[row_indices], routes[starts], digests, pieces
