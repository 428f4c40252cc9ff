"""Detect benchmark contamination in training documents.

The corpus is split into shards without a shuffle, and each shard gets a word-level suffix array. Every suffix of
every item is searched in every shard for its longest verbatim match. Words are runs of letters, digits and
non-ASCII characters, with A to Z lowercased, so punctuation and formatting do not affect matching.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.names import unique_column_name
from halfstar.functions.ranges import expand_ranges
from halfstar.llm.arrays import merge_ranges
from halfstar.llm.batches import (
    Columns,
    broadcast,
    list_array,
    map_text_batches,
    with_computed_columns,
)
from halfstar.llm.suffix_index import SuffixIndex
from halfstar.llm.words import ALPHANUMERIC_MASK, split_words
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import union_all
from halfstar.sources.scratch import compute_metrics, stage

SHARD_BYTES = 4 * 1024 * 1024
# The benchmark is broadcast in blocks of about this size. Each block requires one pass over the corpus.
BLOCK_BYTES = 8 * 1024 * 1024

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
HITS_SCHEMA = f"n_words BIGINT, hit_spans {SPANS_TYPE}, item_ids ARRAY<STRING>"
MATCHES_SCHEMA = (
    "item_id STRING, item_start BIGINT, length BIGINT, doc_id BIGINT, doc_start BIGINT"
)


class BenchmarkSuffixes:
    """A block of tokenized benchmark items, with one suffix starting at each word."""

    def __init__(self, items: pa.Table):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_MASK)
        word_counts = np.diff(self.words.offsets)
        self.items = np.repeat(np.arange(len(word_counts)), word_counts)
        self.item_sizes = word_counts[self.items]
        self.lengths = self.words.offsets[self.items + 1] - np.arange(len(self.items))

    def search(self, texts: pa.Array) -> tuple[SuffixIndex, np.ndarray, np.ndarray]:
        """Return a shard's suffix index, the items encoded in its symbols, and each suffix's longest match length."""
        index = SuffixIndex(
            split_words(texts, ALPHANUMERIC_MASK), self.lengths.max(initial=1)
        )
        symbols = index.encode(self.words)
        return (
            index,
            symbols,
            index.longest_matches(symbols, np.arange(len(symbols)), self.lengths),
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a ``benchmark`` of ``item_id`` and ``text``.

    A match must span at least ``window`` words or a whole item. Adds the columns ``n_words``, ``hit_spans`` (maximal
    runs of matched words, end exclusive), ``n_hit`` (the number of matched words) and ``item_ids`` (sorted as strings).

    Null or empty texts have no words in either input, and texts of any length are searched in full. Item IDs are
    deduplicated, and a null ID becomes the empty string. Duplicate documents get the same result, an empty benchmark
    matches nothing, and empty input gives empty output. Other columns are kept unless a new column has the same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    blocks = _split_benchmark(benchmark, block_bytes)
    annotated = _with_hits(documents, text_col, _broadcast_block(blocks[0]), window)
    if len(blocks) > 1:
        annotated = _merge_remaining_blocks(
            annotated,
            documents.select(F.col(text_col).alias("text")),
            text_col,
            blocks[1:],
            window,
        )
    return annotated.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct("item_ids")),
            "n_hit": F.expr(
                "aggregate(hit_spans, 0L, (words, span) -> words + span.end - span.start)"
            ),
        }
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text"
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no hits, preserving all columns."""
    rows = documents.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return (
        find_contamination(rows, benchmark, window).filter("n_hit = 0").select("row.*")
    )


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in any document for each suffix of each item.

    Returns ``item_id``, ``item_start``, ``length``, ``doc_id`` and ``doc_start``, with offsets and lengths in words.
    Ties are broken by smallest ``doc_id`` (nulls first), then by earliest position. Suffixes whose first word is not
    in the corpus are omitted. Null, empty and duplicate rows are handled as in :func:`find_contamination`.
    """
    best_match = F.min(
        F.struct((-F.col("length")).alias("shortness"), "doc_id", "doc_start", "length")
    ).alias("best")
    block_results = []
    for suffixes in _iter_block_broadcasts(_split_benchmark(benchmark, block_bytes)):
        shard_matches = map_text_batches(
            documents.select("doc_id", "text"),
            partial(_find_matches, suffixes),
            MATCHES_SCHEMA,
            SHARD_BYTES,
        )
        block_results.append(
            stage(shard_matches.groupBy("item_id", "item_start").agg(best_match)).frame
        )
    matches = (
        union_all(block_results)
        .groupBy("item_id", "item_start")
        .agg(F.min("best").alias("best"))
    )
    return matches.select(
        "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition items into blocks. Duplicate rows share a block and count once; items sharing only an ID may not."""
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).filter("text != ''")
    total_bytes = compute_metrics(
        items, size="coalesce(sum(octet_length(text) + octet_length(item_id)), 0)"
    )["size"]
    num_blocks = 1 + total_bytes // block_bytes
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
        for block in range(num_blocks)
    ]


def _broadcast_block(block: DataFrame) -> Broadcast:
    return broadcast(block.sparkSession, BenchmarkSuffixes(block.distinct().toArrow()))


def _iter_block_broadcasts(blocks: list[DataFrame]) -> Iterator[Broadcast]:
    for block in blocks:
        suffixes = _broadcast_block(block)
        yield suffixes
        suffixes.destroy()


def _with_hits(
    documents: DataFrame, text_col: str, suffixes: Broadcast, window: int
) -> DataFrame:
    return with_computed_columns(
        documents,
        text_col,
        lambda texts: _find_hits(suffixes.value, window, texts),
        HITS_SCHEMA,
        SHARD_BYTES,
    )


def _merge_remaining_blocks(
    annotated: DataFrame,
    texts: DataFrame,
    text_col: str,
    blocks: list[DataFrame],
    window: int,
) -> DataFrame:
    """Search each block in turn, staging only the hits keyed by text hash, and merge them into ``annotated``."""
    digest_col, spans_col, items_col = (
        unique_column_name(annotated, name) for name in ("digest", "spans", "items")
    )
    block_hits = []
    for suffixes in _iter_block_broadcasts(blocks):
        hits = _with_hits(texts, "text", suffixes, window).filter("size(item_ids) > 0")
        block_hits.append(
            stage(
                hits.select(
                    F.sha2("text", 256).alias(digest_col), "hit_spans", "item_ids"
                ).distinct()
            ).frame
        )
    hits_by_digest = union_all(block_hits).groupBy(digest_col)
    hits_by_digest = hits_by_digest.agg(
        *(F.flatten(F.collect_list(name)) for name in ("hit_spans", "item_ids"))
    )
    hits_by_digest = hits_by_digest.toDF(digest_col, spans_col, items_col)
    staged, stats = stage(
        hits_by_digest,
        size=f"coalesce(sum(200 + 40 * size({spans_col}) + 16 * size({items_col})), 0)",
    )
    joined = lookup(
        annotated.withColumn(digest_col, F.sha2(text_col, 256)),
        LookupTable(staged, digest_col, size=stats["size"]),
        like=texts.select(F.sha2("text", 256).alias(digest_col)),
    )
    merged_spans_sql = f"""
        aggregate(array_sort(concat(hit_spans, coalesce({spans_col}, array()))), CAST(array() AS {SPANS_TYPE}),
            (runs, span) ->
            CASE WHEN span.start <= try_element_at(runs, -1).end
                 THEN array_append(slice(runs, 1, size(runs) - 1), named_struct(
                     'start', element_at(runs, -1).start, 'end', greatest(element_at(runs, -1).end, span.end)))
                 ELSE array_append(runs, span) END)"""
    merged_cols = {
        "hit_spans": F.expr(merged_spans_sql),
        "item_ids": F.expr(f"concat(item_ids, coalesce({items_col}, array()))"),
    }
    return joined.withColumns(merged_cols).drop(digest_col, spans_col, items_col)


def _find_hits(suffixes: BenchmarkSuffixes, window: int, texts: pa.Array) -> Columns:
    index, symbols, match_lengths = suffixes.search(texts)
    min_lengths = np.minimum(suffixes.item_sizes, window)
    matched = np.flatnonzero(match_lengths >= min_lengths)
    first_ranks, counts = index.occurrences(symbols, matched, min_lengths[matched])

    # Identical windows, within or across items, have the same occurrences, so deduplicate them before expanding.
    _, unique_indices, window_ids = np.unique(
        first_ranks * (window + 1) + min_lengths[matched],
        return_index=True,
        return_inverse=True,
    )
    hit_windows = np.repeat(np.arange(len(unique_indices)), counts[unique_indices])
    positions = index.suffixes[
        expand_ranges(first_ranks[unique_indices], counts[unique_indices])
    ]
    starts, ends = merge_ranges(
        positions, positions + min_lengths[matched[unique_indices]][hit_windows]
    )
    span_rows, span_starts = index.locate(starts)
    spans = pa.StructArray.from_arrays(
        [span_starts, span_starts + ends - starts], ["start", "end"]
    )

    text_windows = _distinct(
        pa.table({"window": hit_windows, "text": index.locate(positions)[0]})
    )
    item_windows = _distinct(
        pa.table({"window": window_ids, "item": suffixes.items[matched]})
    )
    pairs = _distinct(
        text_windows.join(item_windows, "window", use_threads=False).drop_columns(
            "window"
        )
    ).sort_by("text")
    item_ids = list_array(
        suffixes.item_ids.take(pairs["item"].to_numpy()),
        pairs["text"].to_numpy(),
        len(texts),
    )
    return (
        np.diff(index.text_starts) - 1,
        list_array(spans, span_rows, len(texts)),
        item_ids,
    )


def _find_matches(block: Broadcast, shard: pa.RecordBatch) -> Columns:
    suffixes = block.value
    shard = shard.take(
        pc.array_sort_indices(shard["doc_id"], null_placement="at_start")
    )
    index, symbols, match_lengths = suffixes.search(shard["text"])
    matched = np.flatnonzero(match_lengths)
    first_ranks, counts = index.occurrences(symbols, matched, match_lengths[matched])
    ranges, range_ids = np.unique(
        np.column_stack((first_ranks, first_ranks + counts)),
        axis=0,
        return_inverse=True,
    )
    first_positions = np.minimum.reduceat(np.append(index.suffixes, 0), ranges.ravel())[
        ::2
    ]
    rows, doc_starts = index.locate(first_positions[range_ids])
    item_starts = (suffixes.item_sizes - suffixes.lengths)[matched]
    item_ids = suffixes.item_ids.take(suffixes.items[matched])
    return (
        item_ids,
        item_starts,
        match_lengths[matched],
        shard["doc_id"].take(rows),
        doc_starts,
    )


def _distinct(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
