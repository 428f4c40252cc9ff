"""Exact substring deduplication with suffix arrays: remove every long byte string that occurs more than once.

A single suffix array over the corpus would run as one task, so the corpus is sharded with equal windows co-located:

1. Text that may repeat is split into pieces, each with a route as partition key (:mod:`halfstar.llm.repeat_routes`).
2. Equal pieces are deduplicated and sent to their shard once, with a copy count. Each shard is suffix-sorted in
   external memory. Common prefix lengths and copy counts alone determine which windows repeat
   (:mod:`halfstar.llm.repeat_shards`).
3. A skewed route that is too large for one shard is salted across several. Each shard reduces its sorted run to the
   distinct windows, and the runs are merged by applying the same steps recursively, which splits them into many small
   routes.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.names import unique_column_name
from halfstar.functions.ranges import lengths_to_offsets
from halfstar.llm.arrays import merge_ranges
from halfstar.llm.batches import (
    Columns,
    binary_array,
    iter_groups,
    flatten_to_bytes,
    list_array,
    map_batches,
    with_computed_columns,
)
from halfstar.llm.external import Workspace
from halfstar.llm.repeat_routes import (
    RoutingConfig,
    RepeatRule,
    pack_range_sql,
    routed_pieces,
    unpack_ranges,
)
from halfstar.llm.repeat_shards import FINDINGS_SCHEMA, SuffixShard
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.session import choose_task_count
from halfstar.sources.scratch import discard, stage

SHARD_BYTES = 4 * 1024 * 1024
MEMORY_BYTES = 8 * 1024 * 1024
# A route is salted if it exceeds the mean task size, clamped to these fractions of the shard size.
ROUTE_SHARES = (1 / 8, 1 / 2)

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    shared_words: int | None = None,
    shard_bytes: int = SHARD_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Remove duplicated substrings of at least ``min_bytes`` from rows with ``doc_id`` and ``text`` columns.

    Adds ``removed_spans`` (maximal ranges of duplicated UTF-8 bytes, end exclusive) and ``kept`` (the remaining bytes,
    which may be cut mid-character). Every occurrence is removed, including overlapping ones in the same text.
    Matches never cross document boundaries. ``memory_bytes`` limits each array and queue used to sort a shard.

    A quoted passage of short words may be shorter than ``min_bytes``. If ``shared_words`` is set, the same pass also
    adds ``shared_spans``: the maximal ranges, in word offsets, covered by passages of that many words that also occur
    in another document. Words are split on ASCII whitespace, with A-Z lowercased. These spans are not removed.

    Null and empty texts have no kept bytes and no spans, and long texts are never truncated. Each row is a separate
    document even if its id is null or duplicated, so duplicate rows match each other and are all removed; they count
    as one document only for ``shared_spans``. Empty input gives empty output. Other columns are preserved unless
    their name collides with an output column.
    """
    rules = {"removed_spans": RepeatRule(min_bytes)}
    if shared_words is not None:
        rules["shared_spans"] = RepeatRule(
            shared_words, in_words=True, across_documents=True
        )
    texts = documents.select(*_row_keys("doc", "variant"), "text").withColumn(
        "owner", F.xxhash64("doc", "variant")
    )
    repeats_df = _find_repeated_windows(
        texts, RoutingConfig(tuple(rules.values())), shard_bytes, memory_bytes
    )

    doc_col, variant_col, *range_cols = (
        unique_column_name(documents, name) for name in ("doc", "variant", *rules)
    )
    ranges_by_rule = (
        F.collect_set(F.when(F.col("rule") == rule_index, F.col("range")))
        for rule_index in range(len(rules))
    )
    ranges_df = (
        repeats_df.groupBy("doc", "variant")
        .agg(*ranges_by_rule)
        .toDF(doc_col, variant_col, *range_cols)
    )
    ranges_by_text = LookupTable.stage(ranges_df, doc_col, variant_col)
    discard(repeats_df)
    joined_df = bloom_filtered_lookup(
        documents.select("*", *_row_keys(doc_col, variant_col)), ranges_by_text
    )
    schema = ", ".join([*(f"{name} {SPANS_TYPE}" for name in rules), "kept BINARY"])
    remove_spans = partial(_remove_spans, [rule.width for rule in rules.values()])
    return with_computed_columns(
        joined_df, "text", remove_spans, schema, also=range_cols
    ).drop(doc_col, variant_col, *range_cols)


def _row_keys(doc_col: str, variant_col: str) -> list[Column]:
    """Return join key columns that distinguish texts even when ids are null or duplicated."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.hash("text")).alias(doc_col),
        F.xxhash64("text").alias(variant_col),
    ]


def _find_repeated_windows(
    texts: DataFrame, routing: RoutingConfig, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    """Return staged rows of ``doc``, ``variant``, ``rule`` and a packed ``range`` of repeated window starts."""
    pieces_df = routed_pieces(texts, routing)
    findings_df, excerpt_count = _sort_shards(
        pieces_df, routing, shard_bytes, memory_bytes
    )
    repeated_df = findings_df.filter("excerpt IS NULL").selectExpr(
        "piece", f"{pack_range_sql('start', 'end')} AS range"
    )
    intermediate_dfs = [pieces_df, findings_df]
    if excerpt_count:
        key_exprs = "xxhash64(piece, start) AS doc", "xxhash64(start, piece) AS variant"
        excerpts_df = findings_df.filter("excerpt IS NOT NULL").selectExpr(
            *key_exprs, "*", "excerpt AS text"
        )
        merge_args = excerpts_df.select(
            "doc", "variant", "owner", "rule", "text"
        ), replace(routing, depth=routing.depth + 1)
        intermediate_dfs.append(
            merged_df := _find_repeated_windows(*merge_args, shard_bytes, memory_bytes)
        )
        cross_shard_df = merged_df.join(
            excerpts_df.select("doc", "variant", "piece", "start"), ["doc", "variant"]
        )
        repeated_df = repeated_df.union(
            cross_shard_df.selectExpr(
                "piece", f"range + {pack_range_sql('start', 'start')}"
            )
        )

    ranges_by_piece = LookupTable.stage(
        repeated_df.groupBy("piece").agg(F.collect_set("range").alias("ranges")),
        "piece",
    )
    matched_df = lookup(
        pieces_df.select("doc", "variant", "rule", "offset", "piece"),
        ranges_by_piece,
        how="inner",
        shuffle=True,
    )
    shifted_range_expr = f"explode(transform(ranges, range -> range + {pack_range_sql('offset', 'offset')})) AS range"
    result_df, _ = stage(
        matched_df.selectExpr("doc", "variant", "rule", shifted_range_expr)
    )
    discard(*intermediate_dfs, ranges_by_piece.frame)
    return result_df


def _sort_shards(
    pieces_df: DataFrame, routing: RoutingConfig, shard_bytes: int, memory_bytes: int
) -> tuple[DataFrame, int]:
    """Return the staged findings of all shards and their excerpt count. For shard sizing, a word counts as one byte."""
    cross_doc_copies = F.when(
        routing.across_documents(), F.expr("if(min(owner) < max(owner), 2, 1)")
    )
    copies = F.coalesce(cross_doc_copies, F.count("*")).alias("copies")
    symbol_bytes = F.array(
        *(F.lit(np.dtype(rule.symbol).itemsize) for rule in routing.rules)
    )[F.col("rule")]
    distinct_df = pieces_df.groupBy("rule", "route", "piece", "text").agg(
        copies, F.min("owner").alias("owner")
    )
    sized_df = distinct_df.withColumn(
        "size", (F.length("text") / symbol_bytes).cast("long")
    )
    distinct_df, stats = stage(sized_df, symbols="coalesce(sum(size), 0)")

    mean_task_size = stats["symbols"] / choose_task_count(pieces_df.sparkSession)
    skew_threshold = shard_bytes * float(
        np.clip(mean_task_size / shard_bytes, *ROUTE_SHARES)
    )
    salt_counts_df = distinct_df.groupBy("route").agg(
        F.ceil(F.sum("size") / skew_threshold).alias("ways")
    )
    salted_df = lookup(
        distinct_df, LookupTable.stage(salt_counts_df.filter("ways > 1"), "route")
    )
    salted_df = salted_df.withColumn(
        "is_spread", F.isnotnull("ways") & F.lit(not routing.is_last)
    )
    shard_count = max(
        -(-stats["symbols"] // shard_bytes),
        pieces_df.sparkSession.sparkContext.defaultParallelism,
    )
    shards_df = salted_df.repartition(
        shard_count, "route", F.pmod(F.hash("piece"), "ways")
    )
    shards_df = shards_df.sortWithinPartitions("rule", "piece")
    search_shard = partial(_search_shard, routing.rules, memory_bytes)
    findings_df, stats = stage(
        map_batches(shards_df, search_shard, FINDINGS_SCHEMA), offers="count(excerpt)"
    )
    discard(distinct_df)
    return findings_df, stats["offers"]


def _search_shard(
    rules: tuple[RepeatRule, ...], memory_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rule_index, rule_batches in iter_groups(batches, "rule"):
        yield from SuffixShard(
            rule_index, rules[rule_index], rule_batches, Workspace(memory_bytes)
        ).findings()


def _remove_spans(widths: list[int], texts: pa.Array, *ranges: pa.Array) -> Columns:
    """Return the spans covered by each rule's windows, followed by the texts with the first rule's spans removed."""
    data, offsets = flatten_to_bytes(texts)
    # Leave a gap after each text so that ranges from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    spans = []
    for width, rule_ranges in zip(widths, ranges):
        _, starts, ends = unpack_ranges(rule_ranges, padded_offsets)
        starts, ends = merge_ranges(starts, ends + width - 1)
        row_indices = np.searchsorted(padded_offsets, starts, "right") - 1
        spans.append(
            (
                row_indices,
                starts - padded_offsets[row_indices],
                ends - padded_offsets[row_indices],
            )
        )

    row_indices, starts, ends = spans[0]
    boundaries = np.concatenate(
        (
            [0],
            np.column_stack(
                (starts + offsets[row_indices], ends + offsets[row_indices])
            ).ravel(),
            [len(data)],
        )
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(row_indices, np.arange(len(offsets)))
    ]
    span_columns = (
        list_array(
            pa.StructArray.from_arrays(span, ["start", "end"]), row_indices, len(texts)
        )
        for row_indices, *span in spans
    )
    return *span_columns, binary_array(data[keep_mask], offsets - removed_before)
