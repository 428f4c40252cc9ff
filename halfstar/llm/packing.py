"""Pack tokenized documents into training sequences using minimum bin slack (MBS) bin packing.

Each document is split into as many full sequences as possible plus a shorter remainder. The packing
plan only needs a histogram of piece lengths, so its size is bounded regardless of corpus size. Each
piece is then assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.batches import (
    Columns,
    binary_array,
    broadcast,
    map_batches,
    split_batches,
)
from halfstar.llm.tokens import ID_TYPE, TextEncoder
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import stage

SLICE_BYTES = 2 * 1024 * 1024
ID_BYTES = ID_TYPE.itemsize

PIECES_SCHEMA = "doc_id BIGINT, doc_tokens BIGINT, start BIGINT, length BIGINT, place BIGINT, ids BINARY"


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks from ``first_rank`` (inclusive) to ``end_rank`` (exclusive).

    ``address`` is the first slot's token offset in the concatenation of all sequences. Each sequence holds
    ``abreast`` consecutive slots, after which the range continues at the same offset in the next sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    address: int
    abreast: int


def find_best_fill(length_counts: Mapping[int, int], free_space: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``free_space``, preferring long pieces.

    Solves bounded subset sum with a bitset: bit ``s`` of ``sums`` is set if the lengths seen so far can sum to ``s``.
    """
    sums, mask, history = 1, (2 << free_space) - 1, []
    for length in sorted(
        (length for length in length_counts if length <= free_space), reverse=True
    ):
        history.append((length, sums))
        remaining = min(length_counts[length], free_space // length)
        copies = 1
        while remaining:
            copies = min(copies, remaining)
            sums |= (sums << copies * length) & mask
            remaining, copies = remaining - copies, 2 * copies
        if sums >> free_space:
            break
    total, selected = sums.bit_length() - 1, Counter()
    for length, previous_sums in reversed(history):
        while not previous_sums >> total & 1:
            total -= length
            selected[length] += 1
    return selected


def plan_slots(
    length_counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Assign slots greedily: combine the longest remaining piece with its best fill and repeat while counts allow.

    Pieces that would leave more than ``max_slack`` tokens unused are concatenated last, across sequence boundaries.
    """
    remaining = Counter(length_counts)
    deferred = {}
    slots = []
    address = 0
    while remaining:
        longest = max(remaining)
        pattern = Counter([longest]) + find_best_fill(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        if capacity - sum(pattern.elements()) > max_slack:
            deferred[longest] = remaining.pop(longest)
            continue
        num_sequences = min(
            remaining[length] // copies for length, copies in pattern.items()
        )
        offset = 0
        for length, copies in pattern.items():
            rank = length_counts[length] - remaining[length]
            slots.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_sequences * copies,
                    address + offset,
                    copies,
                )
            )
            offset += copies * length
            remaining[length] -= num_sequences * copies
            if not remaining[length]:
                del remaining[length]
        address += num_sequences * capacity
    for length, count in deferred.items():
        slots.append(
            SlotRange(
                length,
                length_counts[length] - count,
                length_counts[length],
                address,
                count,
            )
        )
        address += count * length
    return slots


def pack_documents(
    documents_df: DataFrame,
    vocabulary_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text``, append ``end_id`` and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` in the document, ``length``, ``sequence_id``
    (consecutive from 0), ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit integers.
    The unused fraction of every sequence except the last is at most ``max_padding``; a piece that cannot be packed
    within that limit may be split once more. With ``max_padding=1``, only documents over the capacity are split.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Every row is packed, including
    duplicates and rows with a null id. Pieces of equal length are assigned slots in input order.
    Empty input produces empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    spark = documents_df.sparkSession
    tokenize_partition = partial(
        _tokenize_and_split,
        broadcast(spark, TextEncoder(vocabulary_file)),
        capacity,
        end_id,
    )
    pieces_df = map_batches(
        documents_df.select("doc_id", "text"), tokenize_partition, PIECES_SCHEMA
    )
    pieces_df = stage(pieces_df.withColumn("part", F.spark_partition_id())).frame

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    partition_counts = LookupTable.stage(
        pieces_df.groupBy("part", "length").count().withColumn("earlier", rank_offset),
        "part",
        "length",
    )
    length_counts = dict(
        partition_counts.frame.groupBy("length").sum("count").collect()
    )
    slots = plan_slots(length_counts, capacity, int(max_padding * capacity))
    slots = np.array(slots, np.int64).reshape(-1, len(SlotRange._fields))
    plan_df = spark.createDataFrame(pa.table(list(slots.T), names=SlotRange._fields))

    # The plan has only a few rows per possible length, so it is small enough to broadcast.
    assigned_df = (
        lookup(pieces_df, partition_counts, how="inner", even=True)
        .join(F.broadcast(plan_df), "length")
        .filter("earlier + place >= first_rank AND earlier + place < end_rank")
        .withColumn("nr", F.expr("earlier + place - first_rank"))
        .withColumn(
            "address",
            F.expr(f"address + nr DIV abreast * {capacity} + nr % abreast * length"),
        )
    )
    return _split_at_sequence_boundaries(assigned_df, capacity)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence, with ``piece_lengths`` and ``ids``.

    The ids are padded to the capacity unless their count is a power of two, which is already a usable shape.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    total_length = F.aggregate(
        "pieces.length", F.lit(0), lambda acc, length: acc + length.cast("int")
    )
    padded_length = F.when(F.bit_count(total_length) == 1, total_length).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        concatenated_ids,
        padded_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.length").alias("piece_lengths"),
        padded_ids.alias("ids"),
    )


def _tokenize_and_split(
    encoder: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield a partition's pieces, each with its rank (``place``) among the partition's pieces of the same length."""
    length_counts = np.zeros(capacity + 1, np.int64)
    for batch in split_batches(batches, "text", SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = capacity * expand_ranges(np.zeros_like(token_counts), piece_counts)
        lengths = np.minimum(token_counts[row_indices] - starts, capacity)
        batch_counts = np.bincount(lengths, minlength=len(length_counts))
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = expand_ranges(
            length_counts, batch_counts
        )
        length_counts += batch_counts
        token_bytes = binary_array(
            np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
        )
        yield batch["doc_id"].take(row_indices), token_counts[
            row_indices
        ], starts, lengths, ranks, token_bytes


def _split_at_sequence_boundaries(assigned_df: DataFrame, capacity: int) -> DataFrame:
    sequence_id_expr = f"explode(sequence(address DIV {capacity}, (address + length - 1) DIV {capacity})) AS sequence_id"
    segments_df = assigned_df.selectExpr("*", sequence_id_expr).withColumns(
        {
            "skipped": F.expr(f"greatest(sequence_id * {capacity} - address, 0)"),
            "through": F.expr(
                f"least((sequence_id + 1) * {capacity} - address, length)"
            ),
        }
    )
    return segments_df.selectExpr(
        "doc_id",
        "doc_tokens",
        "start + skipped AS start",
        "through - skipped AS length",
        "sequence_id",
        f"(address + skipped) % {capacity} AS offset",
        f"substring(ids, int(1 + {ID_BYTES} * skipped), int({ID_BYTES} * (through - skipped))) AS ids",
    )
