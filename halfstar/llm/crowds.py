"""Find the few near-duplicates in a dense cluster of similar documents, such as those generated from one template.

Such documents create hot LSH buckets under regular banding, where pairwise comparison would be quadratic. Instead:

1. While comparing within buckets costs more than longer bands would, the documents are re-banded with longer bands,
   and enough additional bands to keep the false negative rate unchanged. Bucket sizes are never capped.
2. Only sketches are compared, in tiles of bounded size: b-bit signatures, and parity bitmaps that give a guaranteed
   lower bound on the symmetric difference of two sets (Sandes, Teodoro and Melo, 2020).
3. For pairs that pass both filters, a tile emits only the connected components. These *candidates* are the only
   documents whose full shingle sets need to be shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ranges import lengths_to_offsets
from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import (
    Columns,
    binary_array,
    flatten_to_bytes,
    map_batches,
    map_groups,
    split_batches,
)
from halfstar.llm.components import local_connected_components
from halfstar.llm.minhash import Banding, MinHash
from halfstar.llm.shingles import ShingleSets
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import discard, stage

# Minimum growth factor in the number of bands from one re-banding level to the next.
BAND_GROWTH = 1.15
PARITY_BITS_PER_SHINGLE = 2
WORDS_PER_STEP = 1 << 20

SKETCHES_SCHEMA = """doc_id BIGINT, component BIGINT, places DOUBLE, signature BINARY, size INT, parity BINARY,
    buckets ARRAY<BIGINT>"""
SUSPECTS_SCHEMA = "cell BIGINT, doc_id BIGINT"


def suspects(scheme: MinHash, documents: DataFrame, block_places: int) -> DataFrame:
    """Return staged candidate rows of ``cell`` and ``doc_id``. Similar sets from different components share a cell.

    ``documents`` must be staged and have ``doc_id``, ``component``, ``signature``, ``shingles`` and ``places`` (the
    document's size in slots). A cell holds at most about twice ``block_places`` slots.
    """
    banding = scheme.banding
    min_step = math.ceil(math.log(1 / BAND_GROWTH, banding.threshold))
    while True:
        sketches, stats = stage(
            map_batches(documents, partial(_compute_sketches, banding), SKETCHES_SCHEMA)
        )
        members = sketches.selectExpr(
            "* EXCEPT (buckets)", "explode(buckets) AS bucket"
        )
        layout = _layout(members, block_places)
        if (
            tiles_per_doc := layout.stats["tile_rows"] / stats["rows"]
        ) <= banding.longer(min_step).bands:
            break
        discard(sketches, layout.frame)
        # Estimate how much each extra hash per band shrinks a bucket. This heuristic only serves to skip levels.
        step = math.log(banding.bands / tiles_per_doc, min(banding.threshold**2, 0.5))
        banding = banding.longer(max(min_step, math.ceil(step)))
    candidates, _ = stage(
        map_groups(
            _tiles(members, layout),
            "tile",
            partial(_screen_candidates, scheme),
            SUSPECTS_SCHEMA,
        ).distinct()
    )
    discard(sketches, layout.frame)
    return candidates


def parity_bitmaps(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """Build a bitmap per set in which each shingle flips one bit. Return the 64-bit words and per-set offsets.

    The Hamming distance of two bitmaps never exceeds the size of their sets' symmetric difference. Bitmap lengths are
    powers of two, and XOR-folding a bitmap in half gives the same set's bitmap at half the length.
    """
    sizes = np.diff(sets.offsets)
    word_counts = 1 << np.frexp(
        np.maximum(sizes * PARITY_BITS_PER_SHINGLE - 1, 0) // 64
    )[1].astype(np.int64)
    offsets = lengths_to_offsets(word_counts)
    word_indices = np.repeat(offsets[:-1], sizes) + (sets.hashes >> 6).view(
        np.int64
    ) % np.repeat(word_counts, sizes)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (sets.hashes & 63))
    return bitmaps, offsets


def difference_lower_bounds(
    bitmaps: np.ndarray, offsets: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size of the two sets in each column of ``pairs``."""
    word_counts = np.diff(offsets)
    differences = np.empty(pairs.shape[1], np.int64)
    min_widths = word_counts[pairs].min(axis=0)
    for width in np.unique(min_widths):
        pair_indices = np.flatnonzero(min_widths == width)
        foldable = word_counts >= width
        chunk_size = max(WORDS_PER_STEP // width, 1)
        slices = bitmaps[foldable.repeat(word_counts)].reshape(-1, width)
        folded = np.bitwise_xor.reduceat(
            slices, lengths_to_offsets(word_counts[foldable] // width)[:-1]
        )
        rows = foldable.cumsum() - 1
        for chunk in np.split(
            pair_indices, range(chunk_size, len(pair_indices), chunk_size)
        ):
            left, right = folded[rows[pairs[:, chunk]]]
            differences[chunk] = np.bitwise_count(left ^ right).sum(axis=1)
    return differences


def _compute_sketches(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_batches(batches, "shingles"):
        sets = ShingleSets.read(batch["shingles"])
        buckets = pa.FixedSizeListArray.from_arrays(
            banding.keys(sets).ravel(), banding.bands
        )
        passthrough_cols = batch.select(
            ["doc_id", "component", "places", "signature"]
        ).columns
        yield *passthrough_cols, np.diff(sets.offsets), binary_array(
            *parity_bitmaps(sets)
        ), buckets


def _layout(members: DataFrame, block_places: int) -> LookupTable:
    """For each multi-component bucket, count the blocks of its ``main`` component (if it exceeds one) and of the rest."""
    sizes = members.groupBy("bucket", "component").agg(
        F.sum("places").alias("places"), F.count("*").alias("n")
    )
    buckets = sizes.groupBy("bucket").agg(
        *map(
            F.expr,
            (
                "max(struct(places, n, component)) AS largest",
                "sum(places) AS places",
                "sum(n) AS n",
            ),
        )
    )
    main_component = F.expr(f"if(largest.places > {block_places}, largest, NULL)")
    mixed_buckets = buckets.filter("largest.n < n").withColumn("main", main_component)
    layout = mixed_buckets.selectExpr(
        "bucket",
        f"ceil(nvl(main.places, 0) / {block_places}) AS main_blocks",
        f"ceil((places - nvl(main.places, 0)) / {block_places}) AS stray_blocks",
        "double(n) * stray_blocks + double(n - nvl(main.n, 0)) * main_blocks AS tile_rows",
        "main.component AS main",
    )
    return LookupTable.stage(layout, "bucket", tile_rows="coalesce(sum(tile_rows), 0)")


def _tiles(members: DataFrame, layout: LookupTable) -> DataFrame:
    """Replicate sketches into one tile per pair of blocks in a bucket, skipping pairs within its main component."""
    is_main_sql = "component <=> main"
    hash_sql = "xxhash64(bucket, doc_id)"
    replicated = lookup(members, layout, how="inner").selectExpr(
        "*",
        f"if({is_main_sql}, stray_blocks + pmod({hash_sql}, main_blocks), pmod({hash_sql}, stray_blocks)) AS own",
        f"explode(sequence(0L, stray_blocks + if({is_main_sql}, 0, main_blocks) - 1)) AS met",
    )
    tile_sql = "xxhash64(bucket, least(own, met), greatest(own, met)) AS tile"
    side_sql = "tinyint(sign(own - met)) AS side"
    return replicated.selectExpr(
        tile_sql, side_sql, "doc_id", "component", "signature", "size", "parity"
    )


def _screen_candidates(
    scheme: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit a tile's candidates. Cell IDs hash their document IDs, so a group found in many tiles is compared once."""
    rows = pa.concat_batches(list(batches))
    sides, sizes, doc_ids, components = (
        rows[name].to_numpy() for name in ("side", "size", "doc_id", "component")
    )
    pair_mask = (
        (components[:, None] != components)
        & (sides[:, None] * sides <= 0)
        & np.tri(len(rows), dtype=bool)
    )
    pairs = np.array(pair_mask.nonzero())

    signatures = (
        flatten_to_bytes(rows["signature"])[0].view(np.uint64).reshape(len(rows), -1)
    )
    pairs = pairs[
        :, scheme.estimate(*signatures.take(pairs, axis=0)) >= scheme.lowest_estimate
    ]
    if pairs.size:
        data, offsets = flatten_to_bytes(rows["parity"])
        min_diffs = difference_lower_bounds(data.view(np.uint64), offsets // 8, pairs)
        size_sums = sizes[pairs].sum(axis=0)
        pairs = pairs[
            :, scheme.reaches_threshold(size_sums - min_diffs, size_sums + min_diffs)
        ]
    if pairs.size:
        candidate_rows = np.unique(pairs)
        cell_ids = np.zeros(len(rows), np.uint64)
        roots = local_connected_components(pairs, len(rows))[candidate_rows]
        np.add.at(cell_ids, roots, splitmix64(doc_ids[candidate_rows].view(np.uint64)))
        yield cell_ids[roots].view(np.int64), doc_ids[candidate_rows]
