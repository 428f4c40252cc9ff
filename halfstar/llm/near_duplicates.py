"""Cluster near-duplicate documents with MinHash LSH, without materializing all candidate pairs.

1. Sketch every document. Among documents with identical shingle sets, only the smallest id is processed further.
2. Documents that share a band key are candidates. The smallest id in a bucket is its *hub*, and all buckets
   with the same hub form a *group*, so a document is shuffled once per hub rather than once per band.
3. Split groups into blocks of bounded size. Within a block, prune and rank candidates by signature, verify
   them against the full shingle sets, and keep only the edges that merge two components.
4. A multi-block group may still contain several components. Prune members that share too few shingles with all
   other components combined, such as those that only share boilerplate. :mod:`halfstar.llm.crowds` then
   filters the remaining members with longer bands until few exact comparisons are left.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.batches import (
    Columns,
    binary_array,
    flatten_to_bytes,
    map_batches,
    map_groups,
    map_text_batches,
    split_batches,
)
from halfstar.llm.components import connected_components
from halfstar.llm.crowds import suspects
from halfstar.llm.minhash import MinHash
from halfstar.llm.sieve import bloom_filtered_lookup
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import discard, stage

# Approximate block capacity in short documents. A document takes one extra slot per SHINGLES_PER_PLACE shingles.
BLOCK_PLACES = 512
SHINGLES_PER_PLACE = 2048

SKETCHES_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, band_keys ARRAY<BIGINT>"
)
SETS_SCHEMA = "doc_id BIGINT, signature BINARY, shingles BINARY"
SHINGLES_SCHEMA = "doc_id BIGINT, component BIGINT, size BIGINT, shingle BIGINT"
LINKS_SCHEMA = "doc_id BIGINT, other_id BIGINT, estimate DOUBLE, similarity DOUBLE"


class NearDuplicateResult(NamedTuple):
    """Cluster assignments and the edges that connect each cluster.

    ``classes`` has ``doc_id``, ``n_shingles``, ``original_id``, ``component_id`` and ``kept`` for every input row.
    ``original_id`` is the smallest id with the same shingle set, and ``component_id`` is the smallest id in the
    connected component. ``links`` has enough verified pairs of originals to connect each component:
    ``doc_id``, ``other_id``, the MinHash ``estimate`` and the exact Jaccard ``similarity``.
    """

    classes: DataFrame
    links: DataFrame


def find_near_duplicates(
    documents_df: DataFrame,
    scheme: MinHash = MinHash(),
    block_places: int = BLOCK_PLACES,
) -> NearDuplicateResult:
    """Cluster rows of ``doc_id`` and ``text`` whose shingle sets are similar, directly or transitively.

    Text is split on ASCII whitespace and only A-Z is lowercased. Null or empty texts match nothing, long texts
    are not truncated, and the threshold is inclusive. Rows with the same id form one graph node, and each gets
    an output row. Rows with a null id are excluded from matching: they are kept and have no component.
    Empty input produces empty output, and other columns are ignored.
    """
    texts_df = documents_df.select("doc_id", "text")
    sketches_df = stage(
        map_text_batches(texts_df, partial(_compute_sketches, scheme), SKETCHES_SCHEMA)
    ).frame
    exact_duplicates = _find_shared_keys(
        sketches_df.filter("n_shingles > 0"), "fingerprint", "first_id"
    )
    nodes_df = lookup(sketches_df, exact_duplicates).withColumn(
        "node", F.expr("if(first_id < doc_id, first_id, doc_id)")
    )

    members_df = _group_members(nodes_df.filter("node = doc_id AND n_shingles > 0"))
    candidate_ids = LookupTable.stage(members_df.select("doc_id").distinct(), "doc_id")
    sets_df = map_text_batches(
        bloom_filtered_lookup(texts_df, candidate_ids, "left_semi"),
        partial(_compute_shingle_sets, scheme),
        SETS_SCHEMA,
    )
    sets_df = stage(sets_df.distinct()).frame

    block_counts_df = members_df.groupBy("hub").agg(
        F.ceil(F.sum("places") / block_places).alias("blocks")
    )
    large_groups = LookupTable.stage(block_counts_df.filter("blocks > 1"), "hub")
    links_df = _link_cells(scheme, sets_df, _assign_blocks(members_df, large_groups))
    roots = connected_components(
        links_df.selectExpr("doc_id AS node", "other_id AS other")
    )
    if large_groups.stats["rows"]:
        unresolved = _find_unresolved_members(
            scheme, sets_df, lookup(members_df, large_groups, how="left_semi"), roots
        )
        if (
            unresolved
            and not (
                new_links_df := _link_unresolved_members(
                    scheme, sets_df, unresolved, block_places
                )
            ).isEmpty()
        ):
            links_df = links_df.union(new_links_df)
            roots = connected_components(
                new_links_df.select("doc_id", "other_id")
                .union(roots.frame)
                .toDF("node", "other")
            )
    discard(members_df, candidate_ids.frame, sets_df)

    classes_df = lookup(nodes_df, roots).selectExpr(
        "doc_id",
        "n_shingles",
        "node AS original_id",
        "coalesce(root, node) AS component_id",
    )
    return NearDuplicateResult(
        classes_df.withColumn("kept", F.expr("doc_id <=> component_id")), links_df
    )


def remove_near_duplicates(
    documents_df: DataFrame, scheme: MinHash = MinHash()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates` with all columns, deduplicated by id and text."""
    status_df = find_near_duplicates(documents_df, scheme).classes.groupBy("doc_id")
    status_df = status_df.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    flagged_ids = LookupTable.stage(
        status_df.filter("NOT kept OR n > 1").drop("n"),
        "doc_id",
        repeated="count_if(kept)",
    )
    deduplicated_df = bloom_filtered_lookup(documents_df, flagged_ids, "left_anti")
    if flagged_ids.stats["repeated"]:
        repeated_ids = LookupTable.stage(
            flagged_ids.frame.filter("kept").select("doc_id"), "doc_id"
        )
        deduplicated_df = deduplicated_df.unionByName(
            bloom_filtered_lookup(
                documents_df, repeated_ids, "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df


def _compute_sketches(scheme: MinHash, rows: pa.RecordBatch) -> Columns:
    sets = scheme.shingle_sets(rows["text"])
    keys = scheme.band_keys(scheme.minima(sets))
    band_keys = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])
    return rows["doc_id"], np.diff(sets.offsets), sets.fingerprints(), band_keys


def _compute_shingle_sets(scheme: MinHash, rows: pa.RecordBatch) -> Columns:
    sets = scheme.shingle_sets(rows["text"])
    packed = scheme.signatures(scheme.minima(sets))
    signatures = binary_array(
        packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
    )
    return rows["doc_id"], signatures, binary_array(sets.hashes, sets.offsets)


def _find_shared_keys(
    rows: DataFrame, key: str, min_col: str = "smallest", owner: str = "doc_id"
) -> LookupTable:
    """Return the ``key`` values with more than one distinct ``owner``, with the minimum owner in ``min_col``."""
    min_max_df = rows.groupBy(key).agg(
        F.min(owner).alias(min_col), F.max(owner).alias("largest")
    )
    return LookupTable.stage(
        min_max_df.filter(f"{min_col} < largest").drop("largest"), key
    )


def _group_members(originals_df: DataFrame) -> DataFrame:
    """Group candidates by hub, with a ``bands`` bitmask of the buckets each one belongs to.

    A hub has one key per band, so two members share one of its buckets if and only if their bitmasks overlap.
    """
    band_keys_df = originals_df.selectExpr(
        "doc_id", "n_shingles", "posexplode(band_keys) AS (band, band_key)"
    )
    bucketed_df = lookup(
        band_keys_df, _find_shared_keys(band_keys_df, "band_key", "hub"), how="inner"
    )
    members_df = bucketed_df.groupBy("hub", "doc_id").agg(
        F.expr("bit_or(shiftleft(1L, band)) AS bands"),
        F.expr(f"1 + max(n_shingles) / {SHINGLES_PER_PLACE} AS places"),
    )
    return stage(members_df).frame


def _assign_blocks(members_df: DataFrame, large_groups: LookupTable) -> DataFrame:
    """Hash each member to one block of its group and replicate the hub to every block."""
    with_counts_df = lookup(members_df, large_groups).fillna(1, ["blocks"])
    block_ids_expr = "if(doc_id = hub, sequence(0L, blocks - 1), array(pmod(xxhash64(hub, doc_id), blocks)))"
    assigned_df = with_counts_df.withColumn("block", F.explode(F.expr(block_ids_expr)))
    return assigned_df.selectExpr(
        "xxhash64(hub, block) AS cell", "doc_id", "bands", "doc_id AS component"
    )


def _find_unresolved_members(
    scheme: MinHash, sets_df: DataFrame, members_df: DataFrame, roots: LookupTable
) -> LookupTable | None:
    """Return the members, if any, whose similarity upper bound still allows a match outside their ``component``.

    The intersection is at most the number of a member's shingles that occur in any other component, and the
    matching set is at least as large as the smallest set in the group that is itself still a candidate.
    """
    components_df = lookup(members_df.withColumn("node", F.col("doc_id")), roots)
    components_df = components_df.selectExpr(
        *members_df.columns, "coalesce(root, node) AS component"
    )
    multi_component_df, stats = stage(
        lookup(
            components_df,
            _find_shared_keys(components_df, "hub", owner="component"),
            how="left_semi",
        )
    )
    if not stats["rows"]:
        return None
    candidates_df = lookup(
        multi_component_df,
        _find_high_overlap_members(scheme, sets_df, multi_component_df),
        how="inner",
    )
    min_sizes = LookupTable.stage(
        candidates_df.groupBy("hub").agg(F.min("size").alias("smallest")), "hub"
    )
    min_union_size = F.expr("size + greatest(smallest - shared, 0)")
    eligible_df = lookup(candidates_df, min_sizes).filter(
        scheme.reaches_threshold(F.col("shared"), min_union_size)
    )
    unresolved = LookupTable.stage(
        eligible_df.select("doc_id", "component").distinct(), "doc_id"
    )
    return unresolved if unresolved.stats["rows"] > 1 else None


def _find_high_overlap_members(
    scheme: MinHash, sets_df: DataFrame, members_df: DataFrame
) -> LookupTable:
    """Return the members whose overlap with other components (``shared`` / ``size`` shingles) meets the threshold."""
    doc_components = LookupTable.stage(
        members_df.select("doc_id", "component").distinct(), "doc_id"
    )
    shingles_df = map_batches(
        lookup(sets_df.drop("signature"), doc_components, how="inner"),
        _explode_shingles,
        SHINGLES_SCHEMA,
    )
    shared_shingles = _find_shared_keys(shingles_df, "shingle", owner="component")
    counts_df = (
        lookup(shingles_df, shared_shingles, how="left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    # If an id has several texts, use the largest overlap and smallest size so the result remains an upper bound.
    high_overlap = counts_df.filter(
        scheme.reaches_threshold(F.col("count"), F.col("size"))
    ).groupBy("doc_id")
    table = LookupTable.stage(
        high_overlap.agg(F.max("count").alias("shared"), F.min("size").alias("size")),
        "doc_id",
    )
    discard(doc_components.frame, shared_shingles.frame)
    return table


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, "shingles"):
        data, offsets = flatten_to_bytes(batch["shingles"])
        sizes = np.diff(offsets) // 8
        row_indices = np.repeat(np.arange(len(batch)), sizes)
        yield batch["doc_id"].take(row_indices), batch["component"].take(
            row_indices
        ), sizes[row_indices], data.view(np.int64)


def _link_unresolved_members(
    scheme: MinHash, sets_df: DataFrame, unresolved: LookupTable, block_places: int
) -> DataFrame:
    slot_count = 1 + F.length("shingles") / (8 * SHINGLES_PER_PLACE)
    candidates_df, _ = stage(
        bloom_filtered_lookup(sets_df, unresolved, "inner").withColumn(
            "places", slot_count
        )
    )
    cells_df = suspects(scheme, candidates_df, block_places)
    discard(candidates_df)
    return _link_cells(
        scheme, sets_df, lookup(cells_df, unresolved).selectExpr("*", "-1L AS bands")
    )


def _link_cells(
    scheme: MinHash, sets_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    cells_df = sets_df.join(assignments_df.hint("shuffle_hash"), "doc_id")
    return stage(
        map_groups(
            cells_df,
            "cell",
            partial(_link_cell, scheme),
            LINKS_SCHEMA,
            order=["doc_id"],
        )
    ).frame


def _link_cell(scheme: MinHash, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    cell = _ComparisonCell(scheme, pa.concat_batches(list(batches)))
    if links := [
        link for row in range(1, len(cell.ids)) for link in cell.link_to_earlier(row)
    ]:
        yield list(zip(*links))


class _ComparisonCell:
    """A block of documents to compare pairwise, with their current component assignments."""

    def __init__(self, scheme: MinHash, rows: pa.RecordBatch):
        self.scheme = scheme
        self.ids = rows["doc_id"].to_numpy()
        self.bands = rows["bands"].to_numpy()
        self.components = rows["component"].to_numpy().copy()
        self.signatures = (
            flatten_to_bytes(rows["signature"])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
        )
        data, offsets = flatten_to_bytes(rows["shingles"])
        encoded = pa.array(data.view(np.uint64)).dictionary_encode()
        self.shingles = encoded.indices.to_numpy()
        self.offsets = offsets // 8
        self.sizes = np.diff(self.offsets)
        self.marks = np.zeros(len(encoded.dictionary), np.int32)

    def link_to_earlier(self, row: int) -> Iterator[tuple[int, int, float, float]]:
        """Merge a row with the components of matching earlier rows, yielding one edge per merge.

        Candidates are verified in descending order of estimate, so early merges let most of the rest be skipped.
        """
        in_other_component = self.components[:row] != self.components[row]
        candidates = np.flatnonzero(
            in_other_component & (self.bands[:row] & self.bands[row] != 0)
        )
        estimates = np.full(row, -np.inf)
        estimates[candidates] = self.scheme.estimate(
            self.signatures[candidates], self.signatures[row]
        )
        candidates = candidates[estimates[candidates] >= self.scheme.lowest_estimate]
        candidates = candidates[np.argsort(-estimates[candidates], kind="stable")]
        batch_size = 1
        self.marks[self.shingles[self.offsets[row] : self.offsets[row + 1]]] = row
        while len(candidates):
            for other, similarity in self._confirmed(row, candidates[:batch_size]):
                if self.components[other] != self.components[row]:
                    self.components[self.components == self.components[row]] = (
                        self.components[other]
                    )
                    yield self.ids[row], self.ids[other], estimates[other], similarity
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
            candidates = candidates[self.components[candidates] != self.components[row]]

    def _confirmed(
        self, row: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        sizes = self.sizes[candidates]
        is_shared = (
            self.marks[self.shingles[expand_ranges(self.offsets[candidates], sizes)]]
            == row
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = sizes + self.sizes[row] - intersection_sizes
        is_match = self.scheme.reaches_threshold(intersection_sizes, union_sizes)
        return zip(candidates[is_match], (intersection_sizes / union_sizes)[is_match])
