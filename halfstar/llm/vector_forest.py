"""A distributed k-means tree of any size, made of subtrees that are fitted, stored and searched on the executors.

Vectors of the same dimension start in one subtree. A subtree that is too large for one task is fitted on a bounded
sample, all its vectors are assigned to its leaves, and each leaf becomes a new subtree. The final subtrees are the
*shards*: they are fitted on all their vectors and stored with them. This keeps leaves small at any table size.

Each query has a search budget, its *reach*. In each subtree it selects that many leaves in best-bin-first order, and
descends into the second with half of its reach, the third with a third, and so on. It therefore probes a shard if and
only if the product of the ranks along the path is at most its reach. Each shard returns its best candidate leaves,
the candidates are merged into one ranking, and only the vectors in the top leaves are scored.

An extra coordinate gives all vectors the same norm, which reduces maximum inner product search to nearest neighbor
search (Bachrach et al., RecSys 2014).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ranges import expand_ranges, lengths_to_offsets
from halfstar.llm.arrays import splitmix64
from halfstar.llm.batches import Columns, list_array, map_groups
from halfstar.llm.kmeans_tree import KMeansTree
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import union_all
from halfstar.operators.vectors import from_list_array
from halfstar.operators.visits import colocate_in_cells
from halfstar.sources.scratch import discard, stage

VECTORS_PER_CELL = 8192
# Vectors that k-means cannot separate are hash-partitioned into this many subtrees, and a query probes all of them.
RANDOM_SPLIT_FANOUT = 16

SQUARED_NORM_SQL = "aggregate(vector, 0D, (total, x) -> total + x * x)"
PATH_TYPE = "ARRAY<STRUCT<subtree: BIGINT, leaf: INT>>"
TREES_SCHEMA = "subtree BIGINT, tree BINARY"
INDEXED_COLUMNS = ("subtree", "vec_id", "vector", "radius", "path")
INDEXED_SCHEMA = f"subtree BIGINT, vec_id BIGINT, vector ARRAY<DOUBLE>, radius DOUBLE, path {PATH_TYPE}, leaf INT"
PROBE_COLUMNS = ("subtree", "query_id", "query")
PROBES_SCHEMA = (
    "subtree BIGINT, query_id BIGINT, query ARRAY<DOUBLE>, reach BIGINT, leaf INT"
)
RANKS_SCHEMA = "query_id BIGINT, vec_id BIGINT, rank INT"
CANDIDATE_LEAVES_SCHEMA = "query_id BIGINT, subtree BIGINT, leaves ARRAY<INT>, distances ARRAY<DOUBLE>, sizes ARRAY<INT>"
SELECTED_LEAVES_SCHEMA = (
    "query_id BIGINT, subtree BIGINT, leaves ARRAY<INT>, turns ARRAY<INT>"
)


@dataclass(frozen=True)
class ForestConfig:
    """A subtree is fitted on at most ``sample_size`` vectors, and a shard holds at most ``shard_rows``."""

    sample_size: int = 32_768
    branching: int = 16
    leaf_size: int = 48
    shard_rows: int = 4096

    def __post_init__(self) -> None:
        if self.branching < 2 or not 0 < self.leaf_size < min(
            self.sample_size, self.shard_rows
        ):
            raise ValueError(
                "A node branches at least in two, and a leaf is smaller than a sample and a shard"
            )


@dataclass(frozen=True)
class Forest:
    """A vector index of routing ``levels``, each a DataFrame of ``subtree`` and ``tree``, above the ``shards``.

    ``shards`` has one row per vector, with its ``leaf`` and the ``path`` to its shard. The first row of each shard
    also stores the serialized tree.
    """

    levels: list[DataFrame]
    shards: DataFrame

    @classmethod
    def grow(cls, vectors_df: DataFrame, shape: ForestConfig) -> "Forest":
        """Build the index from a materialized DataFrame in which ``vec_id`` and ``vector`` are each unique."""
        root_df = vectors_df.selectExpr(
            "bigint(size(vector)) AS subtree", "vec_id", "vector"
        )
        radii_df = root_df.groupBy("subtree").agg(
            F.expr(f"sqrt(max({SQUARED_NORM_SQL})) AS radius")
        )
        pending_df = lookup(root_df, LookupTable.stage(radii_df, "subtree")).withColumn(
            "path", F.array().cast(PATH_TYPE)
        )
        levels, completed_dfs, temp_dfs = [], [], []
        while (oversized := _find_oversized_subtrees(pending_df, shape)).stats["rows"]:
            completed_dfs.append(lookup(pending_df, oversized, how="left_anti"))
            oversized_df = lookup(pending_df, oversized, how="inner")
            sample_key = F.expr("pmod(xxhash64(subtree, vec_id), size)")
            sample_df = oversized_df.filter(
                (sample_key < shape.sample_size) | F.expr("vec_id = first_id")
            )
            trees_df = map_groups(
                sample_df,
                "subtree",
                partial(_fit_routing_tree, shape),
                TREES_SCHEMA,
                [sample_key, "vec_id"],
            )
            levels.append(stage(trees_df).frame)
            cells_df = colocate_in_cells(
                levels[-1],
                oversized_df.select(*INDEXED_COLUMNS),
                "subtree",
                "vec_id",
                visitors_per_cell=VECTORS_PER_CELL,
            )
            assigned_df = _map_cells(
                cells_df, _assign_leaves, INDEXED_SCHEMA
            ).withColumn("path", _full_path())
            temp_dfs.append(
                pending_df := stage(_enter_child_subtree(assigned_df)).frame
            )
        final_df = union_all([*completed_dfs, pending_df])
        fit_shard = partial(_fit_shard_tree, shape)
        shards_df, _ = stage(
            map_groups(
                final_df,
                "subtree",
                fit_shard,
                f"{INDEXED_SCHEMA}, tree BINARY",
                ["vec_id"],
            ).drop("radius")
        )
        discard(*temp_dfs)
        return cls(levels, shards_df)

    def reach_needed(self, targets_df: DataFrame) -> DataFrame:
        """Add the ``subtree``, ``leaf`` and required ``reach`` to each row of ``query_id``, ``query`` and ``vec_id``.

        ``targets_df`` is broadcast, so its size must be bounded.
        """
        located_df, _ = stage(
            self.shards.select("vec_id", "subtree", "leaf", "path").join(
                F.broadcast(targets_df), "vec_id"
            )
        )
        if not self.levels:
            return located_df.withColumn("reach", F.lit(1.0))
        steps_df = located_df.select("query_id", "query", "vec_id", F.inline("path"))
        ranks_df = _map_cells(
            colocate_in_cells(union_all(self.levels), steps_df, "subtree", "query_id"),
            _rank,
            RANKS_SCHEMA,
        )
        reach_df = ranks_df.groupBy("query_id", "vec_id").agg(
            F.product("rank").alias("reach")
        )
        return stage(
            located_df.join(reach_df, ["query_id", "vec_id"], "left").fillna(
                {"reach": 1.0}
            )
        ).frame

    def best_leaves(
        self, queries_df: DataFrame, reach: int, visits: float, least_rows: int
    ) -> DataFrame:
        """Select each query's top ``visits`` leaves within ``reach``, as ``leaves`` and ``turns`` per ``subtree``.

        A query exceeds both limits if needed to cover at least ``least_rows`` vectors.
        """
        probes_df = queries_df.selectExpr(
            "bigint(size(query)) AS subtree", "query_id", "query", f"{reach}L AS reach"
        )
        for trees_df in self.levels:
            cells_df = colocate_in_cells(trees_df, probes_df, "subtree", "query_id")
            probes_df, _ = stage(
                _enter_child_subtree(
                    _map_cells(
                        cells_df, partial(_route_queries, least_rows), PROBES_SCHEMA
                    )
                )
            )
        cells_df = colocate_in_cells(
            self.shards.filter("tree IS NOT NULL").select("subtree", "tree"),
            probes_df,
            "subtree",
            "query_id",
        )
        candidates_df = _map_cells(
            cells_df,
            partial(_find_candidate_leaves, visits, least_rows),
            CANDIDATE_LEAVES_SCHEMA,
        )
        return map_groups(
            candidates_df,
            "query_id",
            partial(_merge_candidate_leaves, visits, least_rows),
            SELECTED_LEAVES_SCHEMA,
            ["subtree"],
        )


def _query_points(visitors: pa.RecordBatch) -> np.ndarray:
    queries = from_list_array(visitors["query"])
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _project_to_sphere(rows: pa.RecordBatch) -> np.ndarray:
    scaled = from_list_array(rows["vector"]) / rows["radius"][0].as_py()
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0)))
    )


def _find_oversized_subtrees(vectors_df: DataFrame, shape: ForestConfig) -> LookupTable:
    sizes_df = vectors_df.groupBy("subtree").agg(
        F.count("*").alias("size"), F.min("vec_id").alias("first_id")
    )
    return LookupTable.stage(
        sizes_df.filter(F.col("size") > shape.shard_rows), "subtree"
    )


def _full_path() -> Column:
    return F.array_append("path", F.struct("subtree", "leaf"))


def _enter_child_subtree(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "subtree", F.expr("if(leaf IS NULL, subtree, xxhash64(subtree, leaf))")
    ).drop("leaf")


def _map_cells(
    cells_df: DataFrame,
    kernel: Callable[[KMeansTree | None, pa.RecordBatch], Iterator],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each cell's tree (None if it has none) and each batch of the rows routed to that cell."""

    def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_batch = next(batches)
        tree = (
            KMeansTree.from_bytes(tree_bytes)
            if (tree_bytes := first_batch["tree"][0].as_py())
            else None
        )
        for batch in filter(
            len, chain([first_batch[1:] if tree else first_batch], batches)
        ):
            yield from kernel(tree, batch)

    return map_groups(cells_df, "cell", process_cell, schema, order=["is_visitor"])


def _fit_routing_tree(
    shape: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Fit a routing tree on a sample, sizing each leaf to fill an estimated 80% of a shard."""
    sample = pa.concat_batches(list(batches))[: shape.sample_size]
    leaf_size = max(
        shape.leaf_size,
        4 * shape.shard_rows * len(sample) // (5 * sample["size"][0].as_py()),
    )
    yield sample["subtree"][:1], [
        KMeansTree.fit(
            _project_to_sphere(sample), shape.branching, leaf_size
        ).to_bytes()
    ]


def _fit_shard_tree(
    shape: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = pa.concat_batches(list(batches))
    tree = KMeansTree.fit(
        points := _project_to_sphere(rows), shape.branching, shape.leaf_size
    )
    yield *rows.select(INDEXED_COLUMNS).columns, tree.leaves_of(points), [
        tree.to_bytes(),
        *[None] * (len(rows) - 1),
    ]


def _assign_leaves(tree: KMeansTree, rows: pa.RecordBatch) -> Iterator[Columns]:
    if len(tree.leaves) > 1:
        leaves = tree.leaves_of(_project_to_sphere(rows))
    else:
        leaves = (
            splitmix64(
                (rows["vec_id"].to_numpy() ^ rows["subtree"].to_numpy()).view(np.uint64)
            )
            % RANDOM_SPLIT_FANOUT
        )
    yield *rows.select(INDEXED_COLUMNS).columns, leaves


def _route_queries(
    least_rows: int, tree: KMeansTree | None, visitors: pa.RecordBatch
) -> Iterator[Columns]:
    """Route queries to child subtrees. If there is no tree, they are already at a shard and pass through."""
    if tree is None:
        yield *visitors.select([*PROBE_COLUMNS, "reach"]).columns, pa.nulls(
            len(visitors)
        )
        return
    for row_index, (point, reach) in enumerate(
        zip(_query_points(visitors), visitors["reach"].to_pylist())
    ):
        leaves = np.arange(RANDOM_SPLIT_FANOUT)
        child_reaches = np.full(RANDOM_SPLIT_FANOUT, reach)
        if len(tree.leaves) > 1:
            _, leaves = tree.first_bins(point, reach, least_rows)
            child_reaches = reach // np.arange(1, len(leaves) + 1)
        yield *visitors.select(PROBE_COLUMNS).take(
            np.full(len(leaves), row_index)
        ).columns, child_reaches, leaves


def _rank(tree: KMeansTree, steps: pa.RecordBatch) -> Iterator[Columns]:
    query_ids = steps["query_id"].to_pylist()
    ranks = [1] * len(steps)
    if len(tree.leaves) > 1:
        points = dict(zip(query_ids, _query_points(steps)))
        ranked_leaves = {
            query_id: [leaf for _, leaf in tree.best_bins_first(point)]
            for query_id, point in points.items()
        }
        ranks = [
            ranked_leaves[query_id].index(leaf) + 1
            for query_id, leaf in zip(query_ids, steps["leaf"].to_pylist())
        ]
    yield query_ids, steps["vec_id"], ranks


def _find_candidate_leaves(
    visits: float, least_rows: int, tree: KMeansTree | None, visitors: pa.RecordBatch
) -> Iterator[Columns]:
    if tree:
        distances, leaves = zip(
            *(
                tree.first_bins(point, visits, least_rows)
                for point in _query_points(visitors)
            )
        )
        sizes = [[tree.sizes[leaf] for leaf in query_leaves] for query_leaves in leaves]
        yield visitors["query_id"], visitors["subtree"], leaves, distances, sizes


def _merge_candidate_leaves(
    visits: float, least_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge a query's candidate leaves across shards and keep the closest.

    ``turns`` holds the minimum ``visits`` at which each leaf is both returned by its shard and selected by the query.
    """
    candidates = pa.concat_batches(list(batches))
    leaves, distances, sizes = (
        candidates[name].flatten().to_numpy()
        for name in ("leaves", "distances", "sizes")
    )
    order = np.argsort(distances, kind="stable")
    counts = candidates["leaves"].value_lengths().to_numpy()
    min_visits = np.maximum(np.argsort(order), expand_ranges(0, counts)) + 1
    selected = np.sort(
        order[
            (np.arange(len(order)) < visits)
            | (lengths_to_offsets(sizes[order])[:-1] < least_rows)
        ]
    )
    shard_indices, parent_indices = np.unique(
        np.arange(len(candidates)).repeat(counts)[selected], return_inverse=True
    )
    list_columns = (
        list_array(values[selected], parent_indices, len(shard_indices))
        for values in (leaves, min_visits)
    )
    yield *candidates.select(["query_id", "subtree"]).take(
        shard_indices
    ).columns, *list_columns
