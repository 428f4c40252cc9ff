"""Approximate maximum inner product search with empirically calibrated recall.

Distinct vectors are indexed in a k-means tree that scales with the table (:mod:`halfstar.llm.vector_forest`).
A sample of the queries is first answered by brute force, and the number of leaves to probe is increased until the
sample reaches the target recall. Each query is then routed only to the shards that contain its leaves. Scores are
always computed from the original vectors.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.ranges import run_offsets
from halfstar.llm.batches import Columns, broadcast, list_array, map_batches, map_groups
from halfstar.llm.vector_forest import SQUARED_NORM_SQL, Forest, ForestConfig
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import top_n_per_group
from halfstar.operators.vectors import from_list_array
from halfstar.operators.visits import colocate_in_cells
from halfstar.sources.scratch import MaterializedFrame, discard, stage

# Maximum number of scores a task holds in memory at once.
SCORES_PER_STEP = 1 << 20
WIDTH_GROWTH_FACTOR = 1.1

CANDIDATE_LISTS_SCHEMA = (
    "query_id BIGINT, scored BIGINT, ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
)
NEIGHBORS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


class SearchResult(NamedTuple):
    """Search output and statistics. ``neighbors`` has columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``reach`` is the routing width and ``visits`` the number of leaves probed per query. ``recall`` is the recall
    measured with those settings during calibration. ``rows_scored`` is the mean number of vectors scored per query.
    """

    neighbors: DataFrame
    reach: int
    visits: int
    recall: float
    rows_scored: float


@dataclass(frozen=True)
class VectorIndex:
    """Index of distinct vectors, keyed by their smallest ``vec_id``. ``copies`` lists duplicates by ``copy_id``."""

    forest: Forest
    copies: DataFrame | None

    @classmethod
    def build(cls, embeddings: DataFrame, **shape: int) -> "VectorIndex":
        """Build an index from the ``vec_id`` and ``embedding`` columns, passing ``shape`` to :class:`ForestConfig`.

        Rows are skipped if the id is null, or the vector is null, empty, zero or contains a null or non-finite
        component. Vectors of different dimensions have no inner product, so each dimension gets its own tree. Rows
        are deduplicated by id, keeping the smallest vector. Empty input produces an empty index, and other columns
        are ignored.
        """
        rows, input_stats = _deduplicate_by_id(embeddings)
        distinct, stats = stage(
            rows.groupBy("vector").agg(
                F.min("vec_id").alias("vec_id"), F.count("*").alias("n")
            )
        )
        copies = None
        if stats["rows"] < input_stats["rows"]:
            duplicates = LookupTable(distinct.filter("n > 1").drop("n"), "vector")
            matched = lookup(
                rows.withColumnRenamed("vec_id", "copy_id"), duplicates, how="inner"
            )
            copies, _ = stage(matched.filter("copy_id > vec_id").drop("vector"))
        forest = Forest.grow(distinct, ForestConfig(**shape))
        discard(rows, distinct)
        return cls(forest, copies)

    @property
    def rows(self) -> DataFrame:
        """Every indexed ``vec_id`` with its ``vector`` and its assigned ``subtree`` and ``leaf``."""
        indexed = self.forest.shards.select("vec_id", "vector", "subtree", "leaf")
        if self.copies is None:
            return indexed
        return indexed.union(
            lookup(self.copies, LookupTable(indexed, "vec_id")).select(
                "copy_id", *indexed.columns[1:]
            )
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        recall: float = 0.95,
        calibration_queries: int = 256,
    ) -> SearchResult:
        """Return up to ``count`` neighbors per query, ordered by descending score with ties broken by id.

        Queries use the same schema and validation as the indexed rows. The vector with the query's own id is
        never returned. More leaves are probed until the recall on a sample of ``calibration_queries`` queries,
        minus two standard errors, reaches ``recall``.
        """
        if count < 1 or not 0 <= recall <= 1:
            raise ValueError(
                "Ask for at least one neighbor, and for a recall from 0 to 1"
            )
        valid_queries, stats = _deduplicate_by_id(queries)
        valid_queries = valid_queries.toDF("query_id", "query")
        num_candidates = count + 1
        aliases = None
        if self.copies is not None:
            # Duplicate vectors tie on score, so only those with the smallest ids can appear in a result.
            first_copies = top_n_per_group(
                self.copies, ["vec_id"], ["copy_id"], count
            ).groupBy("vec_id")
            aliases = LookupTable.stage(
                first_copies.agg(F.collect_list("copy_id").alias("aliases")), "vec_id"
            )

        sample, _ = stage(
            valid_queries.orderBy(F.xxhash64("query_id")).limit(calibration_queries)
        )
        scan_all = partial(
            _brute_force_search,
            broadcast(queries.sparkSession, sample.toArrow()),
            num_candidates,
        )
        exact = map_batches(
            self.forest.shards.select("vec_id", "vector"),
            scan_all,
            CANDIDATE_LISTS_SCHEMA,
        )
        ground_truth = (
            _select_top_k(exact, aliases, count).groupBy("query_id", "vec_id").count()
        )
        ground_truth = self.forest.reach_needed(
            ground_truth.join(F.broadcast(sample), "query_id")
        )
        # Allocate a third of the allowed recall loss to shard routing.
        reach, _ = _calibrate_search_width(
            ground_truth.select("query_id", "reach", "count"), recall ** (1 / 3)
        )
        ranked_leaves = self.forest.best_leaves(sample, reach, math.inf, num_candidates)
        probe_ranks = ground_truth.join(ranked_leaves, ["query_id", "subtree"], "left")
        rank_sql = (
            "nvl(get(turns, int(array_position(leaves, leaf)) - 1), double('inf'))"
        )
        visits, measured_recall = _calibrate_search_width(
            probe_ranks.selectExpr("query_id", rank_sql, "count"), recall
        )

        probes, _ = stage(
            self.forest.best_leaves(valid_queries, reach, visits, num_candidates).drop(
                "turns"
            )
        )
        shards = self.forest.shards.drop("path", "tree")
        routed_queries = probes.join(valid_queries, "query_id")
        cells = colocate_in_cells(
            shards, routed_queries, "subtree", "query_id", like=probes
        )
        candidates = map_groups(
            cells,
            "cell",
            partial(_scan_shard, num_candidates),
            CANDIDATE_LISTS_SCHEMA,
            order=["is_visitor", "leaf"],
        )
        candidates, scan_stats = stage(candidates, scored="coalesce(sum(scored), 0)")
        discard(probes)
        neighbors = _select_top_k(candidates, aliases, count).selectExpr(
            "query_id", "nr AS rank", "id AS vec_id", "score"
        )
        return SearchResult(
            neighbors,
            reach,
            visits,
            measured_recall,
            scan_stats["scored"] / max(stats["rows"], 1),
        )


class _VectorShard:
    """Vectors of a single dimension held in memory by one task."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = from_list_array(rows["vector"])
        # Upper bound on the rounding error of a matrix product, per unit of query norm.
        self.slack = (
            4
            * self.vectors.shape[1]
            * np.finfo(float).eps
            * np.linalg.norm(self.vectors, axis=1).max()
        )

    def answer(self, queries: pa.RecordBatch, count: int) -> Iterator[Columns]:
        """Yield the top ``count`` vectors for each query, restricted to its ``leaves`` if that column is present."""
        step = max(SCORES_PER_STEP // len(self.ids), 1)
        for chunk in (
            queries[start : start + step] for start in range(0, len(queries), step)
        ):
            vectors = from_list_array(chunk["query"])
            has_leaves = "leaves" in chunk.schema.names
            approx_scores = (
                self._leaf_scores(vectors, chunk["leaves"])
                if has_leaves
                else vectors @ self.vectors.T
            )
            kth = max(len(self.ids) - count, 0)
            thresholds = np.partition(approx_scores, kth, axis=1)[
                :, kth
            ] - self.slack * np.linalg.norm(vectors, axis=1)
            query_idx, row_idx = np.nonzero(approx_scores > thresholds[:, None])

            # Sum in a fixed order so that a vector's score does not depend on which task computes it.
            scores = np.zeros(len(row_idx))
            for query_col, vector_col in zip(vectors.T, self.vectors.T):
                scores += query_col[query_idx] * vector_col[row_idx]
            order = np.lexsort((self.ids[row_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - query_idx.searchsorted(query_idx) < count
            ]
            lists = (
                list_array(values, query_idx[top_k], len(chunk))
                for values in (self.ids[row_idx[top_k]], scores[top_k])
            )
            yield chunk["query_id"], np.count_nonzero(
                approx_scores > -np.inf, axis=1
            ), *lists

    def _leaf_scores(self, queries: np.ndarray, leaf_lists: pa.Array) -> np.ndarray:
        """Score each query against the vectors in its leaves. The shard's rows must be sorted by leaf."""
        probed = leaf_lists.flatten().to_numpy()
        leaves = self.rows["leaf"].to_numpy()
        order = np.argsort(probed)
        probed = probed[order]
        query_idx = np.repeat(np.arange(len(queries)), leaf_lists.value_lengths())[
            order
        ]
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        for start, end in pairwise(run_offsets(probed)):
            rows = slice(*leaves.searchsorted([probed[start], probed[start] + 1]))
            scores[query_idx[start:end], rows] = (
                queries[query_idx[start:end]] @ self.vectors[rows].T
            )
        return scores


def _deduplicate_by_id(embeddings: DataFrame) -> MaterializedFrame:
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    valid = rows.filter(
        F.isnotnull("vec_id")
        & F.expr(SQUARED_NORM_SQL).between(sys.float_info.min, sys.float_info.max)
    )
    return stage(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _select_top_k(
    candidates: DataFrame, aliases: LookupTable | None, count: int
) -> DataFrame:
    """Return each query's top rows with their ``id``, rank ``nr`` and the ``vec_id`` their vector is indexed under."""
    vectors = map_groups(
        candidates.drop("scored"),
        "query_id",
        partial(_merge_candidate_lists, count + 1),
        NEIGHBORS_SCHEMA,
    )
    with_ids = vectors.withColumn("id", F.col("vec_id"))
    if aliases:
        all_ids = F.expr("explode(array_append(nvl(aliases, array()), vec_id))")
        with_ids = lookup(stage(vectors).frame, aliases).withColumn("id", all_ids)
    return top_n_per_group(
        with_ids.filter("id != query_id"), ["query_id"], [F.desc("score"), "id"], count
    )


def _merge_candidate_lists(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Merge a query's candidate lists incrementally, which avoids exploding every candidate into a row."""
    ids, scores = np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        ids = np.append(ids, batch["ids"].flatten())
        scores = np.append(scores, batch["scores"].flatten())
        top_k = np.lexsort((ids, -scores))[:count]
        ids, scores = ids[top_k], scores[top_k]
    yield np.full(len(ids), batch["query_id"][0].as_py()), ids, scores


def _calibrate_search_width(
    requirements: DataFrame, recall: float
) -> tuple[int, float]:
    """Return the search width at which the sample reaches the target recall, and the recall measured at that width.

    ``requirements`` has one row per true neighbor vector: the query id, the width required to find the vector, and
    the number of rows it represents.
    """
    query_ids, required_widths, weights = map(
        np.asarray, requirements.toArrow().columns
    )
    query_idx = np.unique(query_ids, return_inverse=True)[1]
    width = 1
    while len(query_idx):
        recalls = np.bincount(
            query_idx, weights * (required_widths <= width)
        ) / np.bincount(query_idx, weights)
        meets_target = (
            recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall
        )
        if meets_target or np.isinf(required_widths[required_widths > width]).all():
            return width, float(recalls.mean())
        width = math.ceil(width * WIDTH_GROWTH_FACTOR)
    return width, 1.0


def _brute_force_search(
    sample: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, queries in (
        (rows, queries) for rows in batches for queries in sample.value.to_batches()
    ):
        vector_dims = rows["vector"].value_lengths().to_numpy()
        query_dims = queries["query"].value_lengths().to_numpy()
        for dim in np.intersect1d(vector_dims, query_dims):
            yield from _VectorShard(rows.filter(vector_dims == dim)).answer(
                queries.filter(query_dims == dim), count
            )


def _scan_shard(count: int, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Buffer the shard's rows, which must arrive first, then stream the queries against them."""
    buffered, shard = [], None
    for batch in batches:
        if num_shard_rows := batch["is_visitor"].false_count:
            buffered.append(batch[:num_shard_rows])
        if buffered and num_shard_rows < len(batch):
            shard = shard or _VectorShard(pa.concat_batches(buffered))
            yield from shard.answer(batch[num_shard_rows:], count)
