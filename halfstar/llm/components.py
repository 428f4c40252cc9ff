"""Distributed connected components for graphs of any size and topology.

Large-star and small-star steps (Kiveris et al., SoCC 2014) alternate until every component is a star rooted at
its smallest node. Between iterations, each task contracts its local edges, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Columns, map_batches
from halfstar.operators.lookup import LookupTable, lookup

LINKS_PER_TASK = 500_000
BATCHES_PER_CONTRACTION = 64


def connected_components(edges_df: DataFrame) -> LookupTable:
    """Map each non-root ``node`` to ``root``, the smallest node in its component.

    ``edges_df`` should be a materialized edge list with the columns ``node`` and ``other``.
    """
    edges_df = edges_df.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edge_count = edges_df.count()
    while True:
        # Larger partitions allow more local contraction, so coalesce up to the per-task edge limit.
        coalesced_df = edges_df.coalesce(1 + edge_count // LINKS_PER_TASK)
        contracted = LookupTable.stage(
            map_batches(coalesced_df, _contract_edges, "node BIGINT, root BIGINT"),
            "node",
        )
        if _is_star_forest(contracted.frame):
            return contracted
        edges_df = _small_star(_large_star(contracted.frame)).hint("rebalance", "root")
        edge_count = contracted.stats["rows"]


def local_connected_components(edges: np.ndarray, count: int) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its component. ``edges`` is a local 2 x n array."""
    roots = np.arange(count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.concat_batches(batch_group)
        nodes, endpoint_indices = np.unique(
            np.append(edges["node"], edges["root"]), return_inverse=True
        )
        roots = local_connected_components(endpoint_indices.reshape(2, -1), len(nodes))
        is_non_root = roots != np.arange(len(nodes))
        yield nodes[is_non_root], nodes[roots[is_non_root]]


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (id, outgoing)")
    return (
        endpoints_df.groupBy("id")
        .agg(F.expr("max(outgoing) = 1 AND count(1) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_root_per_node(edges_df: DataFrame, key: str) -> LookupTable:
    return LookupTable.stage(
        edges_df.groupBy("node").agg(F.min("root")).toDF(key, "lowest"), key
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return lookup(edges_df, _min_root_per_node(edges_df, "root")).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup(edges_df, _min_root_per_node(edges_df, "node"))
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
