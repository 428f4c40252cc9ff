"""Co-clustering of users and movies that maximizes the sum of squares explained by the block means."""

import warnings
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.operators.block_matrix import TALLY, BlockMatrix, Update, Vectors
from halfstar.operators.blocks import get_user_grouping_keys
from halfstar.operators.matrix import stack_sides, with_both_ids
from halfstar.operators.vectors import compute_cluster_sums
from halfstar.session import run_concurrently
from halfstar.sources.scratch import discard, compute_metrics

# Relative improvements below this threshold are treated as floating-point noise.
CONVERGENCE_EPSILON = 1e-9


class Coclustering(NamedTuple):
    """Cluster assignments (``members``), block means (``blocks``) and the ``explained`` share of the sum of squares."""

    members: DataFrame
    blocks: DataFrame
    explained: float
    meets_target: bool


def cocluster(
    residuals: DataFrame,
    clusters: int = 8,
    tolerance: float = 0.03,
    target: float = 0.1,
    like: DataFrame | None = None,
) -> Coclustering:
    """Co-cluster the users and movies of a DataFrame with a ``residual`` column.

    Users and movies are alternately reassigned to the cluster whose block means best fit their rows
    (Banerjee et al., JMLR 2007). Reassignment never increases the squared error, so the algorithm always converges.
    It stops once the blocks explain the ``target`` share of the sum of squares and an iteration's relative
    improvement is below ``tolerance``. If the target is not reached, it runs until nothing improves and then warns.
    See :meth:`BlockMatrix.store` for ``like``.
    """
    valid_df = with_both_ids(residuals)
    cells = valid_df.groupBy(*get_user_grouping_keys(valid_df), "movie_id").agg(
        row_count(), F.sum("residual").alias("total")
    )
    stats, matrix = run_concurrently(
        residuals.sparkSession,
        [
            lambda: compute_metrics(
                valid_df, squares="coalesce(sum(residual * residual), 0D)"
            ),
            lambda: BlockMatrix.store(cells, like),
        ],
    )
    # Initialize the block means from a +1/-1 code per cluster, and assign movies to clusters by hash.
    sign_codes = (
        2
        * (
            np.arange(clusters)[:, None] >> np.arange(max(clusters - 1, 1).bit_length())
            & 1
        )
        - 1
    )
    means = (
        sign_codes
        @ sign_codes.T
        / sign_codes.shape[1]
        * np.sqrt(stats["squares"] / max(stats["rows"], 1))
        / 2
    )
    movies = F.expr(f"array(double(pmod(xxhash64(movie_id), {clusters})))")

    explained = 0.0
    should_continue = True
    stale_tables = []
    while should_continue:
        prev_explained = explained
        users, means, _ = _reassign_clusters(matrix, "user_id", movies, means.T)
        discard(*stale_tables)
        movies, means, explained = _reassign_clusters(
            matrix, "movie_id", users, means.T
        )
        meets_target = explained >= target * stats["squares"]
        stale_tables = [users.stored, movies.stored]
        should_continue = (
            explained - prev_explained
            > (tolerance if meets_target else CONVERGENCE_EPSILON) * explained
        )
    matrix.discard()

    explained_ratio = explained / stats["squares"] if stats["squares"] else 0.0
    if not meets_target:
        warnings.warn(
            f"The blocks explain only {explained_ratio:.1%} of the squares, not {target:.0%}",
            RuntimeWarning,
            2,
        )

    assignments = {
        vectors.key: _get_cluster_assignments(vectors) for vectors in (users, movies)
    }
    blocks = _compute_block_totals(movies, clusters).selectExpr(
        "other AS user_cluster",
        "cluster_no AS movie_cluster",
        "n",
        "total / n AS mean_residual",
    )
    return Coclustering(stack_sides(assignments), blocks, explained_ratio, meets_target)


def _reassign_clusters(
    matrix: BlockMatrix, key: str, fixed_vectors: Vectors | Column, means: np.ndarray
) -> tuple[Vectors, np.ndarray, float]:
    """Assign each key to the best-fitting row of ``means``.

    Return the key vectors, the updated means and the explained sum of squares. Each vector holds the key's
    cluster and row count, followed by its row counts and residual sums per cluster of the opposite side.
    """
    clusters = len(means)

    def compute_terms(
        fixed_values: np.ndarray, counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        membership_mask = np.arange(clusters)[:, None] == fixed_values[:, 0]
        return np.concatenate((membership_mask * counts, membership_mask * totals)).T

    def assign_clusters(sums: np.ndarray) -> np.ndarray:
        squared_error_deltas = sums @ np.hstack((means**2, -2 * means)).T
        return np.column_stack(
            (squared_error_deltas.argmin(axis=1), sums[:, :clusters].sum(axis=1), sums)
        )

    def sum_by_cluster(vectors: np.ndarray) -> np.ndarray:
        return compute_cluster_sums(
            vectors[:, 2:], vectors[:, 0].astype(int), clusters
        )[1]

    updated_vectors = matrix.sweep(
        key,
        fixed_vectors,
        Update(
            compute_terms,
            2 * clusters,
            assign_clusters,
            sent=1,
            kept=2,
            tally=sum_by_cluster,
        ),
    )
    new_means, explained = np.zeros_like(means), 0.0
    for block in _compute_block_totals(updated_vectors, clusters).collect():
        new_means[block.cluster_no, block.other] = block.total / block.n
        explained += block.total**2 / block.n
    return updated_vectors, new_means, explained


def _get_cluster_assignments(vectors: Vectors) -> DataFrame:
    return vectors.table().selectExpr(
        vectors.key, "bigint(vector[1]) AS n", "int(vector[0]) AS cluster_no"
    )


def _compute_block_totals(vectors: Vectors, clusters: int) -> DataFrame:
    cells = vectors.table(TALLY).selectExpr(
        f"int({vectors.key}) AS cluster_no",
        f"slice(vector, {1 + clusters}, {clusters}) AS totals",
        f"posexplode(CAST(slice(vector, 1, {clusters}) AS ARRAY<BIGINT>)) AS (other, n)",
    )
    by_block = cells.filter("n > 0").groupBy("cluster_no", "other")
    return by_block.agg(F.expr("sum(n) AS n"), F.expr("sum(totals[other]) AS total"))
