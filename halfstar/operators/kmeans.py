"""K-means clustering of the full dataset, with each point's exact distance to its cluster mean.

Points stay sparse and are not cached. Each pass is shared by all restarts and shuffles only per-cluster sums.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.vectors import (
    Points,
    shifted_squared_distances,
    to_list_array,
    to_matrix,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import stage

# Maximum sample size for choosing the initial centers. The sample only affects initialization; iterations use all points.
SEEDING_POINTS = 20_000
POINTS_PER_STEP = 2_048


def kmeans(
    points: Points,
    clusters: int,
    restarts: int = 4,
    tolerance: float = 0.01,
    max_passes: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Cluster the points and return their non-vector columns with ``cluster_no`` and ``distance`` to the cluster mean.

    Each restart is initialized with k-means|| and iterates over all points until no center moves by more than
    ``tolerance`` times the points' standard deviation. The lowest-cost restart is used; ``RuntimeError`` is raised
    if it has not converged after ``max_passes``. Fewer clusters are returned if there are too few distinct points.
    """
    num_dims, centers = points.width, np.zeros((1, points.width))
    variance_sql = " + ".join(f"var_pop(vector[{axis}])" for axis in range(num_dims))
    sample_df, stats = stage(
        _sample_seeding_points(points, clusters), variance=variance_sql
    )
    if stats["variance"] and clusters > 1:
        estimator = KMeans(
            k=clusters, tol=tolerance * math.sqrt(stats["variance"]), maxIter=max_passes
        )
        models = _fit_restarts(sample_df, estimator, range(seed, seed + restarts))
        initial_centers = [np.array(model.clusterCenters()) for model in models]
        if points.count > SEEDING_POINTS:
            centers, has_converged = _find_best_centers(
                points, initial_centers, tolerance, max_passes
            )
        else:
            centers, has_converged = (
                initial_centers[0],
                models[0].summary.numIter < max_passes,
            )
        if not has_converged:
            raise RuntimeError(
                f"The centers did not come to rest in {max_passes} passes"
            )
    means = _update_centers(_compute_cluster_totals(points, [centers])[0], centers)

    @F.arrow_udf("STRUCT<cluster_no: INT, distance: DOUBLE>")
    def assign_cluster(axes: pa.Array, coordinates: pa.Array) -> pa.Array:
        vectors = to_matrix(
            pa.record_batch({"axes": axes, "coordinates": coordinates}), num_dims
        )
        labels = _assign_nearest_center(vectors, centers).astype(np.int32)
        distances = np.linalg.norm(vectors - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels, distances], ["cluster_no", "distance"]
        )

    passthrough_cols = points.frame.drop("axes", "coordinates").columns
    return points.frame.withColumn(
        "axes", assign_cluster("axes", "coordinates")
    ).select(*passthrough_cols, "axes.*")


def _sample_seeding_points(points: Points, clusters: int) -> DataFrame:
    """Return the points as a dense ``vector`` column, sampled down to at most ``SEEDING_POINTS`` rows."""
    num_dims, sample_df = points.width, points.frame

    @F.arrow_udf("ARRAY<DOUBLE>")
    def to_dense(axes: pa.Array, coordinates: pa.Array) -> pa.Array:
        return to_list_array(
            to_matrix(
                pa.record_batch({"axes": axes, "coordinates": coordinates}), num_dims
            )
        )

    def sample_by_hash(df: DataFrame, *cols: str) -> DataFrame:
        return df.orderBy(F.xxhash64(*cols), *cols).limit(SEEDING_POINTS).orderBy(*cols)

    # Sampling also makes the initial centers independent of how the points are partitioned across files.
    if points.count > SEEDING_POINTS or len(sample_df.inputFiles()) > 1:
        sample_df, _ = stage(sample_by_hash(sample_df, "id"))
        if sample_df.select("axes", "coordinates").distinct().count() < clusters:
            # Duplicates may dominate the sample, so resample from the distinct points.
            sample_df = sample_by_hash(
                points.frame.select("axes", "coordinates").distinct(),
                "axes",
                "coordinates",
            )
    return sample_df.select(to_dense("axes", "coordinates").alias("vector"))


def _fit_restarts(
    vectors: DataFrame, estimator: KMeans, seeds: range
) -> list[KMeansModel]:
    """Fit one model per seed and return the models in ascending order of training cost."""
    features_df = vectors.select(array_to_vector("vector").alias("features"))
    fit_tasks = (
        partial(estimator.fit, features_df, {estimator.seed: seed}) for seed in seeds
    )
    return sorted(
        run_concurrently(vectors.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )


def _find_best_centers(
    points: Points, active_centers: list[np.ndarray], tolerance: float, max_passes: int
) -> tuple[np.ndarray, bool]:
    """Run Lloyd's algorithm for all restarts together. Return the lowest-cost centers and whether they converged."""
    origin = np.zeros((1, points.width))
    [global_totals] = _compute_cluster_totals(points, [origin])
    variance = (
        global_totals[0, 1] / points.count
        - np.square(_update_centers(global_totals, origin)).sum()
    )
    shift_threshold = tolerance * math.sqrt(max(variance, 0)) + 1e-12
    converged, unconverged = [], [(math.inf, centers) for centers in active_centers]
    for _ in range(max_passes):
        active_centers, unconverged = [centers for _, centers in unconverged], []
        for centers, totals in zip(
            active_centers, _compute_cluster_totals(points, active_centers)
        ):
            means = _update_centers(totals, centers)
            cost = totals[:, 1].sum() - totals[:, 0] @ np.square(means).sum(axis=1)
            has_converged = (
                np.linalg.norm(means - centers, axis=1).max() <= shift_threshold
            )
            (converged if has_converged else unconverged).append((cost, means))
        if not unconverged:
            break
    best = min(converged + unconverged, key=lambda result: result[0])
    return best[1], any(result is best for result in converged)


def _compute_cluster_totals(
    points: Points, choices: list[np.ndarray]
) -> list[np.ndarray]:
    """For each set of centers, return one row per cluster: point count, sum of squared norms and per-axis sums."""
    num_dims = points.width
    end_offsets = np.cumsum([len(centers) for centers in choices])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((end_offsets[-1], 2 + num_dims))
        for batch in batches:
            for start in range(0, len(batch), POINTS_PER_STEP):
                vectors = to_matrix(batch.slice(start, POINTS_PER_STEP), num_dims)
                membership = [
                    np.arange(len(centers))[:, None]
                    == _assign_nearest_center(vectors, centers)
                    for centers in choices
                ]
                membership = np.concatenate(membership, dtype=float)
                totals[:, 0] += membership.sum(axis=1)
                totals[:, 1] += membership @ np.einsum("ij,ij->i", vectors, vectors)
                totals[:, 2:] += membership @ vectors
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    subtotals_df = points.frame.select("axes", "coordinates").mapInArrow(
        aggregate_partition, "slot BIGINT, total DOUBLE"
    )
    totals = np.zeros((end_offsets[-1], 2 + num_dims))
    for flat_index, total in subtotals_df.groupBy("slot").sum("total").collect():
        totals.flat[flat_index] = total
    return np.split(totals, end_offsets[:-1])


def _assign_nearest_center(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest center.

    Near-ties resolve to the first center, so rounding error cannot split identical points across clusters.
    """
    distances = np.ascontiguousarray(shifted_squared_distances(vectors, centers).T)
    return (distances <= distances.min(axis=0) + 1e-12).argmax(axis=0)


def _update_centers(totals: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. An empty cluster keeps its previous center."""
    return np.divide(
        totals[:, 2:], totals[:, :1], out=centers.copy(), where=totals[:, :1] > 0
    )
