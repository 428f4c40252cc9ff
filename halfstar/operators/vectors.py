"""Points as rows, and the NumPy routines that tasks apply to batches of them."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.sources.scratch import stage


class Points(NamedTuple):
    """Stored rows with a distinct ``id`` and a sparse vector: ascending ``axes`` and their ``coordinates``."""

    frame: DataFrame
    count: int
    width: int

    @classmethod
    def store(cls, frame: DataFrame) -> "Points":
        """Compute the rows once, since they are read many times."""
        stored, stats = stage(frame, last_axis="coalesce(max(array_max(axes)), 0)")
        return cls(stored, stats["rows"], stats["last_axis"] + 1)


def to_matrix(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """The batch's vectors as the rows of a dense matrix."""
    matrix = np.zeros((len(batch), width))
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["axes"]).to_numpy()
    )
    matrix[rows, pc.list_flatten(batch["axes"]).to_numpy()] = pc.list_flatten(
        batch["coordinates"]
    ).to_numpy()
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def from_list_array(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays as the rows of a matrix."""
    values = pc.list_flatten(arrays).to_numpy()
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def top_k_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, ties: np.ndarray, count: int
) -> np.ndarray:
    """The positions of the ``count`` highest scores of each group; equal scores go by ascending ``ties``."""
    order = np.arange(len(scores))
    if len(scores) > count and (groups == groups[0]).all():
        order = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    order = order[np.lexsort((ties[order], -scores[order], groups[order]))]
    return order[
        np.arange(len(order)) - groups[order].searchsorted(groups[order]) < count
    ]


def shifted_squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances from points (rows) to centers (columns), less a constant for each point."""
    products = points @ (-2 * centers.T)
    products += np.square(centers).sum(axis=1)
    return products


def compute_cluster_sums(
    points: np.ndarray, labels: np.ndarray, clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """The number and the sum of the points in each cluster."""
    sums = np.stack(
        [np.bincount(labels, column, clusters) for column in points.T], axis=1
    )
    return np.bincount(labels, minlength=clusters), sums


def _init_kmeans_plus_plus(
    points: np.ndarray, clusters: int, random: np.random.Generator
) -> np.ndarray:
    """Greedy k-means++: of a few points drawn by squared distance, the one that helps most becomes a center."""
    centers = [points[random.integers(len(points))]]
    lengths = np.square(points).sum(axis=1, keepdims=True)
    gaps = np.square(points - centers[0]).sum(axis=1)
    while len(centers) < clusters and gaps.any():
        drawn = points[random.choice(len(points), size=4, p=gaps / gaps.sum())]
        losses = np.minimum(
            gaps[:, None], lengths + shifted_squared_distances(points, drawn)
        ).sum(axis=0)
        centers.append(drawn[losses.argmin()])
        gaps = np.minimum(gaps, np.square(points - centers[-1]).sum(axis=1))
    return np.array(centers)


def local_kmeans(
    points: np.ndarray, clusters: int, seed: int, max_steps: int
) -> np.ndarray:
    """Centers for a bounded set of points, by Lloyd's steps. Each center is the nearest to some point."""
    centers = _init_kmeans_plus_plus(points, clusters, np.random.default_rng(seed))
    labels = shifted_squared_distances(points, centers).argmin(axis=1)
    for _ in range(max_steps):
        sizes, sums = compute_cluster_sums(points, labels, len(centers))
        centers = sums[sizes > 0] / sizes[sizes > 0, None]
        previous = labels
        labels = shifted_squared_distances(points, centers).argmin(axis=1)
        if np.mean(previous != labels) < 0.002:
            break
    return centers[np.unique(labels)]
