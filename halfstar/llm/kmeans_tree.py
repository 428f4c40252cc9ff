"""Hierarchical k-means tree with best-bin-first search (Muja and Lowe, VISAPP 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from halfstar.functions.ranges import run_offsets

# A few iterations suffice because the tree only needs to distribute points well; recall is calibrated afterward.
LLOYD_ITERATIONS = 8
DISTANCES_PER_STEP = 1 << 19


@dataclass
class KMeansTree:
    """Per-node ``centers``, ``children`` and ``sizes`` (training point counts), with the root at index 0."""

    centers: np.ndarray
    children: list[range]
    sizes: list[int]

    @classmethod
    def fit(
        cls, points: np.ndarray, branching: int, leaf_size: int, seed: int = 1
    ) -> "KMeansTree":
        """Recursively split the points into up to ``branching`` clusters, down to about ``leaf_size`` points each.

        Coarse splits can fragment fine clusters, so a few final Lloyd iterations over all leaves regroup them.
        """
        rng = np.random.default_rng(seed)
        centers = [points[0]]
        children = [range(0)]
        pending = [(0, points)]
        while pending:
            node, node_points = pending.pop()
            if len(node_points) <= leaf_size:
                continue
            n_clusters = min(
                branching, -(-3 * len(node_points) // (2 * leaf_size)), len(node_points)
            )
            means, labels = _run_lloyd(
                node_points, rng.choice(node_points, n_clusters, replace=False)
            )
            if len(used_labels := np.unique(labels)) > 1:
                children[node] = range(len(centers), len(centers) + len(used_labels))
                pending.extend(
                    (child, node_points[labels == label])
                    for child, label in zip(children[node], used_labels)
                )
                centers.extend(means[used_labels])
                children.extend([range(0)] * len(used_labels))

        centers = np.array(centers)
        leaves = np.flatnonzero([not child_ids for child_ids in children])
        centers[leaves], labels = _run_lloyd(points, centers[leaves])
        sizes = np.bincount(leaves[labels], minlength=len(centers))
        for node, child_ids in reversed(list(enumerate(children))):
            if sizes[child_ids].any():
                centers[node], sizes[node] = (
                    np.average(centers[child_ids], 0, sizes[child_ids]),
                    sizes[child_ids].sum(),
                )
        return cls(centers, children, sizes.tolist())

    @classmethod
    def from_bytes(cls, data: bytes) -> "KMeansTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        values = np.frombuffer(data)
        nodes = values[1:].reshape(int(values[0]), -1)
        starts, stops, sizes = nodes[:, :3].astype(np.int64).T.tolist()
        return cls(nodes[:, 3:].copy(), list(map(range, starts, stops)), sizes)

    def to_bytes(self) -> bytes:
        """Serialize the tree as doubles: the node count, followed by one row per node."""
        child_ranges = [
            (child_ids.start, child_ids.stop) for child_ids in self.children
        ]
        return np.append(
            len(child_ranges), np.column_stack((child_ranges, self.sizes, self.centers))
        ).tobytes()

    @cached_property
    def leaves(self) -> np.ndarray:
        """Node ids of the non-empty leaves."""
        return np.flatnonzero(
            [
                size and not child_ids
                for size, child_ids in zip(self.sizes, self.children)
            ]
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf with the nearest center for each point."""
        return self.leaves[_nearest_centers(points, self.centers[self.leaves])]

    def best_bins_first(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield each non-empty leaf's squared distance and id, always expanding the nearest queued node first."""
        queue = [(float(np.square(self.centers[0] - query).sum()), 0)]
        while queue:
            distance, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                deltas = self.centers[child_ids.start : child_ids.stop] - query
                for entry in zip(np.vecdot(deltas, deltas).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            elif self.sizes[node]:
                yield distance, node

    def first_bins(
        self, query: np.ndarray, min_leaves: float, min_points: int
    ) -> tuple[tuple[float, ...], tuple[int, ...]]:
        """Return distances and ids of the first ``min_leaves`` leaves, or more if needed to cover ``min_points``."""
        bins = []
        for distance, leaf in self.best_bins_first(query):
            bins.append((distance, leaf))
            if (min_points := min_points - self.sizes[leaf]) <= 0 and len(
                bins
            ) >= min_leaves:
                break
        return tuple(zip(*bins))


def _run_lloyd(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the updated centers and each point's cluster label."""
    labels = _nearest_centers(points, centers)
    for _ in range(LLOYD_ITERATIONS):
        order = np.argsort(labels)
        offsets = run_offsets(labels[order])
        centers[labels[order[offsets[:-1]]]] = (
            np.add.reduceat(points[order], offsets[:-1]) / np.diff(offsets)[:, None]
        )
        if np.array_equal(labels, labels := _nearest_centers(points, centers)):
            break
    return centers, labels


def _nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center.

    Coordinates are taken relative to the first center to preserve precision when points are very close together.
    """
    shifted_centers = centers - centers[0]
    batch_size = max(DISTANCES_PER_STEP // len(centers), 1)
    products = (
        (points[start : start + batch_size] - centers[0]) @ shifted_centers.T
        for start in range(0, len(points), batch_size)
    )
    return np.concatenate(
        [
            (batch - np.vecdot(shifted_centers, shifted_centers) / 2).argmax(axis=1)
            for batch in products
        ]
    )
