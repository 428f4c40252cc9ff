"""Incremental eigendecomposition of a scatter matrix by rank-one updates, without materializing the matrix.

In the current eigenbasis, adding ``v v^T`` gives a diagonal matrix plus ``z z^T``. Its eigenvalues are the roots of
the *secular equation* ``1 + sum(z[j]^2 / (d[j] - x)) = 0`` and interlace the previous eigenvalues
(Bunch, Nielsen and Sorensen, 1978). *Deflation* first excludes the eigenpairs that the update does not change. The
eigenvectors use weights recomputed from the roots, which keeps them orthogonal (Gu and Eisenstat, 1994).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about five iterations. This limit suffices even if every step falls back to bisection.
MAX_ITERATIONS = 200
# Number of (root, pole) pairs per solver chunk, sized to fit in the CPU cache.
SOLVER_CELLS = 1 << 14


class Scatter(NamedTuple):
    """The ``mean`` of ``count`` points, and row ``vectors`` whose outer products sum to their scatter matrix."""

    count: int
    mean: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "Scatter":
        """Compute the scatter of an array with one point per row."""
        mean = points[0] + (points - points[0]).mean(axis=0)
        return cls(len(points), mean, points - mean)

    def joined(self, other: "Scatter") -> "Scatter":
        """Merge two scatters. Each is centered on its own mean, so an extra vector corrects for the difference."""
        total_count = self.count + other.count
        mean_delta = other.mean - self.mean
        vectors = np.vstack(
            (
                self.vectors,
                other.vectors,
                mean_delta * np.sqrt(self.count * other.count / total_count),
            )
        )
        return Scatter(
            total_count, self.mean + mean_delta * (other.count / total_count), vectors
        )

    def rotated(self) -> "Scatter":
        """Return an equivalent scatter with at most one vector per dimension, using QR decomposition."""
        return self._replace(vectors=np.linalg.qr(self.vectors, mode="r"))


@dataclass
class Spectrum:
    """The ``mean`` of ``count`` points, and the eigenvalues (ascending) and eigenvectors of their scatter matrix.

    ``axes`` has one column per eigenvalue and covers only the directions with nonzero variance.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> "Spectrum":
        """Create a spectrum with no points."""
        return cls(0, np.zeros(dimension), np.zeros(0), np.zeros((dimension, 0)))

    def add_points(self, points: np.ndarray) -> None:
        """Add a block of points, one per row."""
        self.add_blocks([points])

    def add_blocks(self, blocks: Iterable[np.ndarray]) -> None:
        """Add a stream of blocks, holding only one in memory at a time.

        Centered ``d``-dimensional points are reduced to at most ``d`` vectors with the same scatter. Applying those
        costs ``O(d^4)``, so updates are deferred until ``d^2`` points accumulate, which amortizes to ``O(d^2)`` each.
        """
        pending = None
        for scatter in map(Scatter.of, blocks):
            pending = (pending.joined(scatter) if pending else scatter).rotated()
            if pending.count >= len(self.mean) ** 2:
                self._absorb(pending)
                pending = None
        if pending:
            self._absorb(pending)

    def merge(self, other: "Spectrum") -> None:
        """Merge another spectrum into this one, with one rank-one update per eigenpair."""
        if other.count:
            self._absorb(
                Scatter(other.count, other.mean, (other.axes * np.sqrt(other.values)).T)
            )

    def update(self, vector: np.ndarray) -> None:
        """Add a vector's outer product to the scatter. Any residual outside the span of the axes becomes a new axis."""
        weights = self.axes.T @ vector
        if len(self.values) < len(vector):
            residual = vector - self.axes @ weights
            residual -= self.axes @ (self.axes.T @ residual)
            if (residual_norm := np.linalg.norm(residual)) > TOLERANCE * np.linalg.norm(
                vector
            ):
                self.values, weights = np.append(0, self.values), np.append(
                    residual_norm, weights
                )
                self.axes = np.column_stack((residual / residual_norm, self.axes))
        if len(active := self._deflate(weights)):
            self.values[active], rotation = rank_one_eigenpairs(
                self.values[active], weights[active]
            )
            self.axes[:, active] = self.axes[:, active] @ rotation
            order = np.argsort(self.values, kind="stable")
            self.values, self.axes = self.values[order], self.axes[:, order]

    def _absorb(self, scatter: Scatter) -> None:
        self.count, self.mean, vectors = Scatter(
            self.count, self.mean, scatter.vectors[:0]
        ).joined(scatter)
        for vector in vectors:
            self.update(vector)

    def _deflate(self, weights: np.ndarray) -> np.ndarray:
        """The axes that take part. Those of equal eigenvalues are turned so that only the last has any weight."""
        norm = np.linalg.norm(weights)
        tolerance = TOLERANCE * max(self.values.max(initial=0), norm**2)
        active = np.flatnonzero(np.abs(weights) * norm > tolerance)
        tied = np.flatnonzero(np.diff(self.values[active]) <= tolerance)
        for pair in np.column_stack((active[tied], active[tied + 1])):
            pair_norm = np.hypot(*weights[pair])
            sine, cosine = weights[pair] / pair_norm
            self.axes[:, pair] = self.axes[:, pair] @ np.array(
                [[cosine, sine], [-sine, cosine]]
            )
            weights[pair] = 0, pair_norm
        return np.delete(active, tied)


def rank_one_eigenpairs(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``diag(poles) + outer(weights)``. Poles must be ascending and weights nonzero."""
    scale = max(poles[-1], weights @ weights)
    poles, squared_weights = poles / scale, weights**2 / scale
    chunks = np.array_split(np.arange(len(poles)), -(-len(poles) ** 2 // SOLVER_CELLS))
    distances = np.concatenate(
        [_solve_secular_equation(poles, squared_weights, indices) for indices in chunks]
    )
    pole_diffs = poles[:, None] - poles + np.eye(len(poles))
    corrected_weights = np.copysign(
        np.sqrt(np.abs(np.prod(distances / pole_diffs, axis=0))), weights
    )
    eigenvectors = (corrected_weights / distances).T
    return scale * (poles - distances.diagonal()), eigenvectors / np.linalg.norm(
        eigenvectors, axis=0
    )


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return ``pole - root`` for the roots at ``indices`` (rows) and all poles (columns), accurate even near a pole.

    Each root is computed as an offset from the nearer of its two poles. Each iteration approximates the poles on
    either side by the nearest one, matching value and slope (Li, 1993), and bisects if the step leaves the bracket.
    """
    gaps = np.append(np.diff(poles), 4 * squared_weights.sum())[indices]
    in_upper_half = (
        1
        + (squared_weights / (poles - poles[indices, None] - gaps[:, None] / 2)).sum(
            axis=1
        )
        < 0
    )
    signs = np.where(in_upper_half, -1, 1)
    # Shift, and reflect if needed, so that the nearer pole is at 0 and the root is positive.
    shifted_poles = signs[:, None] * (poles - poles[indices + in_upper_half, None])
    is_near_side = shifted_poles <= 0
    low = np.zeros(len(indices))
    high = gaps / 2
    roots = high
    for _ in range(MAX_ITERATIONS):
        distances = shifted_poles - roots[:, None]
        terms = squared_weights / distances
        value = signs + terms.sum(axis=1)
        low = np.where(value < 0, roots, low)
        high = np.where(value < 0, high, roots)
        converged = (np.abs(value) <= TOLERANCE * (1 + np.abs(terms).sum(axis=1))) | (
            high - low <= TOLERANCE * high
        )
        if converged.all():
            return signs[:, None] * distances
        slopes = terms / distances
        near_slope = np.vecdot(slopes, is_near_side)
        far_slope = np.vecdot(slopes, ~is_near_side)
        near_weight = near_slope * roots**2
        far_weight = far_slope * (gaps - roots) ** 2
        quadratic_coef = (
            value + near_slope * roots - far_slope * (gaps - roots)
        ) * gaps
        linear_coef = quadratic_coef + near_weight + far_weight
        sqrt_disc = np.sqrt(
            (quadratic_coef - near_weight + far_weight) ** 2
            + 4 * near_weight * far_weight
        )
        is_positive = linear_coef > 0
        guess = (
            gaps
            * np.where(is_positive, 2 * near_weight, linear_coef - sqrt_disc)
            / np.where(is_positive, linear_coef + sqrt_disc, 2 * quadratic_coef)
        )
        roots = np.where(
            converged,
            roots,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
        )
    raise FloatingPointError("The secular equation has no finite roots")
