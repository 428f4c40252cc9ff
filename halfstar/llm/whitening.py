"""PCA whitening: center embeddings and scale their principal components to unit variance.

1. Each partition streams its vectors through the rank-one updates in :mod:`halfstar.llm.spectrum`.
2. The spectra are merged by tree reduction, also with rank-one updates, so each task and the driver hold only a few.
3. A final pass over all vectors computes the covariance projected onto the leading axes. The eigendecomposition
   of that small matrix (Rayleigh-Ritz) removes the rounding error accumulated during the updates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.ranges import expand_ranges
from halfstar.llm.batches import Columns, broadcast, map_batches, map_groups
from halfstar.llm.spectrum import TOLERANCE, Spectrum
from halfstar.sources.scratch import discard, compute_metrics, stage
from halfstar.sources.store import read_table, write_table

# Maximum number of values a task unpacks at once, and maximum number of spectra merged in one group.
BLOCK_CELLS = 1 << 21
FAN_IN = 16
# Merging a spectrum costs one update per dimension, so high-dimensional spectra use a smaller fan-in and more levels.
UPDATES_PER_TEAM = 1024
# Extra axes included in the refinement step, beyond those requested, to separate close eigenvalues.
SPARE_AXES = 8
# Entries up to this magnitude keep sums of squares finite. Every finite float32 value is far smaller.
MAX_ENTRY = 1e140

SPECTRA_SCHEMA = (
    "count BIGINT, mean ARRAY<DOUBLE>, values ARRAY<DOUBLE>, axes ARRAY<DOUBLE>"
)
MODEL_SCHEMA = f"{SPECTRA_SCHEMA}, trace DOUBLE"


class _ProjectedMoments(NamedTuple):
    """Mean, projected covariance and total variance of vectors after subtracting a center."""

    mean: np.ndarray
    covariance: np.ndarray
    trace: float


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on ``count`` vectors, with their ``mean`` and total variance ``trace``.

    The columns of ``axes`` are unit vectors sorted by descending ``variances``. Each axis is signed so that its
    largest-magnitude entry is positive. Zero-variance axes are all zeros.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        components: int,
        vector: str = "embedding",
        fan_in: int = FAN_IN,
    ) -> "Whitening":
        """Fit the top ``components`` principal components (at most one per dimension) of the population covariance.

        Vectors that are null or contain a null, non-finite or out-of-range entry are skipped. Shorter vectors,
        including empty ones, are zero-padded to the longest. Duplicate rows are all counted, and repeated eigenvalues
        get an arbitrary orthogonal basis. Empty input produces no components, and other columns are ignored.
        """
        if components < 1 or fan_in < 2:
            raise ValueError(
                "Ask for at least one component, and combine at least two spectra at a time"
            )
        vectors = _select_valid_vectors(rows, vector)
        dimension = compute_metrics(vectors, longest="coalesce(max(size(vector)), 0)")[
            "longest"
        ]
        partition_spectra = map_batches(
            vectors, partial(_compute_partition_spectrum, dimension), SPECTRA_SCHEMA
        )
        spectrum = _merge_spectra(
            partition_spectra,
            dimension,
            min(fan_in, 1 + max(UPDATES_PER_TEAM // (dimension + 1), 1)),
        )

        basis, _ = np.linalg.qr(spectrum.axes[:, ::-1][:, : components + SPARE_AXES])
        moments = _compute_moments(vectors, spectrum.mean, basis)
        eigenvalues, rotation = np.linalg.eigh(moments.covariance)
        top_idx = np.flatnonzero(eigenvalues > TOLERANCE * moments.trace)[::-1][
            :components
        ]
        axes = np.zeros((dimension, min(components, dimension)))
        variances = np.zeros(min(components, dimension))
        for i, axis in enumerate((basis @ rotation[:, top_idx]).T):
            axes[:, i], variances[i] = (
                axis * np.sign(axis[np.abs(axis).argmax()]),
                eigenvalues[top_idx[i]],
            )
        return cls(
            spectrum.count, spectrum.mean + moments.mean, axes, variances, moments.trace
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model most recently saved at ``path``."""
        count, *arrays, trace = read_table(spark, path).first()
        mean, variances, axes = map(np.array, arrays)
        return cls(
            count, mean, axes.reshape(len(mean), len(variances)), variances, trace
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the model at ``path`` so that later vectors and queries can be projected into the same space."""
        row = (
            int(self.count),
            self.mean.tolist(),
            self.variances.tolist(),
            self.axes.ravel().tolist(),
            self.trace,
        )
        write_table(spark.createDataFrame([row], MODEL_SCHEMA), path)

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or zeros if the total variance is zero."""
        return self.variances / (self.trace or 1)

    def transform(self, rows: DataFrame, vector: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array column with one value per component, null for zero-variance components.

        The whole array is null for vectors that :meth:`fit` would skip, and entries beyond the fitted dimension
        are ignored. All rows and columns are preserved, except that an existing ``whitened`` column is replaced.
        """
        shared = broadcast(
            rows.sparkSession, (self.mean, self._projection(), self.variances == 0)
        )

        @F.arrow_udf("ARRAY<DOUBLE>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, projection, is_zero_variance = shared.value
            parts = [
                (block - mean) @ projection
                for block in _iter_matrix_blocks(vectors, len(mean))
            ]
            values = pa.array(
                np.concatenate(parts).ravel(),
                mask=np.tile(is_zero_variance, len(vectors)),
            )
            offsets = np.arange(len(vectors) + 1) * len(is_zero_variance)
            return pa.ListArray.from_arrays(offsets, values, mask=vectors.is_null())

        return rows.withColumn(
            "whitened",
            whiten(
                F.when(is_valid_vector(vector), F.col(vector).cast("array<double>"))
            ),
        )

    def identity_error(self, rows: DataFrame, vector: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance of ``rows`` and the identity matrix.

        On the training data this is only rounding error. On other data it measures drift.
        """
        vectors = _select_valid_vectors(rows, vector)
        projection = self._projection()[:, self.variances > 0]
        moments = _compute_moments(vectors, self.mean, projection)
        # Recenter rows that are far from the fitted mean on their own mean to avoid catastrophic cancellation.
        if np.linalg.norm(moments.mean @ projection) > 1:
            moments = _compute_moments(vectors, self.mean + moments.mean, projection)
        return float(
            np.abs(moments.covariance - np.eye(len(moments.covariance))).max(initial=0)
        )

    def _projection(self) -> np.ndarray:
        return self.axes / np.sqrt(np.where(self.variances > 0, self.variances, 1))


def is_valid_vector(vector: str) -> Column:
    """Check that the vector is non-null and every entry is a number that can be squared without overflow."""
    return F.forall(
        F.col(vector).cast("array<double>"), lambda entry: F.abs(entry) <= MAX_ENTRY
    ).eqNullSafe(True)


def _select_valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    return rows.filter(is_valid_vector(vector)).select(
        F.col(vector).cast("array<double>").alias("vector")
    )


def _iter_matrix_blocks(vectors: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    """Yield the vectors as rows of bounded-size matrices, zero-padded or truncated to ``dimension``."""
    step = max(BLOCK_CELLS // max(dimension, 1), 1)
    for start in range(0, len(vectors), step):
        chunk = vectors[start : start + step]
        lengths = chunk.value_lengths().fill_null(0).to_numpy()
        block = np.zeros((len(chunk), dimension))
        entries = chunk.flatten().to_numpy()
        if lengths.max() > dimension:
            entries = entries[expand_ranges(0, lengths) < dimension]
        block[np.arange(dimension) < lengths[:, None]] = entries
        yield block


def _compute_partition_spectrum(
    dimension: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    spectrum = Spectrum.empty(dimension)
    spectrum.add_blocks(
        block
        for batch in batches
        for block in _iter_matrix_blocks(batch["vector"], dimension)
    )
    if spectrum.count:
        yield _spectrum_to_row(spectrum)


def _merge_spectra(spectra: DataFrame, dimension: int, fan_in: int) -> Spectrum:
    def merge(batches: Iterable[pa.RecordBatch]) -> Spectrum:
        merged = None
        for row in (
            row
            for batch in batches
            for row in zip(*batch.select(["count", "mean", "values", "axes"]))
        ):
            mean, values, axes = (np.array(field.values) for field in row[1:])
            other = Spectrum(
                row[0].as_py(), mean, values, axes.reshape(dimension, len(values))
            )
            if merged is None:
                merged = other
            else:
                merged.merge(other)
        return merged or Spectrum.empty(dimension)

    def merge_group(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first = next(batches)
        yield *_spectrum_to_row(merge(chain([first], batches))), first["team"][:1]

    level, stats = stage(spectra.withColumn("origin", F.spark_partition_id()))
    while stats["rows"] > fan_in:
        grouped = level.withColumn("team", F.expr(f"origin DIV {fan_in}"))
        merged = map_groups(
            grouped, "team", merge_group, f"{SPECTRA_SCHEMA}, origin BIGINT", ["origin"]
        )
        previous_level, (level, stats) = level, stage(merged)
        discard(previous_level)
    spectrum = merge(level.toArrow().sort_by("origin").to_batches())
    discard(level)
    return spectrum


def _spectrum_to_row(spectrum: Spectrum) -> Columns:
    return [spectrum.count], [spectrum.mean], [spectrum.values], [spectrum.axes.ravel()]


def _compute_moments(
    vectors: DataFrame, center: np.ndarray, axes: np.ndarray
) -> _ProjectedMoments:
    """Center, project and sum the vectors in each partition, then aggregate the partial sums element-wise."""
    (dimension, num_axes), shared = axes.shape, broadcast(
        vectors.sparkSession, (center, axes)
    )
    partial_sums = map_batches(
        vectors, partial(_compute_partition_sums, shared), "entry INT, value DOUBLE"
    )
    sums = (
        partial_sums.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")["value"]
        .to_numpy()
    )
    if not len(sums):
        return _ProjectedMoments(
            np.zeros(dimension), np.zeros((num_axes, num_axes)), 0.0
        )
    (_, squares), mean, products = np.split(sums / sums[0], [2, 2 + dimension])
    projected = mean @ axes
    return _ProjectedMoments(
        mean,
        products.reshape(num_axes, num_axes) - np.outer(projected, projected),
        float(squares - mean @ mean),
    )


def _compute_partition_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    (center, axes), sums = shared.value, None
    for block in (
        block
        for batch in batches
        for block in _iter_matrix_blocks(batch["vector"], len(center))
    ):
        block -= center
        projected = block @ axes
        block_sums = np.concatenate(
            (
                [len(block), np.vdot(block, block)],
                block.sum(axis=0),
                projected.T @ projected,
            ),
            None,
        )
        sums = block_sums if sums is None else sums + block_sums
    if sums is not None:
        yield np.arange(len(sums)), sums
