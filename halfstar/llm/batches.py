"""Apply vectorized kernels to the Arrow batches of a DataFrame in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.functions.names import unique_column_name
from halfstar.functions.ranges import lengths_to_offsets, run_offsets, slice_by_size
from halfstar.session import choose_task_count

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"
SLICE_BYTES = 1024 * 1024
BATCH_OVERHEAD_BYTES = 1024

# A kernel's output: one Arrow array, NumPy array or list per column, in schema order.
Columns = Sequence[pa.Array | np.ndarray | Sequence]


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


class _PickledByValue(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def with_computed_columns(
    df: DataFrame,
    text_col: Column | str,
    kernel: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    also: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to about ``slice_bytes`` bytes of text at a time.

    Null texts are passed to the kernel as empty strings, and the columns in ``also`` as extra arguments.
    No other columns leave the JVM. The new columns overwrite existing columns with the same names.
    """
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute(*arrays: pa.Array) -> pa.Array:
        texts, *extra_arrays = arrays
        slices = slice_texts(texts, slice_bytes)
        results = (
            kernel(texts[rows].fill_null(""), *(array[rows] for array in extra_arrays))
            for rows in slices
        )
        return pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in results
            ]
        )

    # The explode prevents Spark from evaluating the UDF a second time when its output is filtered.
    result_col = unique_column_name(df, "computed")
    computed_df = df.select(
        "*", F.explode(F.array(compute(text_col, *also))).alias(result_col)
    )
    return computed_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition and cast its output to ``schema``."""
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in kernel(batches)
        ),
        spark_schema,
    )


def map_text_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches that hold about ``slice_bytes`` bytes in the ``text`` column."""
    return map_batches(
        df,
        lambda batches: map(kernel, split_batches(batches, "text", slice_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Group rows by an integer ``key`` and stream each group to ``kernel``, sorted by ``order``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results, buffered_bytes = [], 0
        for _, group in iter_groups(batches, key):
            for columns in kernel(group):
                results.append(_to_record_batch(columns, arrow_schema))
                if (
                    buffered_bytes := buffered_bytes
                    + results[-1].nbytes
                    + BATCH_OVERHEAD_BYTES
                ) > SLICE_BYTES:
                    yield pa.concat_batches(results).columns
                    results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results).columns

    partitioned_df = df.repartition(
        choose_task_count(df.sparkSession), key
    ).sortWithinPartitions(key, *order)
    return map_batches(partitioned_df, process_partition, schema)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of an integer ``key`` with an iterator over its batches. Rows must be sorted by ``key``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch[start:end]

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(iter_runs(), itemgetter(0))
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``column``, releasing unused Arrow memory after each."""
    for batch in batches:
        for rows in slice_texts(batch[column], slice_bytes):
            yield batch[rows]
            pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` bytes each. A single text is never split, regardless of length."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``n + 1`` boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose elements are the raw bytes of ``values`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: pa.Array | np.ndarray, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Build an Arrow array of ``num_lists`` lists from flat values and their ascending parent list indices."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)), values
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Use a small Arrow batch size unless one is configured, because each batch is copied several times off-heap."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
