"""Streaming sinks that recover after a restart without losing or duplicating rows.

Each sink checkpoints to ``<table path>_checkpoint``. By default a query processes all available data and
stops, which suits scheduled runs; pass a trigger interval such as ``every="30 seconds"`` to keep it running.
"""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.sources.delimited import write_lines
from halfstar.sources.store import delete_expired_versions, locate

# Late events are never dropped, so state is never evicted. Use RocksDB to keep it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def append_to_parquet(
    stream: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append the stream to a Parquet table. Its metadata log ensures Spark readers see only committed batches."""
    return _start(
        stream, stream.writeStream.format("parquet").option("path", path), path, every
    )


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    path: str,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of an aggregation to ``write_batch``, which must be idempotent.

    Table versions that this run wrote and has since superseded are cleaned up as the query runs.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_batch(batch_df)
        delete_expired_versions(batch_df.sparkSession, path)

    return _start(
        stream,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        path,
        every,
    )


def write_text_batches(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Write each micro-batch's ``raw_line`` column as text files in a subdirectory, atomically and exactly once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fs, target_path = locate(
            batch_df.sparkSession, f"{output_dir}/batch-{batch_id}"
        )
        if not fs.exists(target_path):
            staging_dir = f"{output_dir}_drafts/{uuid.uuid4().hex}"
            write_lines(batch_df, staging_dir)
            if not (
                fs.mkdirs(target_path.getParent())
                and fs.rename(
                    locate(batch_df.sparkSession, staging_dir)[1], target_path
                )
            ):
                raise OSError(f"Could not deliver {staging_dir}")

    return _start(
        lines, lines.writeStream.foreachBatch(process_batch), output_dir, every
    )


def _start(
    stream: DataFrame, writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    """Start the query, temporarily setting any unset state store options. The query keeps its own copy of them."""
    writer = writer.option("checkpointLocation", f"{path}_checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    spark = stream.sparkSession
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
