"""Persist intermediate results to the cluster's shared directory so that they survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from halfstar.session import is_local
from halfstar.sources.store import locate

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

_PROCESS_FOLDER_NAME = f"scratch-{uuid.uuid4().hex}"
_folder_lock = threading.Lock()
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame, with its row count (``rows``) and other metrics observed during the write."""

    frame: DataFrame
    stats: dict[str, Any]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="halfstar-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data under this process's scratch directory."""
    return (
        f"{get_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}/{prefix}-{uuid.uuid4().hex}"
    )


def discard_intermediates(spark: SparkSession) -> None:
    """Delete this process's data under :func:`new_scratch_path` paths. Results not yet saved become unusable."""
    fs, scratch_dir = locate(
        spark, f"{get_shared_folder(spark)}/{_PROCESS_FOLDER_NAME}"
    )
    fs.delete(scratch_dir, True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique output path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame, **metrics: str) -> MaterializedFrame:
    """Eagerly checkpoint ``frame``. ``metrics`` are SQL aggregates computed in the same pass."""
    get_shared_folder(frame.sparkSession)
    observed_df, observation = _attach_observation(frame, metrics)
    return MaterializedFrame(observed_df.checkpoint(), observation.get)


def stage(frame: DataFrame, **metrics: str) -> MaterializedFrame:
    """Like :func:`materialize`, but write Parquet, which suits ratings-scale data that benefits from column pruning.

    Also use this in iterative jobs that join their own output. A checkpoint retains the optimizer's size
    estimate, which each join multiplies, until computing the estimate alone takes minutes.
    """
    spark = frame.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    observed_df, observation = _attach_observation(frame, metrics)
    observed_df.write.parquet(staging_path)
    staged_df = spark.read.schema(frame.schema).parquet(staging_path)
    _staged_paths[staged_df] = staging_path
    return MaterializedFrame(staged_df, observation.get)


def stage_bucketed(
    frame: DataFrame,
    key: str,
    num_buckets: int,
    *sort_cols: str,
    pre_partitioned: bool = False,
) -> DataFrame:
    """Like :func:`stage`, but bucket by ``key`` so that later aggregations and joins on it avoid a shuffle.

    Spark only supports bucketing for catalog tables, so a table is registered and dropped once it is loaded.
    Set ``pre_partitioned`` to skip the repartition when the rows are already partitioned to match the buckets.
    """
    spark = frame.sparkSession
    table_name = f"halfstar_{uuid.uuid4().hex}"
    staging_path = new_scratch_path(spark, "buckets")
    num_buckets = min(num_buckets, int(spark.conf.get(MAX_BUCKETS_SETTING)))
    writer = (
        (frame if pre_partitioned else frame.repartition(num_buckets, key))
        .write.bucketBy(num_buckets, key)
        .sortBy(key, *sort_cols)
    )
    writer.saveAsTable(table_name, "parquet", path=staging_path)
    try:
        staged_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
    _staged_paths[staged_df] = staging_path
    return staged_df


def find_bucket_keys(spark: SparkSession, num_buckets: int) -> list[int]:
    """Find one ``INT`` key that hashes to each bucket. Sequential keys would leave some buckets empty and skew others."""
    candidates_df = spark.range(0, 32 * num_buckets, numPartitions=1).selectExpr(
        "int(id) AS label"
    )
    min_keys_df = candidates_df.groupBy(
        F.pmod(F.hash("label"), F.lit(num_buckets))
    ).agg(F.min("label"))
    return sorted(key for _, key in min_keys_df.collect())


def bucket_key_sql(bucket_keys: list[int], int_expr: str) -> str:
    """Build SQL that maps an integer expression, by modulo, to one of the keys from :func:`find_bucket_keys`."""
    return f"array({', '.join(map(str, bucket_keys))})[int(pmod({int_expr}, {len(bucket_keys)}))]"


def discard(*frames: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`stage`. They must not be read afterwards."""
    for frame in frames:
        fs, staging_path = locate(frame.sparkSession, _staged_paths.pop(frame))
        fs.delete(staging_path, True)


def compute_metrics(frame: DataFrame, **metrics: str) -> dict[str, Any]:
    """Compute the row count and the given SQL aggregates in one pass, without shuffling or writing data."""
    observed_df, observation = _attach_observation(frame, metrics)
    observed_df.write.format("noop").mode("append").save()
    return observation.get


def _attach_observation(
    frame: DataFrame, metrics: dict[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {"rows": "count(1)", **metrics}.items()
    ]
    return frame.observe(observation, *aggregates), observation
