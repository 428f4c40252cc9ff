"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; every job also runs with Spark's default configuration.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Let joins skip the shuffle when the bucket key is one of the join keys, and delete shuffle files when their query ends.
SHUFFLE_OPTIMIZATION_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8

_shuffle_overrides_lock = threading.Lock()
_shuffle_overrides: dict[SparkSession, tuple[int, list[str]]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` can override."""
    builder = SparkSession.builder.appName("halfstar").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Apply ``SHUFFLE_OPTIMIZATION_SETTINGS`` while any thread is in this context, skipping keys that are already set."""
    with _shuffle_overrides_lock:
        ref_count, applied_keys = _shuffle_overrides.get(spark, (0, []))
        missing_keys = [
            key
            for key in SHUFFLE_OPTIMIZATION_SETTINGS
            if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, SHUFFLE_OPTIMIZATION_SETTINGS[key])
        _shuffle_overrides[spark] = ref_count + 1, applied_keys + missing_keys
    try:
        yield
    finally:
        with _shuffle_overrides_lock:
            ref_count, applied_keys = _shuffle_overrides.pop(spark)
            if ref_count > 1:
                _shuffle_overrides[spark] = ref_count - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's process and temp directory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def choose_task_count(spark: SparkSession, work_units: float = math.inf) -> int:
    """Choose a partition count for small but compute-heavy work that Spark would coalesce into too few tasks."""
    return max(
        math.ceil(min(work_units, get_shuffle_partitions(spark))),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    This lets one job use the cores that another leaves idle. The threads inherit the caller's job
    group, so cancelling the group also cancels their jobs.
    """
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def memoize_once(func: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls ``func`` on first use and caches the result."""
    lock, cached_func = threading.Lock(), cache(func)

    def wrapper() -> T:
        with lock:
            return cached_func()

    return wrapper
