"""Null-safe joins of a large DataFrame to lookup tables, robust to any table size and key skew.

A table whose measured size is within the threshold is broadcast. A larger one uses a shuffle join,
with hot keys salted across several partitions. Rows that are already bucketed into blocks
(:mod:`halfstar.operators.blocks`) are not reshuffled; the table is repartitioned to match them.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import Future
from typing import TYPE_CHECKING
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.functions.names import unique_column_name
from halfstar.session import memoize_once, get_shuffle_partitions
from halfstar.sources.scratch import (
    MaterializedFrame,
    materialize,
    compute_metrics,
    stage,
)

if TYPE_CHECKING:
    from halfstar.operators.blocks import UserBlocks

BROADCAST_LIMIT_SETTING = "spark.halfstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Use a shuffle hash join, which avoids a sort, if the table's partitions are no larger than this.
MAX_PARTITION_HASH_BYTES = 128 * 1024 * 1024

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
PROBE_FRACTION = 0.01
ONE_WAY = "1"

_probe_cache: WeakKeyDictionary[DataFrame, dict[tuple, Future]] = WeakKeyDictionary()

# Registry of the UserBlocks currently in use, keyed by block column name.
active_user_blocks: dict[str, "UserBlocks"] = {}


class LookupTable:
    """A DataFrame with its join ``keys`` and in-memory size.

    Set ``repeats`` if a key can have any number of rows.
    """

    def __init__(
        self, df: DataFrame, *keys: str, size: int | None = None, repeats: bool = False
    ):
        self.frame = df
        self.keys = keys
        self.repeats = repeats
        self.stats: dict = {}
        self._size = size
        self._measure = memoize_once(
            lambda: compute_metrics(df, size=_size_sql(df.schema))["size"]
        )

    @classmethod
    def materialize(cls, df: DataFrame, *keys: str, **metrics: str) -> "LookupTable":
        """Materialize ``df``, collecting its size, row count and ``metrics`` into ``stats`` in the same pass."""
        return cls._of(materialize(df, size=_size_sql(df.schema), **metrics), keys)

    @classmethod
    def stage(cls, df: DataFrame, *keys: str, **metrics: str) -> "LookupTable":
        """Like :meth:`materialize`, but write Parquet. Required in loops; see :func:`halfstar.sources.scratch.stage`."""
        return cls._of(stage(df, size=_size_sql(df.schema), **metrics), keys)

    @classmethod
    def _of(cls, materialized: MaterializedFrame, keys: Sequence[str]) -> "LookupTable":
        table = cls(materialized.frame, *keys, size=materialized.stats["size"])
        table.stats = materialized.stats
        return table

    def size(self) -> int:
        """Return the uncompressed size in bytes. If unknown, it is measured with a full scan on first use."""
        return self._measure() if self._size is None else self._size

    def select(self, *values: str) -> "LookupTable":
        """Select the keys and the given SQL expressions.

        Any known size is reused, so the expressions must not hold more data than the current columns.
        """
        projected_df = self.frame.selectExpr(*self.keys, *values)
        return LookupTable(
            projected_df, *self.keys, size=self._size, repeats=self.repeats
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum table size to broadcast, in bytes, or -1 if Spark's automatic broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_user_blocks(rows: DataFrame) -> "UserBlocks | None":
    """Return the active ``UserBlocks`` whose block column is in ``rows``, if any."""
    return next(filter(None, map(active_user_blocks.get, rows.columns)), None)


def lookup(
    rows: DataFrame,
    *tables: LookupTable,
    how: str = "left",
    like: DataFrame | None = None,
    even: bool = False,
    shuffle: bool = False,
) -> DataFrame:
    """Join ``rows`` to each table in turn on that table's keys, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Consecutive large tables with the
    same keys share one shuffle. Hot keys are detected by sampling ``rows``, or ``like`` if given: a batch
    DataFrame with a similar key distribution, required if ``rows`` is a stream and useful if it is
    expensive to compute. Skew detection is cached per DataFrame and join key.
    ``even`` skips skew detection when no key can be hot, such as after grouping by it. ``shuffle`` disables
    broadcasting, for tables that are about as large as ``rows``.
    """
    like = rows if like is None else like
    salt_counts: dict[tuple, str] = {}
    salt_cols: dict[tuple, str] = {}
    blocks = get_user_blocks(rows)
    for position, table in enumerate(tables):
        if blocks and blocks.serves(table):
            rows = join_in_buckets(
                rows, blocks.deliver(table), blocks.column, len(blocks.labels), how
            )
            continue
        right = table.frame
        keys = table.keys
        strategy = _choose_join_strategy(table, shuffle)
        if strategy != "broadcast" and not even and keys not in salt_counts:
            salt_counts[keys] = _resolve_ways_sql(like, keys, tables[:position])
            salt_cols[keys] = unique_column_name(
                rows, f"{'_'.join(keys)}_salt", *(table.frame for table in tables)
            )
            # Salt by source partition ID: it is stable across task retries and can separate duplicate rows.
            rows = rows.selectExpr(
                "*",
                f"pmod(spark_partition_id(), {salt_counts[keys]}) AS `{salt_cols[keys]}`",
            )
        if strategy != "broadcast" and salt_counts.get(keys, ONE_WAY) != ONE_WAY:
            right = right.selectExpr(
                "*",
                f"explode(sequence(0, {salt_counts[keys]} - 1)) AS `{salt_cols[keys]}`",
            )
            keys = (*keys, salt_cols[keys])
        rows = _null_safe_join(rows, right.hint(strategy), keys, how)
    return rows.drop(*salt_cols.values()) if salt_cols else rows


def join_in_buckets(
    rows: DataFrame,
    table: LookupTable,
    bucket_col: str,
    num_buckets: int,
    how: str = "left",
) -> DataFrame:
    """Like :func:`lookup`, for a table where the rows for each value of ``bucket_col`` fit in one task."""
    # Match the bucket count, or Spark would shuffle ``rows`` whenever the table has more partitions.
    right = table.frame.repartition(num_buckets, bucket_col).hint(
        "merge" if table.repeats else "shuffle_hash"
    )
    return _null_safe_join(rows, right, table.keys, how, bucket_col)


def anti_join_on_common_columns(rows: DataFrame, other_df: DataFrame) -> DataFrame:
    """Anti-join ``rows`` to ``other_df`` on all columns with matching names, preserving duplicates.

    The comparison is null-safe. Columns may have any names, and any types that Spark can compare.
    """
    aliases = {
        name: f"column{i}"
        for i, name in enumerate(dict.fromkeys(rows.columns + other_df.columns))
    }
    join_keys = [aliases[name] for name in rows.columns if name in other_df.columns]
    if not join_keys:
        raise ValueError("The two tables have no column in common")
    left, right = (df.toDF(*map(aliases.get, df.columns)) for df in (rows, other_df))
    exclusion_table = LookupTable.stage(right.select(*join_keys).distinct(), *join_keys)
    return lookup(left, exclusion_table, how="left_anti").toDF(*rows.columns)


def _choose_join_strategy(table: LookupTable, shuffle: bool) -> str:
    spark = table.frame.sparkSession
    if not shuffle and table.size() <= get_broadcast_threshold(spark):
        return "broadcast"
    fits_partitions = table.size() <= MAX_PARTITION_HASH_BYTES * get_shuffle_partitions(
        spark
    )
    return "shuffle_hash" if fits_partitions and not table.repeats else "merge"


def _null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *non_null_keys: str,
) -> DataFrame:
    aliases = {
        key: unique_column_name(left, f"sought_{key}", right)
        for key in (*non_null_keys, *keys)
    }
    conditions = [f"`{key}` = `{aliases[key]}`" for key in non_null_keys]
    conditions += [
        _null_safe_equals_sql(
            f"`{key}`", f"`{aliases[key]}`", right.schema[key].dataType
        )
        for key in keys
    ]
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def _null_safe_equals_sql(left: str, right: str, kind: DataType) -> str:
    """Return SQL for ``left <=> right``. Integers use one equality so Spark picks its faster long-keyed hash table."""
    if isinstance(kind, IntegralType):
        null_flags_match = f"isnull({left}) BETWEEN isnull({right}) AND isnull({right})"
        return f"coalesce({left}, 0) = coalesce({right}, 0) AND {null_flags_match}"
    return f"{left} <=> {right}"


def _resolve_ways_sql(
    like: DataFrame, keys: Sequence[str], prior_tables: Sequence[LookupTable]
) -> str:
    """Return the cached :func:`ways_sql` for ``like``, joining ``prior_tables`` as needed to supply missing keys."""
    missing_keys = set(keys) - set(like.columns)
    num_required = max(
        (
            i + 1
            for i, table in enumerate(prior_tables)
            if missing_keys & set(table.frame.columns)
        ),
        default=0,
    )
    sources = prior_tables[:num_required]
    new_future = Future()
    future = _probe_cache.setdefault(like, {}).setdefault(
        (*keys, *sources, get_shuffle_partitions(like.sparkSession)), new_future
    )
    if future is new_future:
        try:
            future.set_result(ways_sql(lookup(like, *sources), keys))
        except BaseException as error:
            _probe_cache.pop(like, None)
            future.set_exception(error)
    return future.result()


def ways_sql(
    rows: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> str:
    """Return SQL for each key's number of salt values: 1 unless its rows would fill more than half a partition.

    For a hot key, the number is a power of two that limits each split to a quarter of a partition.
    """
    # Widen integer keys: both join sides evaluate this hash, and equal values of different widths hash differently.
    key_schema = rows.select(*keys).schema
    key_exprs = (
        (
            f"bigint(`{key.name}`)"
            if isinstance(key.dataType, IntegralType)
            else f"`{key.name}`"
        )
        for key in key_schema
    )
    key_hash = f"xxhash64({', '.join(key_exprs)})"
    sample_df = rows.selectExpr(f"{key_hash} AS key_hash").sample(
        PROBE_FRACTION, seed=1
    )
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    # Fewer than 2 * partitions keys can be hot, so this limit covers all of them plus the rollup total.
    counts = dict(
        sample_df.rollup("key_hash")
        .count()
        .orderBy(F.desc("count"))
        .limit(2 * partitions)
        .collect()
    )
    rows_per_partition = counts.pop(None, 0) / partitions
    hot_keys = defaultdict(list)
    for hash_value, count in counts.items():
        if 2 * count > rows_per_partition:
            hot_keys[2 ** math.ceil(math.log2(4 * count / rows_per_partition))].append(
                f"{hash_value}L"
            )
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(values)}) THEN {num_salts}"
        for num_salts, values in hot_keys.items()
    )
    return f"(CASE {cases} ELSE 1 END)" if cases else ONE_WAY


def _size_sql(schema: StructType) -> str:
    """Return an SQL aggregate estimating the bytes that rows of this schema occupy in a join's hash table."""
    terms = [f"{32 + 8 * len(schema)}L"]
    for field in schema:
        kind, name = field.dataType, f"`{field.name}`"
        if isinstance(kind, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
            terms.append(f"coalesce(16 + 8 * array_size({name}), 0)")
        elif isinstance(kind, (ArrayType, MapType, StructType)):
            # Conservative upper bound: a nested value takes at most two 8-byte words per character of its JSON.
            terms.append(
                f"coalesce(16L * octet_length(to_json({name}, map('ignoreNullFields', 'false'))), 0)"
            )
    return f"coalesce(sum({' + '.join(terms)}), 0)"
