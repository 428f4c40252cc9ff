"""Exact running totals over strictly earlier rows, without sorting any key's full history in one task.

Time is split into buckets with roughly equal row counts, and rows are partitioned by time bucket once for all keys.
Only the per-key totals of each bucket are shuffled, to carry them forward to later buckets. A timestamp that falls on
a boundary gets its own time bucket. Its rows do not contribute to each other's totals, so they can be spread across
partitions freely, however many there are.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.names import unique_column_name
from halfstar.operators.lookup import LookupTable, join_in_buckets
from halfstar.sources.scratch import find_bucket_keys, bucket_key_sql, stage_bucketed

ROWS_PER_TIME_BUCKET = 500_000
MIN_TIME_BUCKETS = 8


def with_past_totals(
    df: DataFrame,
    time_col: str,
    value_col: str,
    group_keys: Mapping[str, Sequence[str]],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_total``: the count and sum of ``value_col`` over rows with a smaller ``time_col``.

    ``group_keys`` maps each name to its grouping columns; an empty list means all rows, and null is treated as a
    regular key. Times must be integers, and neither times nor values may be null. Bucket boundaries are computed from
    ``like``, a cheaper DataFrame with the same row count, which defaults to ``df``. If the result is computed within
    :func:`halfstar.session.sparing_disk`, no row is shuffled a second time.
    """
    spark = df.sparkSession
    like = df if like is None else like
    time_bucket_col, bucket_key_col = (
        unique_column_name(df, name) for name in ("era", "bucket")
    )
    num_buckets = max(
        math.ceil(like.count() / ROWS_PER_TIME_BUCKET),
        spark.sparkContext.defaultParallelism,
        MIN_TIME_BUCKETS,
    )
    bucket_sql = bucket_key_sql(
        find_bucket_keys(spark, num_buckets),
        f"`{time_bucket_col}` DIV 2 + `{time_bucket_col}` % 2 * spark_partition_id()",
    )
    bucketed_df = df.withColumn(
        time_bucket_col, _assign_time_bucket(like, time_col, num_buckets)
    ).withColumn(bucket_key_col, F.expr(bucket_sql))
    result_df = bucketed_df = stage_bucketed(bucketed_df, bucket_key_col, num_buckets)

    for name, keys in group_keys.items():
        measures = {f"{name}_n": F.lit(1), f"{name}_total": F.col(value_col)}
        bucket_totals_df = bucketed_df.groupBy(
            bucket_key_col, time_bucket_col, *keys
        ).agg(
            *(
                F.sum(measure).alias(total_col)
                for total_col, measure in measures.items()
            )
        )
        # Each key has only a few rows per bucket, so this window is small.
        prior_buckets_window = (
            Window.partitionBy(F.lit(0), *keys)
            .orderBy(time_bucket_col)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        prior_totals_df = bucket_totals_df.withColumns(
            {
                total_col: F.sum(total_col).over(prior_buckets_window)
                for total_col in measures
            }
        ).dropna(subset=list(measures))
        result_df = join_in_buckets(
            result_df,
            LookupTable(prior_totals_df, time_bucket_col, *keys),
            bucket_key_col,
            num_buckets,
        )
        if spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true":
            # With this setting, the join reshuffles the few time buckets into skewed partitions.
            result_df = result_df.repartition(num_buckets, bucket_key_col)
        time_window = Window.partitionBy(
            *keys, time_bucket_col, bucket_key_col
        ).orderBy(time_col)
        running_totals = {
            total_col: F.nvl(total_col, F.lit(0))
            + _exclusive_running_sum(measure, time_col, time_window)
            for total_col, measure in measures.items()
        }
        result_df = result_df.withColumns(running_totals)
    return result_df.drop(time_bucket_col, bucket_key_col)


def _assign_time_bucket(df: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Return twice the number of boundaries before a row's time (found by binary search), plus 1 on a boundary."""
    quantiles = (np.arange(1, num_buckets) / num_buckets).tolist()
    boundaries = sorted(
        set(
            df.agg(F.percentile_approx(time_col, quantiles, 10 * num_buckets)).first()[
                0
            ]
            or [0]
        )
    )
    boundaries_sql = f"array({', '.join(f'{boundary}L' for boundary in boundaries)})"
    step_sizes_sql = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_step_sql = f"(n, step) -> if(get({boundaries_sql}, n + step - 1) < `{time_col}`, n + step, n)"
    return F.expr(
        f"aggregate(array({step_sizes_sql}), 0, {search_step_sql}, n -> 2 * n + int(get({boundaries_sql}, n) <=> `{time_col}`))"
    )


def _exclusive_running_sum(
    measure: Column, time_col: str, time_window: Window
) -> Column:
    """Return the running sum of ``measure``, excluding all rows with the current row's timestamp."""
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_new_timestamp = ~F.lag(time_col).over(time_window).eqNullSafe(F.col(time_col))
    return F.last(
        F.when(is_new_timestamp, F.sum(measure).over(cumulative_window) - measure),
        ignorenulls=True,
    ).over(cumulative_window)
