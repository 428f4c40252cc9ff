"""Descriptive statistics of ratings: totals per key, exact summaries, histograms and long-tail curves."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import on_scale
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import aggregate_rows, add_row_numbers, union_with_label
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.sources.scratch import materialize, stage

# Maps each dimension name used in results to the column that ratings are grouped by.
DIMENSIONS = {"movie": "movie_id", "user": "user_id", "genres": "genres"}

# Maximum number of distinct values a single task processes when computing a median.
MAX_MEDIAN_VALUES = 200_000


def describe_columns(
    df: DataFrame, lookup_table: LookupTable | None = None
) -> DataFrame:
    """Return one row per column with its position, name, type, the table's row count and the column's null count.

    If ``lookup_table`` is given, describe the result of a left join to that table. Rows with the same
    join key and null pattern are pre-aggregated before the join.
    """
    weighted_df = df.withColumn("_rows", F.lit(1))
    if lookup_table:
        non_key_columns = [name for name in df.columns if name not in lookup_table.keys]
        null_pattern_groups = df.groupBy(
            *lookup_table.keys, *map(F.isnull, non_key_columns)
        )
        counts_df = null_pattern_groups.agg(
            *(F.max(name).alias(name) for name in non_key_columns), row_count("_rows")
        )
        weighted_df = lookup(
            counts_df.select(*weighted_df.columns), lookup_table, even=True
        )
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
            F.expr("coalesce(sum(_rows), 0) AS n_rows"),
            F.expr(f"coalesce(sum(if(`{name}` IS NULL, _rows, 0)), 0) AS n_null"),
        )
        for position, (name, dtype) in enumerate(
            weighted_df.drop("_rows").dtypes, start=1
        )
    ]
    return aggregate_rows(weighted_df, column_stats)


def compute_key_totals(
    ratings: DataFrame, genres: LookupTable | None = None
) -> dict[str, DataFrame]:
    """For each dimension, return every ``key`` with its row count ``n`` and the count and sum of its star ratings.

    If a ``genres`` lookup keyed by movie is given, the genre totals are rolled up from the movie totals,
    which avoids joining individual ratings. Otherwise ``ratings`` must have a ``genres`` column.
    """
    valid_rating = F.when(on_scale(), F.col("rating"))
    agg_exprs = [
        row_count(),
        F.count(valid_rating).alias("star_count"),
        F.sum(valid_rating).alias("star_sum"),
    ]
    totals = {
        name: ratings.groupBy(DIMENSIONS[name]).agg(*agg_exprs)
        for name in ("movie", "user")
    }
    if genres is None:
        totals["genres"] = ratings.groupBy("genres").agg(*agg_exprs)
    else:
        sum_exprs = (
            F.expr(f"sum({name}) AS {name}") for name in ("n", "star_count", "star_sum")
        )
        totals["genres"] = (
            lookup(totals["movie"], genres, even=True).groupBy("genres").agg(*sum_exprs)
        )
    return {
        name: df.withColumnRenamed(DIMENSIONS[name], "key")
        for name, df in totals.items()
    }


def materialize_dimensions(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize each dimension's DataFrame so that several downstream tables can reuse it."""
    return _map_frames_concurrently(dfs, lambda df: materialize(df).frame)


def _map_frames_concurrently(
    dfs: Mapping[str, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(
            dfs,
            run_concurrently(spark, (partial(transform, df) for df in dfs.values())),
        )
    )


def stack_dimensions(
    dfs: Mapping[str, DataFrame], label_col: str = "dimension"
) -> DataFrame:
    """Union DataFrames whose ``key`` columns differ in type, casting the key to a string column ``key_value``."""
    string_keyed_dfs = {
        name: df.selectExpr("string(key) AS key_value", "* EXCEPT (key)")
        for name, df in dfs.items()
    }
    return union_with_label(string_keyed_dfs, label_col)


def summarize(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n``, minimum, maximum, mean and exact median of a column's finite values, per group."""
    finite_df = df.selectExpr(*by, f"double({column}) AS value").filter(
        "abs(value) < double('inf')"
    )
    value_counts_df = finite_df.groupBy(*by, "value").agg(row_count())
    value_stats_df, stats = materialize(
        value_counts_df.selectExpr(
            "*", "value AS low", "value AS high", "value * n AS total"
        )
    )
    previous_row_count = math.inf
    while MAX_MEDIAN_VALUES < stats["rows"] < previous_row_count:
        previous_row_count = stats["rows"]
        value_stats_df, stats = stage(_clip_tails(value_stats_df, by))
    return value_stats_df.groupBy(*by).agg(
        F.expr("coalesce(sum(n), 0) AS n"),
        F.expr("min(low) AS min_value"),
        F.expr("max(high) AS max_value"),
        F.expr("sum(total) / sum(n) AS mean_value"),
        F.expr("percentile(value, 0.5, n) AS median_value"),
    )


def _clip_tails(value_stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Clip values to the range containing their group's median, reducing cardinality while preserving the median."""
    group_key = F.struct(F.lit(0).alias("_all"), *by).alias("_group")
    value_stats_df = value_stats_df.select("*", group_key)
    ranges_df = (
        value_stats_df.repartitionByRange(
            max(get_shuffle_partitions(value_stats_df.sparkSession), 32), *by, "value"
        )
        .selectExpr("*", "spark_partition_id() AS _range")
        .groupBy("_group", "_range")
        .agg(
            F.expr("min(value) AS _start"),
            F.expr("max(value) AS _end"),
            F.expr("sum(n) AS n"),
        )
    )
    group_window = Window.partitionBy("_group")
    cumulative_df = ranges_df.withColumns(
        {
            "upto": F.sum("n").over(group_window.orderBy("_start")),
            "size": F.sum("n").over(group_window),
        }
    )
    median_range_df = (
        cumulative_df.filter("2 * upto >= size AND 2 * (upto - n) <= size")
        .groupBy("_group")
        .agg(F.expr("min(_start) AS _start"), F.expr("max(_end) AS _end"))
        .select("_group.*", "_start", "_end")
    )
    with_bounds_df = lookup(
        value_stats_df.withColumn("_all", F.lit(0)),
        LookupTable.materialize(median_range_df, "_all", *by),
    )
    return with_bounds_df.groupBy(
        *by, F.expr("least(greatest(value, _start), _end) AS value")
    ).agg(
        *map(
            F.expr,
            (
                "sum(n) AS n",
                "min(low) AS low",
                "max(high) AS high",
                "sum(total) AS total",
            ),
        )
    )


def histogram(
    df: DataFrame, total: str, per_star: int, count: str = "1", by: Sequence[str] = ()
) -> DataFrame:
    """Count the values ``total / count`` in bins of width ``1 / per_star``, per group.

    Bins are centered on multiples of the width and include their upper edge; the lowest also includes
    its lower edge. Empty bins between non-empty ones are included. Passing a mean as a total and a count
    means only one division is needed, so values on a bin edge are detected exactly. The result has
    ``bin_no``, ``center``, ``n`` and the group's ``mean_value``.
    """
    scaled_df = df.selectExpr(*by, f"{total} * {per_star} / {count} AS place")
    bins_df = scaled_df.groupBy(*by, F.expr("int(ceil(place - 0.5D)) AS bin_no")).agg(
        row_count(), F.expr("min(place) AS lowest"), F.expr("sum(place) AS total")
    )
    groups_df = bins_df.groupBy(*by).agg(
        F.expr("collect_list(struct(bin_no, n)) AS bins"),
        F.expr("min(bin_no) + int(min(lowest) - min(bin_no) = 0.5D) AS first_bin"),
        F.expr("max(bin_no) AS last_bin"),
        F.expr(f"sum(total) / sum(n) / {per_star} AS mean_value"),
    )
    return groups_df.selectExpr(
        "*", "explode(sequence(first_bin, greatest(first_bin, last_bin))) AS bin_no"
    ).selectExpr(
        *by,
        "bin_no",
        f"bin_no / {per_star} AS center",
        "aggregate(bins, 0L, (n, bin) -> n + if(greatest(bin.bin_no, first_bin) = bin_no, bin.n, 0)) AS n",
        "mean_value",
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count ratings from 0 to 5 in half-star bins, returning ``center``, ``n`` and the overall ``mean_rating``."""
    bins_df = histogram(ratings.filter("rating BETWEEN 0 AND 5"), "rating", per_star=2)
    return bins_df.selectExpr("center", "n", "mean_value AS mean_rating")


def mean_histograms(totals: Mapping[str, DataFrame]) -> DataFrame:
    """For each dimension of :func:`compute_key_totals`, count the per-key mean ratings in bins of width 0.1."""
    rated_df = stack_dimensions(totals).filter("star_count > 0")
    return histogram(
        rated_df, "star_sum", per_star=10, count="star_count", by=["dimension"]
    ).drop("mean_value")


def popularity_curves(totals: Mapping[str, DataFrame]) -> DataFrame:
    """For each dimension of :func:`compute_key_totals`, rank the keys by descending count and add the mean count."""

    def rank_by_popularity(df: DataFrame) -> DataFrame:
        counts_df, stats = materialize(
            df.selectExpr("key", "n AS rating_count"), mean="avg(rating_count)"
        )
        ranked_df = add_row_numbers(
            counts_df, [F.desc("rating_count"), F.asc_nulls_last("key")]
        )
        return ranked_df.withColumn("mean_count", F.lit(stats["mean"]).cast("double"))

    return stack_dimensions(_map_frames_concurrently(totals, rank_by_popularity))
