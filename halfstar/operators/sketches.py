"""Data profiling with mergeable sketches, for when shuffling by user or by value is too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.metrics import row_count
from halfstar.operators.lookup import LookupTable, lookup

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def approx_distinct_ids_by_year(ratings_df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``approx_users`` and ``approx_movies`` per ``period_name``: a year, ``unknown`` or ``all``."""
    yearly_sketches_df = ratings_df.groupBy(utc_year().alias("year")).agg(
        row_count(),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("movie_id", SKETCH_BITS).alias("movies"),
    )
    periods_df = yearly_sketches_df.selectExpr(
        "*", "explode(array(coalesce(string(year), 'unknown'), 'all')) AS period_name"
    )
    return periods_df.groupBy("period_name").agg(
        F.sum("n").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("movies")).alias("approx_movies"),
    )


def count_frequent_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Return ``key`` and exact count ``n`` for a bounded superset of the values in at least ``share`` of the rows.

    The first pass builds a Misra-Gries summary, which has no false negatives, and the second counts its candidates.
    """
    summary_df = df.select(key).stat.freqItems([key], share / 2)
    candidates = LookupTable.materialize(
        summary_df.select(F.explode(summary_df.columns[0]).alias(key)), key
    )
    return (
        lookup(df, candidates, how="left_semi")
        .groupBy(F.col(key).alias("key"))
        .agg(row_count())
    )


def approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return ``measure_name``, ``pct``, ``n`` and an ``estimate`` whose rank is off by at most ``rank_error * n``."""
    quantiles_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)
    estimates_sql = ", ".join(
        f"'{column}', percentile_approx({column}, array({quantiles_sql}), {round(1 / rank_error)})"
        for column in columns
    )
    return (
        df.selectExpr("count(1) AS n", f"map({estimates_sql}) AS measures")
        .selectExpr("n", "explode(measures) AS (measure_name, estimates)")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, percentiles))})) AS (place, pct)",
        )
        .selectExpr("measure_name", "pct", "n", "estimates[place] AS estimate")
    )
