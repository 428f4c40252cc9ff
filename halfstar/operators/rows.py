"""Helpers to union, number, rank and repeat rows without shuffling an entire group to one task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, stage

# Maximum number of copies of a row generated by a single explode.
COPIES_PER_TASK = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def aggregate_rows(df: DataFrame, rows: Iterable[Column]) -> DataFrame:
    """Return one row per struct of aggregates, computed in a single pass, even if ``df`` is empty."""
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows in the given order, prepending a 1-based row number ``nr``."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(F.row_number().over(Window.orderBy(*order)).alias("nr"), "*")


def top_n_per_group(
    df: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number ``nr``.

    Spark applies a window group limit (up to 1,000) both before and after the shuffle, so even a heavily
    skewed group shuffles only ``count`` rows per input partition.
    """
    return df.withColumn(
        "nr", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    ).filter(f"nr <= {count}")


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str = "nr"
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned and numbered within each partition. Only the partition sizes are
    collected to the driver, to compute each partition's offset.
    """
    sorted_df, _ = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() % {1 << 33} AS _place",
        )
    )
    partition_sizes = dict(sorted_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _place"
    )
    return sorted_df.withColumn(name, F.expr(row_number_sql)).drop("_range", "_place")


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in column ``copies`` (at least 1), adding a 0-based index ``copy_no``."""
    staged_df, stats = stage(df, most=f"max({copies})")
    repeated_df = staged_df.filter(f"{copies} <= {COPIES_PER_TASK}").selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1)) AS copy_no"
    )
    if (stats["most"] or 0) > COPIES_PER_TASK:
        chunks_df = staged_df.filter(f"{copies} > {COPIES_PER_TASK}").selectExpr(
            "*", f"explode(sequence(0L, {copies} - 1, {COPIES_PER_TASK})) AS _first"
        )
        repartitioned_df = chunks_df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *chunks_df.columns
        )
        chunk_end_sql = f"least(_first + {COPIES_PER_TASK}, {copies}) - 1"
        repeated_df = repeated_df.union(
            repartitioned_df.selectExpr(
                "*", f"explode(sequence(_first, {chunk_end_sql}))"
            ).drop("_first")
        )
    return repeated_df.drop(copies)
