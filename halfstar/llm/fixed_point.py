"""Fixed-point embeddings: integer vectors that can be copied and summed exactly on any platform."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_fixed_point(vector_col: str, scale: int) -> Column:
    """Multiply each element by ``scale`` and round down. Out-of-range values are clamped to the long range."""
    return F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))


def scaled_squared_deviation(df: DataFrame, vector_col: str, count: int) -> Column:
    """Return each vector's exact squared distance from the mean of ``count`` vectors, scaled by ``count ** 2``.

    This is the sum of ``(count * x - S) ** 2`` over all dimensions, where ``S`` is the sum of the vectors in ``df``.
    Shorter vectors are zero-padded. The result is null if it overflows a long.
    """
    sums_df = (
        df.select(F.posexplode(vector_col))
        .groupBy("pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
    )
    sums = [int(total) for _, total in sorted(sums_df.collect())]
    # Split S into count * rounded mean + remainder, so no intermediate value overflows unless the result does.
    rounded_means = [(2 * total + count) // (2 * count) for total in sums]
    centers_sql = ", ".join(
        f"({mean}L AS whole, {total - count * mean}L AS rest)"
        for total, mean in zip(sums, rounded_means)
    )
    if not sums:
        return F.lit(0).cast("long")
    deviation_sql = f"try_subtract(try_multiply({count}L, try_subtract(coalesce(x, 0), center.whole)), center.rest)"
    deviations = F.expr(
        f"zip_with(`{vector_col}`, array({centers_sql}), (x, center) -> {deviation_sql})"
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
