"""Evaluation metrics that compare predictions with the ``rating`` column, for use in any ``agg``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.functions.stars import as_column, half_stars


def error(prediction: Column | str = "prediction", label: str = "rating") -> Column:
    """Return the signed error per row: prediction minus label."""
    return as_column(prediction) - as_column(label)


def squared_error(
    prediction: Column | str = "prediction", label: str = "rating"
) -> Column:
    """Return the squared error per row."""
    difference = error(prediction, label)
    return difference * difference


def rmse(prediction: Column | str = "prediction", label: str = "rating") -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(squared_error(prediction, label))).alias("rmse")


def mean_error(
    prediction: Column | str = "prediction", label: str = "rating"
) -> Column:
    """Return the mean signed error (bias), which is positive when predictions are too high on average."""
    return F.avg(error(prediction, label)).alias("mean_error")


def accuracy(prediction: Column | str = "prediction", label: str = "rating") -> Column:
    """Return the fraction of predictions that match the rating after rounding to the nearest half star."""
    return F.avg((half_stars(prediction) == as_column(label)).cast("double")).alias(
        "accuracy"
    )


def row_count(alias: str = "n") -> Column:
    """Return a row count aggregate with the given alias."""
    return F.expr(f"count(1) AS {alias}")
