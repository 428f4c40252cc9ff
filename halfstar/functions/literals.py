"""Helpers for converting Python values to Spark literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def double_sql(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"{float(value)!r}D"


def struct_array_literal(rows: Sequence[Sequence], schema: str) -> Column:
    """Build an array-of-structs literal from a short list of tuples and a schema like ``"name STRING, nr INT"``."""
    field_names = [field_ddl.split()[0] for field_ddl in schema.split(",")]
    return F.from_json(
        F.lit(json.dumps([dict(zip(field_names, row)) for row in rows])),
        f"ARRAY<STRUCT<{schema}>>",
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from tuples, using :func:`struct_array_literal`."""
    return spark.range(1, numPartitions=1).select(
        F.inline(struct_array_literal(rows, schema))
    )
