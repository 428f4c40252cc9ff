"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.tables import RATINGS_SCHEMA, SCHEMAS


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the site tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a query with :func:`run_sql` and return the result as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    """Create a small JVM-backed DataFrame via Arrow, so reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of row tuples."""
    return Counter(map(tuple, df.collect()))


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain``, which is the physical plan by default."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within ``tolerance``."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
