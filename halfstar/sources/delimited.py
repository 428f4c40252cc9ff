"""Read and write headerless text files with a literal field delimiter and no quoting.

Spark's CSV reader drops blank lines and cannot distinguish empty fields from missing ones, so lines are
read as text and split here. Every input line produces one row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import parse_double, parse_long, split_fields

# Format of the two export files: the delimiter and each file's schema, in field order.
SEPARATOR = "::"
RATING_FIELDS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
MOVIE_FIELDS = {"movie_id": "bigint", "title": "string", "genres": "string"}

LINE_SCHEMA = "raw_line STRING"
BYTE_ORDER_MARK = "\ufeff"


def _parse_string(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


PARSERS = {"bigint": parse_long, "double": parse_double, "string": _parse_string}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 text files at ``path`` into a ``raw_line`` column, one row per line."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``raw_line`` column to a new directory so that it round-trips through :func:`read_lines`."""
    line = F.col("raw_line")
    # Readers strip a byte order mark (BOM) at the start of a file, so prepend another when it is part of the data.
    is_first_line = F.expr(
        "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
    )
    escaped_line = F.when(
        F.col("opens_file") & line.startswith(BYTE_ORDER_MARK),
        F.concat(F.lit(BYTE_ORDER_MARK), line),
    )
    lines_df.select(line, is_first_line.alias("opens_file")).select(
        escaped_line.otherwise(line)
    ).write.text(path)


def parse_lines(
    lines_df: DataFrame, fields: Mapping[str, str], separator: str = SEPARATOR
) -> DataFrame:
    """Parse each ``raw_line`` and append the typed ``fields`` and a ``field_count`` column.

    Extra fields are ignored. Missing or malformed numbers become null, and missing strings become empty.
    """
    tokenized_df = lines_df.withColumn("_pieces", split_fields("raw_line", separator))
    typed_cols = [
        PARSERS[dtype](F.get("_pieces", i)).alias(name)
        for i, (name, dtype) in enumerate(fields.items())
    ]
    return tokenized_df.select(
        *lines_df.columns, *typed_cols, F.size("_pieces").alias("field_count")
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read delimited text files. ``fields`` maps column names to ``bigint``, ``double`` or ``string``."""
    return parse_lines(read_lines(spark, path), fields, separator).select(*fields)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id::movie_id::rating::rated_at`` lines."""
    return read_delimited(spark, path, RATING_FIELDS)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movie_id::title::genres`` lines."""
    return read_delimited(spark, path, MOVIE_FIELDS)
