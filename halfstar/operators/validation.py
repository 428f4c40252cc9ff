"""Data quality checks for raw input lines and stored ratings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import on_scale
from halfstar.functions.text import is_blank, split_fields
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import aggregate_rows
from halfstar.sources.delimited import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    SEPARATOR,
    parse_lines,
)
from halfstar.sources.scratch import stage


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into typed fields and add ``reason``: the first failed check, or null if valid."""
    reason = (
        _line_format_error(RATING_FIELDS)
        .when(F.isnull("user_id"), "user_id")
        .when(F.isnull("movie_id"), "movie_id")
        .when(~on_scale().eqNullSafe(True), "rating")
        .when(F.isnull("rated_at"), "rated_at")
    )
    return (
        parse_lines(lines, RATING_FIELDS)
        .withColumn("reason", reason)
        .drop("field_count")
    )


def validate_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate movie lines, adding ``reason`` as in :func:`validate_rating_lines`.

    Among valid lines with the same ``movie_id``, all but the highest ``line_no`` are marked ``superseded``.
    """
    parse_error = _line_format_error(MOVIE_FIELDS).when(
        F.isnull("movie_id"), "movie_id"
    )
    parsed, _ = stage(
        parse_lines(lines, MOVIE_FIELDS)
        .withColumn("reason", parse_error)
        .drop("field_count")
    )
    latest = (
        parsed.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(F.max("line_no").alias("last_line_no"))
    )
    reason = F.expr("coalesce(reason, if(line_no < last_line_no, 'superseded', NULL))")
    return (
        lookup(parsed, LookupTable.materialize(latest, "movie_id"))
        .withColumn("reason", reason)
        .drop("last_line_no")
    )


def _line_format_error(fields: Mapping[str, str]) -> Column:
    return F.when(is_blank(F.col("raw_line")), "blank").when(
        F.expr(f"field_count != {len(fields)}"), "field_count"
    )


def count_field_outcomes(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Count parse outcomes per ``field_name`` as ``n_missing``, ``n_unreadable`` and ``n_parsed``."""
    parsed = parse_lines(lines, fields).withColumn(
        "pieces", split_fields("raw_line", SEPARATOR)
    )

    def build_outcome_counts(index: int, name: str) -> Column:
        is_missing = F.coalesce(is_blank(F.get("pieces", index)), F.lit(True))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(~is_missing & F.isnull(name)).alias("n_unreadable"),
            F.count_if(~is_missing & F.isnotnull(name)).alias("n_parsed"),
        )

    return aggregate_rows(
        parsed, [build_outcome_counts(index, name) for index, name in enumerate(fields)]
    )


def audit_ratings(ratings: DataFrame, catalog: LookupTable) -> DataFrame:
    """Return the count (``n_rows``) and fraction (``row_share``) of ratings that fail each ``check_name``.

    Ratings are aggregated by distinct row, then by user-movie pair, then by movie, so the table
    is scanned once and only the per-movie aggregates are joined to the catalog.
    """
    columns = ("user_id", "movie_id", "rating", "rated_at")
    occurrences = F.col("n")
    pair_aggs = {
        **{
            f"null_{column}": F.sum(F.when(F.isnull(column), occurrences))
            for column in columns
        },
        "off_scale": F.sum(F.when(~on_scale(), occurrences)),
        "surplus_copy": F.expr("sum(n - 1)"),
        "surplus_pair": F.expr(
            "if(user_id IS NULL OR movie_id IS NULL, 0, sum(n) - 1)"
        ),
        "total": F.sum(occurrences),
    }
    row_counts = ratings.groupBy(*columns).agg(row_count())
    pair_counts = row_counts.groupBy("user_id", "movie_id").agg(
        *(agg.alias(name) for name, agg in pair_aggs.items())
    )
    movie_counts = pair_counts.groupBy("movie_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in pair_aggs)
    )
    failure_counts = lookup(
        movie_counts, catalog.select("true AS listed"), even=True
    ).selectExpr(
        "*", "if(movie_id IS NOT NULL AND listed IS NULL, total, 0) AS unlisted_movie"
    )
    check_names = [name for name in (*pair_aggs, "unlisted_movie") if name != "total"]
    map_entries_sql = ", ".join(
        f"'{name}', coalesce(sum({name}), 0)" for name in check_names
    )
    return (
        failure_counts.selectExpr(
            "sum(total) AS total", f"map({map_entries_sql}) AS findings"
        )
        .selectExpr("explode(findings) AS (check_name, n_rows)", "total")
        .selectExpr("check_name", "n_rows", "n_rows / total AS row_share")
    )
