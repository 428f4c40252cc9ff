"""Jobs for loading, validating and upserting ratings and catalog data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.lookup import lookup, anti_join_on_common_columns
from halfstar.operators.merge import latest_ratings, merge_catalog, merge_ratings
from halfstar.operators.rows import union_with_label
from halfstar.operators.validation import (
    audit_ratings,
    validate_movie_lines,
    validate_rating_lines,
    count_field_outcomes,
)
from halfstar.session import run_concurrently
from halfstar.sources.delimited import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    read_movies,
    read_ratings,
)
from halfstar.sources.scratch import resolve_output_dir, stage
from halfstar.sources.store import read_or_create_table, write_table
from halfstar.sources.tables import RATING_COLUMNS, Site


def load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported ratings file into the typed table ``ratings``.

    Every line produces a row; non-numeric fields become null instead of failing the load.
    """
    ratings = read_ratings(spark, Site(spark, data_dir).unpack("rating_lines"))
    return write_table(ratings, f"{resolve_output_dir(spark, output_dir)}/ratings")


def load_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported catalog file into the typed table ``movies``, preserving text fields verbatim."""
    movies = read_movies(spark, Site(spark, data_dir).unpack("movie_lines"))
    return write_table(movies, f"{resolve_output_dir(spark, output_dir)}/movies")


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per export file and field, the values that are missing or silently coerced to null on load."""
    tables = Site(spark, data_dir)
    schemas = {"rating_lines": RATING_FIELDS, "movie_lines": MOVIE_FIELDS}
    return union_with_label(
        {
            name: count_field_outcomes(tables.read(name), fields)
            for name, fields in schemas.items()
        },
        "export",
    )


def enrich_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``enriched_ratings``: every rating with its movie's title and genres (null if not in the catalog)."""
    tables = Site(spark, data_dir)
    enriched = lookup(tables.read("ratings"), tables.catalog)
    return write_table(
        enriched, f"{resolve_output_dir(spark, output_dir)}/enriched_ratings"
    )


def quarantine_rating_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split rating lines into ``accepted_ratings`` and ``quarantined_ratings``, and return the latter with reasons."""
    validated = validate_rating_lines(Site(spark, data_dir).read("rating_lines"))
    return _quarantine_invalid_lines(
        validated, RATING_FIELDS, resolve_output_dir(spark, output_dir), "ratings"
    )


def quarantine_movie_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split catalog lines into ``accepted_movies`` and ``quarantined_movies``, and return the latter with reasons.

    Accepted movie IDs are unique, so joining ratings to them cannot duplicate rows.
    """
    validated = validate_movie_lines(Site(spark, data_dir).read("movie_lines"))
    return _quarantine_invalid_lines(
        validated, MOVIE_FIELDS, resolve_output_dir(spark, output_dir), "movies"
    )


def _quarantine_invalid_lines(
    validated: DataFrame, fields: Iterable[str], output_dir: str, name: str
) -> DataFrame:
    lines, _ = stage(
        validated.withColumn("raw_line", F.expr("if(reason IS NULL, NULL, raw_line)"))
    )
    accepted = lines.filter("reason IS NULL").select(*fields)
    rejected = (
        lines.filter("reason IS NOT NULL")
        .select("line_no", "raw_line", "reason")
        .hint("rebalance")
    )
    _, quarantined = run_concurrently(
        validated.sparkSession,
        [
            lambda: write_table(accepted, f"{output_dir}/accepted_{name}"),
            lambda: write_table(rejected, f"{output_dir}/quarantined_{name}"),
        ],
    )
    return quarantined


def ratings_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored ratings with nulls, invalid rating values, movies missing from the catalog or duplicates."""
    tables = Site(spark, data_dir)
    return audit_ratings(tables.read("ratings"), tables.catalog)


def merge_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into ``current_ratings``, which holds each user's latest rating of each movie.

    The first run initializes the table from historical ratings. The table stores each retained
    rating's ``event_id``, so replaying a feed is idempotent.
    """
    tables = Site(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/current_ratings"
    history = latest_ratings(
        tables.read("ratings").selectExpr("*", "bigint(NULL) AS event_id")
    ).drop("n_events")
    merged = merge_ratings(
        read_or_create_table(history, path), tables.read("rating_feed")
    )
    return write_table(merged, path).select(*RATING_COLUMNS, "outcome")


def natural_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ratings that upserting the feed would drop, with their title and genres.

    These rows have no match in the merged table: they are superseded, or lack either ID or a valid rating.
    Only the old table has title and genres, so these are added after the anti join and are never join keys.
    """
    tables = Site(spark, data_dir)
    existing = tables.read("ratings")
    merged = latest_ratings(
        existing.unionByName(tables.read("rating_feed"), allowMissingColumns=True)
    )
    return lookup(
        anti_join_on_common_columns(existing, merged), tables.catalog, like=existing
    )


def merge_catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the valid lines of the catalog export into ``catalog``, which is initialized from ``movies``."""
    tables = Site(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/catalog"
    updates = validate_movie_lines(tables.read("movie_lines")).filter("reason IS NULL")
    return write_table(
        merge_catalog(read_or_create_table(tables.read("movies"), path), updates), path
    )
