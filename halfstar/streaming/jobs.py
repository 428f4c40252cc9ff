"""Streaming jobs over a directory of site tables.

Each job processes all available files, stops, and returns its output table. When rerun with the same
``output_dir``, it resumes from its checkpoint and processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.serving import load_or_train_model
from halfstar.sources.delimited import LINE_SCHEMA, RATING_FIELDS, parse_lines
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import read_table
from halfstar.sources.tables import RATINGS_SCHEMA, Site, create_stream_reader
from halfstar.streaming import flows
from halfstar.streaming.sinks import write_text_batches


def stream_load_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new rating files into ``loaded_ratings``, joined to the catalog, and ``quarantined_lines``.

    The stream reads from ``inbox``. Each run first writes to it the lines added to the archived export
    since the previous run; files can also be placed there directly.
    """
    site = Site(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    write_text_batches(
        site.stream("rating_lines"), f"{base_dir}/inbox"
    ).awaitTermination()
    lines = create_stream_reader(spark, LINE_SCHEMA).text(f"{base_dir}/inbox/*")
    path = f"{base_dir}/loaded_ratings"
    sample_df = parse_lines(site.read("rating_lines"), RATING_FIELDS)
    for query in flows.ingest_rating_lines(
        lines, site.catalog, sample_df, path, f"{base_dir}/quarantined_lines"
    ):
        query.awaitTermination()
    return spark.read.schema(f"{RATINGS_SCHEMA}, title STRING, genres STRING").parquet(
        path
    )


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each movie's rating count and mean in ``movie_effects`` and return them with the regularized effect."""
    path = f"{resolve_output_dir(spark, output_dir)}/movie_effects"
    flows.track_movie_effects(
        Site(spark, data_dir).stream("rating_feed"), path
    ).awaitTermination()
    return flows.read_movie_effects(spark, path)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``latest_ratings``, handling late and duplicate events."""
    path = f"{resolve_output_dir(spark, output_dir)}/latest_ratings"
    flows.track_latest_ratings(
        Site(spark, data_dir).stream("rating_feed"), path
    ).awaitTermination()
    return read_table(spark, path)


def stream_predict_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved model and append predictions and cold-start flags to ``answers``."""
    site = Site(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    model = load_or_train_model(site, base_dir)
    path = f"{base_dir}/answers"
    requests = site.stream("score_requests")
    sample_df = site.read("score_requests")
    flows.score_requests(
        requests, model, site.genres, sample_df, path
    ).awaitTermination()
    return spark.read.parquet(path)


def stream_daily_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the saved model's daily error on incoming ratings in ``daily_error``."""
    site = Site(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    model = load_or_train_model(site, base_dir)
    path = f"{base_dir}/daily_error"
    events = site.stream("rating_feed")
    sample_df = site.read("rating_feed")
    flows.track_daily_error(
        events, model, site.genres, sample_df, path
    ).awaitTermination()
    return read_table(spark, path)


def stream_daily_popularity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each day's ten most rated movies in ``daily_chart``, updating past days as late ratings arrive."""
    site = Site(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/daily_chart"
    flows.track_daily_top_movies(
        site.stream("rating_feed"), site.titles, path
    ).awaitTermination()
    return read_table(spark, path)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join score requests to the ratings that follow within a week, in ``request_outcomes``, for online evaluation."""
    site = Site(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/request_outcomes"
    flows.join_requests_to_ratings(
        site.stream("score_requests"), site.stream("rating_feed"), path
    ).awaitTermination()
    return spark.read.parquet(path)
