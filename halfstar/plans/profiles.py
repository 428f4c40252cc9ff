"""Exploratory profiling of the rating history. A null movie ID, user ID or genres string is a distinct key."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import is_whole_star
from halfstar.operators import profile
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.matrix import dense_core
from halfstar.operators.rows import union_with_label
from halfstar.operators.sketches import approx_distinct_ids_by_year, count_frequent_keys
from halfstar.session import run_concurrently, memoize_once
from halfstar.sources.scratch import materialize, resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import Site

# Row labels for the report's summary table.
RATINGS_DESCRIPTION = "Ratings in general"
COUNT_DESCRIPTIONS = {
    "movie": "Rating counts for movies",
    "user": "Rating counts for users",
    "genres": "Rating counts for genres",
}

# A key is popular if it accounts for at least 1 / POPULAR_ONE_IN of all ratings.
POPULAR_ONE_IN = 1000


def _compute_history_totals(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    site = Site(spark, data_dir)
    return profile.compute_key_totals(site.read("ratings"), site.genres)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ratings joined to the catalog: column names, types, row counts and null counts."""
    site = Site(spark, data_dir)
    return profile.describe_columns(site.read("ratings"), site.catalog)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct movies, users and genres strings in the rating history."""
    return profile.stack_dimensions(_compute_history_totals(spark, data_dir)).select(
        "dimension", "key_value"
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of movies, users and genres strings in the rating history."""
    totals = _compute_history_totals(spark, data_dir)
    return union_with_label(
        {name: df.agg(row_count("n_keys")) for name, df in totals.items()}, "dimension"
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median of all finite ratings, including those off the star scale."""
    summary = profile.summarize(Site(spark, data_dir).read("ratings"), "rating")
    return summary.select(F.lit(RATINGS_DESCRIPTION).alias("description"), "*")


def group_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the mean of valid ratings for each movie, user and genres string."""
    return profile.stack_dimensions(
        _compute_history_totals(spark, data_dir)
    ).selectExpr(
        "dimension",
        "key_value",
        "n AS rating_count",
        "try_divide(star_sum, star_count) AS mean_rating",
    )


def group_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating counts per movie, user and genres string."""
    key_totals = profile.stack_dimensions(_compute_history_totals(spark, data_dir))
    return profile.summarize(key_totals, "n", by=["dimension"]).selectExpr(
        "dimension",
        "bigint(min_value) AS min_count",
        "bigint(max_value) AS max_count",
        "mean_value AS mean_count",
        "median_value AS median_count",
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings in half-star bins and include the overall mean for reference."""
    return profile.rating_histogram(Site(spark, data_dir).read("ratings"))


def group_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of the mean rating per movie, user and genres string, with a bin width of 0.1."""
    return profile.mean_histograms(_compute_history_totals(spark, data_dir))


def popularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies, users and genres strings by rating count to produce long-tail curves."""
    return profile.popularity_curves(_compute_history_totals(spark, data_dir))


def single_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, movie and user counts, mean rating and whole-star share per individual genre.

    Ratings with no genre are grouped under null.
    """
    site = Site(spark, data_dir)
    movie_totals = site.train.groupBy("movie_id").agg(
        row_count(),
        F.sum("rating").alias("total"),
        F.count_if(is_whole_star()).alias("whole"),
    )
    genre_movies = lookup(movie_totals, site.genre_tags, even=True)
    genre_users = (
        lookup(site.train, site.genre_tags).select("genre", "user_id").distinct()
    )
    return (
        genre_movies.unionByName(genre_users, allowMissingColumns=True)
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS rating_count"),
            F.expr("count(movie_id) AS n_movies"),
            F.expr("count(user_id) AS n_users"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
            F.expr("sum(whole) / sum(n) AS whole_share"),
        )
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10-core of the user/movie matrix: at least ten movies per user and ten users per movie."""
    return dense_core(Site(spark, data_dir).train)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per year and overall, in one pass that shuffles only sketches."""
    return approx_distinct_ids_by_year(Site(spark, data_dir).read("ratings"))


def approx_popular_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies, users and genres strings that account for at least 0.1% of all ratings.

    Users have by far the highest cardinality, so a sketch selects candidates to avoid counting every user.
    """
    site = Site(spark, data_dir)
    ratings = site.read("ratings")
    (movie_counts, stats), user_counts = run_concurrently(
        spark,
        [
            lambda: materialize(
                ratings.groupBy("movie_id").agg(row_count()),
                total="coalesce(sum(n), 0)",
            ),
            lambda: count_frequent_keys(ratings, "user_id", 1 / POPULAR_ONE_IN),
        ],
    )
    genres_counts = (
        lookup(movie_counts, site.genres, even=True)
        .groupBy(F.expr("genres AS key"))
        .agg(F.expr("sum(n) AS n"))
    )
    counts = {
        "movie": movie_counts.withColumnRenamed("movie_id", "key"),
        "user": user_counts,
        "genres": genres_counts,
    }
    popular_keys = profile.stack_dimensions(counts).filter(
        f"n * {POPULAR_ONE_IN} >= {stats['total']}"
    )
    return popular_keys.selectExpr(
        "dimension",
        "key_value",
        "n AS approx_count",
        f"{stats['total']}L AS total_rows",
    )


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exploration report tables and return the four-row summary.

    The tables are ``columns``, ``summary``, ``rating_histogram``, ``mean_histograms`` and ``popularity_curves``.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    builders = get_exploration_table_builders(site.train, site.test, site.catalog)

    def build_and_write(name: str) -> DataFrame:
        return write_table(builders[name](), f"{output_root}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, (partial(build_and_write, name) for name in builders)
            ),
        )
    )["summary"]


def get_exploration_table_builders(
    train: DataFrame, test: DataFrame, catalog: LookupTable | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report table. Distributions are computed on the smaller test set.

    If ``catalog`` is omitted, both datasets must already have title and genres columns.
    """
    genres = catalog.select("genres") if catalog else None
    get_test_totals = memoize_once(
        lambda: profile.materialize_dimensions(profile.compute_key_totals(test, genres))
    )

    def build_column_profile() -> DataFrame:
        datasets = {"train": train, "test": test}
        return union_with_label(
            {
                name: profile.describe_columns(df, catalog)
                for name, df in datasets.items()
            },
            "set_name",
        )

    def union_summary_values(
        ratings: DataFrame, key_totals: dict[str, DataFrame]
    ) -> DataFrame:
        counts = {
            COUNT_DESCRIPTIONS[name]: df.selectExpr("double(n) AS value")
            for name, df in key_totals.items()
        }
        return union_with_label(
            {RATINGS_DESCRIPTION: ratings.selectExpr("rating AS value"), **counts},
            "description",
        )

    def build_summary() -> DataFrame:
        train_counts = (
            union_summary_values(train, profile.compute_key_totals(train, genres))
            .groupBy("description")
            .agg(row_count("train_n"))
        )
        test_stats = profile.summarize(
            union_summary_values(test, get_test_totals()), "value", by=["description"]
        )
        return test_stats.join(train_counts, "description", "full").selectExpr(
            "description",
            "min_value",
            "max_value",
            f"if(description = '{COUNT_DESCRIPTIONS['genres']}', mean_value, bround(mean_value, 2)) AS mean_value",
            "median_value",
            "coalesce(n, 0) AS test_n",
            "coalesce(train_n, 0) AS train_n",
        )

    return {
        "columns": build_column_profile,
        "summary": build_summary,
        "rating_histogram": lambda: profile.rating_histogram(test),
        "mean_histograms": lambda: profile.mean_histograms(get_test_totals()),
        "popularity_curves": lambda: profile.popularity_curves(get_test_totals()),
    }
