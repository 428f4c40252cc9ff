"""User and movie clustering jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import STAR_SCALE
from halfstar.models.additive import AdditiveModel
from halfstar.models.cocluster import cocluster
from halfstar.models.genres import build_genre_preference_vectors
from halfstar.operators.kmeans import kmeans
from halfstar.operators.vectors import Points
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import Site

CLUSTERS = 8


def cluster_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all users into eight k-means clusters by genre preference."""
    site = Site(spark, data_dir)
    preference_vectors = build_genre_preference_vectors(site.train, site.genre_tags)
    return kmeans(preference_vectors, CLUSTERS).withColumnRenamed("id", "user_id")


def cluster_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all rated movies into eight k-means clusters by rating distribution.

    A movie's feature vector is the empirical CDF of its ratings, so nearby star values are treated as similar.
    """
    cdf_exprs = ", ".join(
        f"count_if(rating <= {stars}D) / count(1)" for stars in STAR_SCALE
    )
    ratings_by_movie = (
        Site(spark, data_dir)
        .train.filter("movie_id IS NOT NULL")
        .groupBy(F.expr("movie_id AS id"))
    )
    distributions = ratings_by_movie.agg(
        row_count(),
        F.expr("avg(rating) AS mean_rating"),
        F.expr(f"sequence(0, {len(STAR_SCALE) - 1}) AS axes"),
        F.expr(f"array({cdf_exprs}) AS coordinates"),
    )
    return kmeans(Points.store(distributions), CLUSTERS).withColumnRenamed(
        "id", "movie_id"
    )


def cocluster_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Co-cluster users and movies on the final model's residuals and write the 8x8 ``blocks`` table."""
    site = Site(spark, data_dir)
    with site.train_in_blocks() as train:
        base_model = AdditiveModel.fit(train, site.genres)
        result = cocluster(
            base_model.residuals(train, site.genres), CLUSTERS, like=train
        )
    path = f"{resolve_output_dir(spark, output_dir)}/blocks"
    write_table(
        result.blocks,
        path,
        explained_share=result.explained,
        meets_target=result.meets_target,
    )
    return result.members
