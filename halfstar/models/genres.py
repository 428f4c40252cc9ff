"""Effects and user preferences for individual genres, rather than for combined ``genres`` strings.

``movie_genres`` is a lookup table with one row per movie and ``genre``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import clamp
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import DEFAULT_PENALTY
from halfstar.operators.blocks import in_user_blocks, get_user_grouping_keys
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import add_row_numbers
from halfstar.operators.vectors import Points


def fit_genre_effects(
    base_model: AdditiveModel, ratings: DataFrame, movie_genres: LookupTable
) -> LookupTable:
    """Compute each genre's rating count ``n`` and ``effect``, the regularized mean residual of ``base_model``."""
    movie_totals = (
        base_model.residuals(ratings)
        .groupBy("movie_id")
        .agg(row_count(), F.sum("residual").alias("total"))
    )
    effects = (
        lookup(movie_totals, movie_genres, how="inner", even=True)
        .groupBy("genre")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"sum(total) / (sum(n) + {base_model.penalty}D) AS effect"),
        )
    )
    return LookupTable.materialize(effects, "genre")


def predict_with_genres(
    base_model: AdditiveModel,
    effects: LookupTable,
    df: DataFrame,
    movie_genres: LookupTable,
) -> DataFrame:
    """Add a ``prediction`` that includes the mean effect of the movie's genres. Unseen genres count as 0."""
    effects_by_movie = (
        lookup(movie_genres.frame, effects)
        .groupBy("movie_id")
        .agg(F.expr("avg(coalesce(effect, 0D)) AS genre_effect"))
    )
    scored = lookup(
        base_model.predict(df),
        LookupTable.materialize(effects_by_movie, "movie_id"),
        like=df,
    )
    return scored.select(
        *df.columns,
        clamp("raw_prediction + coalesce(genre_effect, 0D)").alias("prediction"),
    )


def compute_genre_affinities(
    base_model: AdditiveModel, ratings: DataFrame, movie_genres: LookupTable
) -> DataFrame:
    """Compute the rating count ``n`` and ``affinity`` (regularized mean residual) for each user and genre."""
    valid_df = ratings.filter("user_id IS NOT NULL")
    genre_lists = LookupTable.stage(
        movie_genres.frame.groupBy("movie_id").agg(
            F.collect_list("genre").alias("genre")
        ),
        "movie_id",
    )
    exploded_df = lookup(
        base_model.residuals(valid_df), genre_lists, how="inner", like=valid_df
    ).withColumn("genre", F.explode("genre"))
    affinity = F.expr(f"sum(residual) / (count(1) + {base_model.penalty}D) AS affinity")
    affinities = exploded_df.groupBy(*get_user_grouping_keys(exploded_df), "genre").agg(
        row_count(), affinity
    )
    return affinities.select("user_id", "genre", "n", "affinity")


def build_genre_preference_vectors(
    ratings: DataFrame,
    movie_genres: LookupTable,
    min_ratings: int = 1,
    penalty: float = DEFAULT_PENALTY,
) -> Points:
    """Build a preference vector, with its rating count ``n``, for each user with at least ``min_ratings`` ratings.

    Each genre is one dimension, holding the regularized mean deviation of the user's ratings in that genre
    from the user's overall mean.
    """
    genre_index = add_row_numbers(
        movie_genres.frame.select("genre").distinct(), ["genre"]
    )
    by_movie = lookup(movie_genres.frame, LookupTable(genre_index, "genre")).groupBy(
        "movie_id"
    )
    movie_axes = LookupTable.materialize(
        by_movie.agg(F.expr("collect_list(int(nr - 1)) AS axes")), "movie_id"
    )
    with in_user_blocks(
        ratings.filter("user_id IS NOT NULL").select("user_id", "movie_id", "rating")
    ) as valid_df:
        return _build_preference_vectors(valid_df, movie_axes, min_ratings, penalty)


def _build_preference_vectors(
    ratings: DataFrame, movie_axes: LookupTable, min_ratings: int, penalty: float
) -> Points:
    user_keys = get_user_grouping_keys(ratings)
    # Also emit every rating under sentinel axis -1, so the user's overall mean is computed in the same pass.
    exploded_df = lookup(ratings, movie_axes).selectExpr(
        *user_keys,
        "rating",
        "explode(coalesce(array_prepend(axes, -1), array(-1))) AS axis",
    )
    axis_totals = exploded_df.groupBy(*user_keys, "axis").agg(
        row_count(), F.sum("rating").alias("total")
    )
    users = axis_totals.groupBy(*user_keys).agg(
        F.expr("sort_array(collect_list(struct(axis, n, total))) AS cells")
    )
    user_stats = users.selectExpr(
        "user_id AS id",
        "cells[0].n AS n",
        "cells[0].total AS total",
        "slice(cells, 2, size(cells)) AS genres",
    )
    return Points.store(
        user_stats.filter(f"n >= {min_ratings}").selectExpr(
            "id",
            "n",
            "genres.axis AS axes",
            f"transform(genres, genre -> (genre.total - genre.n * total / n) / (genre.n + {penalty}D)) AS coordinates",
        )
    )
