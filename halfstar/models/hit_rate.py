"""Evaluate top-N recommendations against the movies that users rated highly in the test set."""

from pyspark.sql import DataFrame

from halfstar.functions.metrics import row_count
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.merge import RATING_KEY_COLUMNS
from halfstar.operators.overlap import get_distinct_pairs, get_unrated_pairs
from halfstar.sources.scratch import stage

MIN_LIKED_RATING = 4.0


def get_relevant_pairs(
    test: DataFrame, history: DataFrame, users: LookupTable, movies: LookupTable
) -> LookupTable:
    """Return the user-movie pairs that are rated highly in ``test`` and eligible for recommendation.

    A pair is eligible if its user is in ``users``, its movie is in ``movies`` and it is not rated in ``history``.
    """
    liked_df = test.filter(f"rating >= {MIN_LIKED_RATING}D")
    eligible_df = lookup(
        liked_df, movies.select(), users.select(), how="left_semi", like=test
    )
    return LookupTable.stage(
        get_unrated_pairs(get_distinct_pairs(eligible_df), history), *RATING_KEY_COLUMNS
    )


def evaluate_recommendations(
    recommendations: DataFrame, relevant_pairs: LookupTable, catalog_size: int
) -> DataFrame:
    """Return a single row with ``n_users``, ``n_hits``, ``hit_rate``, ``mean_recall`` and ``coverage``.

    ``n_users`` counts the users with at least one relevant movie, and a hit is a relevant movie recommended to that
    user. Hit rate is the fraction of these users with a hit, and a user's recall is the fraction of their relevant
    movies that are hits; both are null if there are no such users. Coverage is the fraction of the catalog
    recommended to at least one user.
    """
    recommended_pairs, _ = stage(recommendations.select(*RATING_KEY_COLUMNS))
    recommended_movies = LookupTable.stage(
        recommended_pairs.select("movie_id").distinct(), "movie_id"
    )
    # Only recommended movies can be hits. Filtering on them usually leaves few enough pairs
    # to avoid shuffling the recommendations.
    candidate_hits = LookupTable.stage(
        lookup(relevant_pairs.frame, recommended_movies, how="left_semi"),
        *RATING_KEY_COLUMNS,
    )
    hits = (
        lookup(recommended_pairs, candidate_hits, how="left_semi", even=True)
        .groupBy("user_id")
        .agg(row_count("hits"))
    )
    user_stats = (
        relevant_pairs.frame.groupBy("user_id")
        .agg(row_count("likes"))
        .join(hits, "user_id", "left")
        .fillna({"hits": 0})
    )
    return user_stats.selectExpr(
        "count(1) AS n_users",
        "coalesce(sum(hits), 0) AS n_hits",
        "avg(double(hits > 0)) AS hit_rate",
        "avg(hits / likes) AS mean_recall",
        f"try_divide({recommended_movies.stats['rows']}D, {catalog_size}D) AS coverage",
    )
