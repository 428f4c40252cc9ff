"""Brute-force DuckDB SQL reference queries for the exact results of :mod:`halfstar.plans.recommendations`."""

from halfstar.plans.shared_sql import (
    HAS_BOTH_IDS,
    FINAL_MODEL_CTES,
    DATASET_CTES,
    GENRE_TAGS_CTE,
    fit,
    scored,
    with_score_tiers_sql,
)

RECOMMEND_TOP_MOVIES = f"""
WITH {FINAL_MODEL_CTES},
candidates AS (
    FROM (SELECT user_id, movie_id, genres FROM final_user_id, movies WHERE user_id IS NOT NULL)
    ANTI JOIN train USING (user_id, movie_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY tier, movie_id))::INT AS nr, movie_id, raw AS score
FROM {with_score_tiers_sql(scored("final", "candidates"), "raw", 1e-12, "user_id")} QUALIFY nr <= 10
"""

RECOMMENDATION_HIT_RATE = f"""
WITH {DATASET_CTES},
unrated AS (
    FROM (SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM train WHERE user_id IS NOT NULL), movies)
    ANTI JOIN train USING (user_id, movie_id)
),
liked AS (FROM unrated SEMI JOIN (FROM test WHERE rating >= 4) USING (user_id, movie_id)),
model_lists AS MATERIALIZED ({RECOMMEND_TOP_MOVIES}),
popular_lists AS MATERIALIZED (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC NULLS LAST, movie_id) AS nr
    FROM unrated LEFT JOIN (SELECT movie_id, count(*) AS n FROM train GROUP BY ALL) USING (movie_id) QUALIFY nr <= 10
)""" + " UNION ALL ".join(
    f"""
    SELECT '{list_name}' AS list_name, count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
        avg((hits > 0)::DOUBLE) AS hit_rate, avg(hits / likes) AS mean_recall,
        (SELECT count(DISTINCT movie_id) FROM {list_name}_lists) / (SELECT nullif(count(*), 0) FROM movies) AS coverage
    FROM (
        SELECT count(nr) AS hits, count(*) AS likes
        FROM liked LEFT JOIN {list_name}_lists USING (user_id, movie_id) GROUP BY user_id
    )""" for list_name in ("model", "popular")
)

TOP_MOVIES_PER_GENRE = f"""
WITH {DATASET_CTES}, {GENRE_TAGS_CTE}, {fit("shrunk", ("movie_id",))},
rated AS (SELECT movie_id, e.n, mu + effect AS score FROM shrunk_movie_id e, shrunk_mean)
SELECT genre, (row_number() OVER (PARTITION BY genre ORDER BY tier, movie_id))::INT AS nr,
    movie_id, title, n, score
FROM {with_score_tiers_sql("rated JOIN tags USING (movie_id)", "score", 1e-12, "genre")} JOIN movies USING (movie_id)
QUALIFY nr <= 10
"""

SIMILAR_MOVIES = f"""
WITH {DATASET_CTES},
cells AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM train WHERE {HAS_BOTH_IDS})
),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, a.audience * b.audience AS sizes, count(*) AS common_users
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
)
SELECT movie_id,
    (row_number() OVER (
        PARTITION BY movie_id ORDER BY common_users * common_users / sizes DESC, other_movie_id
    ))::INT AS nr,
    other_movie_id, common_users, common_users / sqrt(sizes) AS similarity
FROM pairs QUALIFY nr <= 10
"""
