"""DuckDB reference queries for the final results of :mod:`halfstar.streaming.jobs`."""

from halfstar.plans.shared_sql import (
    HAS_BOTH_IDS,
    FINAL_MODEL_CTES,
    IS_VALID_RATING,
    PARSED_RATINGS_CTE,
    RATED_AT_TIMESTAMP,
    rmse,
    scored,
    with_genres,
)

_COUNTED = f"counted AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"

STREAM_LOAD_RATINGS = f"""
WITH {PARSED_RATINGS_CTE}
SELECT user_id, movie_id, rating, rated_at, title, genres
FROM parsed_ratings LEFT JOIN movies USING (movie_id) WHERE {IS_VALID_RATING}
"""

STREAM_MOVIE_EFFECTS = f"""
WITH {_COUNTED}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
    sum(rating - (SELECT avg(rating) FROM counted)) / (count(*) + 4.755) AS effect
FROM counted GROUP BY movie_id
"""

STREAM_LATEST_RATINGS = f"""
WITH {_COUNTED}
SELECT user_id, movie_id, rating, rated_at, event_id, count(*) OVER pair AS n_events
FROM counted WHERE {HAS_BOTH_IDS}
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1
"""

STREAM_PREDICT_RATINGS = f"""
WITH {FINAL_MODEL_CTES}
SELECT request_id, prediction, user_id_n IS NULL AS unseen_user, movie_id_n IS NULL AS unseen_movie
FROM {scored("final", with_genres("score_requests", "true"))}
"""

STREAM_DAILY_ERROR = f"""
WITH {FINAL_MODEL_CTES}, {_COUNTED}
SELECT received_at::DATE AS received_day, count(*) AS n, {rmse("prediction")} AS rmse,
    avg(prediction - rating) AS mean_error
FROM {scored("final", with_genres("counted"))} GROUP BY ALL
"""

STREAM_DAILY_POPULARITY = f"""
WITH {_COUNTED},
totals AS (
    SELECT ({RATED_AT_TIMESTAMP})::DATE AS rating_day, movie_id, count(*) AS n, avg(rating) AS mean_rating
    FROM counted WHERE movie_id IS NOT NULL AND rating_day IS NOT NULL GROUP BY ALL
)
SELECT rating_day, (row_number() OVER (PARTITION BY rating_day ORDER BY n DESC, movie_id))::INT AS nr,
    movie_id, title, n, mean_rating
FROM totals LEFT JOIN movies USING (movie_id) QUALIFY nr <= 10
"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {_COUNTED}
SELECT request_id, event_id, user_id, movie_id, rating,
    (epoch_us(received_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM score_requests JOIN counted USING (user_id, movie_id)
WHERE received_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
"""
