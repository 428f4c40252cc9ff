"""DuckDB reference queries for :mod:`halfstar.plans.diagnostics`."""

from halfstar.plans.shared_sql import (
    GENRE_TAGS_CTE,
    TEST_PREDICTIONS_CTES,
    round_to_half_stars,
    rmse,
    with_score_tiers_sql,
)

PREDICTION_RANGE = f"""
WITH {TEST_PREDICTIONS_CTES}
SELECT 'Rating range after prediction' AS description, min(raw) AS min_value, max(raw) AS max_value,
    round_even(avg(raw), 2) AS mean_value, median(raw) AS median_value
FROM tested
"""

CLAMP_IMPACT = f"""
WITH {TEST_PREDICTIONS_CTES},
banded AS (
    SELECT *, unnest(['all', CASE WHEN raw < 0.5 THEN 'below' WHEN raw > 5 THEN 'above' ELSE 'inside' END]) AS band
    FROM tested
)
SELECT band, count(raw) AS n, {rmse("raw")} AS raw_rmse, {rmse("prediction")} AS clamped_rmse
FROM (SELECT unnest(['below', 'above', 'inside', 'all']) AS band) LEFT JOIN banded USING (band) GROUP BY band
"""

ROUNDED_CONFUSION = f"""
WITH {TEST_PREDICTIONS_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY rating) AS row_share
FROM (SELECT rating, {round_to_half_stars("prediction")} AS predicted_stars, count(*) AS n FROM tested GROUP BY ALL)
"""

ERROR_BY_SUPPORT = f"""
WITH {TEST_PREDICTIONS_CTES}
SELECT coalesce(pow(10, length(movie_id_n::VARCHAR) - 1), 0)::BIGINT AS movie_support,
    coalesce(pow(10, length(user_id_n::VARCHAR) - 1), 0)::BIGINT AS user_support,
    count(*) AS n, {rmse("prediction")} AS rmse, avg(prediction - rating) AS mean_error
FROM tested GROUP BY ALL
"""

ERROR_BY_GENRE = f"""
WITH {TEST_PREDICTIONS_CTES}, {GENRE_TAGS_CTE}
SELECT genre, count(*) AS n, {rmse("prediction")} AS rmse, avg(prediction - rating) AS mean_error
FROM tested LEFT JOIN tags USING (movie_id) GROUP BY genre
"""

PREDICTION_CALIBRATION = f"""
WITH {TEST_PREDICTIONS_CTES}
SELECT {round_to_half_stars("prediction")} AS predicted_stars, count(*) AS n, avg(prediction) AS mean_prediction,
    avg(rating) AS mean_rating, {rmse("prediction")} AS rmse
FROM tested GROUP BY ALL
"""

WORST_PREDICTED_MOVIES = f"""
WITH {TEST_PREDICTIONS_CTES},
totals AS (SELECT movie_id, count(*) AS n, sum(pow(prediction - rating, 2)) AS squared_error FROM tested GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY tier, movie_id NULLS LAST))::INT AS nr,
    movie_id, title, n, squared_error, squared_error / sum(squared_error) OVER () AS error_share
FROM {with_score_tiers_sql("totals", "squared_error", 1e-9)} LEFT JOIN movies USING (movie_id) QUALIFY nr <= 100
"""

RANKING_QUALITY = f"""
WITH {TEST_PREDICTIONS_CTES},
placed AS (
    SELECT user_id, rating,
        row_number() OVER (PARTITION BY user_id ORDER BY tier, rating) AS place,
        row_number() OVER (PARTITION BY user_id ORDER BY rating DESC) AS best_place
    FROM {with_score_tiers_sql("tested", "raw", 1e-9, "user_id")} WHERE user_id IS NOT NULL
)
SELECT user_id, count(*) AS n,
    sum(rating / log2(place + 1)) FILTER (place <= 10)
        / sum(rating / log2(best_place + 1)) FILTER (best_place <= 10) AS ndcg
FROM placed GROUP BY user_id HAVING n >= 2
"""
