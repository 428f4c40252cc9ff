"""DuckDB SQL reference queries for the exact results of :mod:`halfstar.plans.refinements`."""

from halfstar.plans.shared_sql import (
    RATED_AT_TIMESTAMP,
    DATASET_CTES,
    GENRE_TAGS_CTE,
    TEST_PREDICTIONS_CTES,
    EFFECT_KEYS,
    fit,
    round_to_half_stars,
    round_to_multiple,
    rmse,
    scored,
)

_MOVIE_USER_KEYS = ("movie_id", "user_id")
_TAGGED_RESIDUALS_CTES = f"""{DATASET_CTES}, {GENRE_TAGS_CTE}, {fit("base", _MOVIE_USER_KEYS)},
tagged AS (
    SELECT user_id, genre, rating - raw AS residual FROM {scored("base", "train", _MOVIE_USER_KEYS)} JOIN tags USING (movie_id)
)"""

SINGLE_GENRE_MODEL = f"""
WITH {_TAGGED_RESIDUALS_CTES},
effects AS (SELECT genre, count(*) AS n, sum(residual) / (count(*) + 4.755) AS effect FROM tagged GROUP BY genre),
bonuses AS (
    SELECT movie_id, avg(coalesce(effect, 0)) AS bonus FROM tags LEFT JOIN effects USING (genre) GROUP BY movie_id
)
SELECT *, (
    SELECT {rmse("least(greatest(raw + coalesce(bonus, 0), 0.5), 5)")}
    FROM {scored("base", "test", _MOVIE_USER_KEYS)} LEFT JOIN bonuses USING (movie_id)
) AS model_rmse
FROM effects
"""

USER_GENRE_AFFINITY = f"""
WITH {_TAGGED_RESIDUALS_CTES}
SELECT user_id, genre, count(*) AS n, sum(residual) / (count(*) + 4.755) AS affinity
FROM tagged WHERE user_id IS NOT NULL GROUP BY user_id, genre
"""

_TIME_EFFECT_KEYS = (*EFFECT_KEYS, "rating_month")

TIME_EFFECT_MODEL = f"""
WITH {DATASET_CTES},
dated_train AS (SELECT *, strftime({RATED_AT_TIMESTAMP}, '%Y-%m') AS rating_month FROM train),
dated_test AS (SELECT *, strftime({RATED_AT_TIMESTAMP}, '%Y-%m') AS rating_month FROM test),
{fit("timed", _TIME_EFFECT_KEYS, rows="dated_train")},
figures AS (
    FROM timed_rating_month
    UNION ALL BY NAME SELECT rating_month, avg(rating) AS mean_rating FROM dated_train GROUP BY ALL
    UNION ALL BY NAME SELECT rating_month, {rmse("prediction")} AS rmse_with
        FROM {scored("timed", "dated_test", _TIME_EFFECT_KEYS)} GROUP BY ALL
    UNION ALL BY NAME SELECT rating_month, {rmse("prediction")} AS rmse_without
        FROM {scored("timed", "dated_test")} GROUP BY ALL
)
SELECT rating_month, max(n) AS n, max(mean_rating) AS mean_rating, max(effect) AS effect,
    max(rmse_with) AS rmse_with, max(rmse_without) AS rmse_without
FROM figures GROUP BY rating_month HAVING max(n) > 0
"""

WHOLE_STAR_MODEL = f"""
WITH {TEST_PREDICTIONS_CTES},
habits AS (SELECT user_id, avg((rating = floor(rating))::DOUBLE) > 0.5 AS mostly_whole FROM train GROUP BY user_id),
choices AS (
    SELECT rating, mostly_whole, {round_to_half_stars("prediction")} AS half, greatest({round_to_multiple("prediction", 1)}, 1) AS whole
    FROM tested t LEFT JOIN habits h ON t.user_id IS NOT DISTINCT FROM h.user_id
)
SELECT rounding, avg((stars = rating)::DOUBLE) AS accuracy, {rmse("stars")} AS rmse
FROM (
    SELECT rating, unnest(['half', 'whole', 'per_user']) AS rounding,
        unnest([half, whole, if(mostly_whole, whole, half)]) AS stars
    FROM choices
)
GROUP BY rounding
"""
