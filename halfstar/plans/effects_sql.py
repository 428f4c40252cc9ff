"""DuckDB reference queries for :mod:`halfstar.plans.effects`."""

from halfstar.plans.shared_sql import (
    DATASET_CTES,
    unpivot_dimensions,
    fit,
    model_effects_sql,
    scored,
    with_genres,
)

_SINGLE_EFFECTS_CTE = f"""single AS (
    SELECT dimension, key_value, key_id, avg(rating - (SELECT avg(rating) FROM train)) AS effect, count(*) AS n
    FROM {unpivot_dimensions("train")} GROUP BY dimension, key_value, key_id
)"""

SINGLE_KEY_EFFECTS = f"WITH {DATASET_CTES}, {_SINGLE_EFFECTS_CTE} SELECT dimension, key_value, effect, n FROM single"

SEQUENTIAL_EFFECTS = f"WITH {DATASET_CTES}, {fit('plain', penalty='0')} SELECT * FROM {model_effects_sql('plain')}"

EFFECT_HEAD = f"""
WITH {DATASET_CTES}, {_SINGLE_EFFECTS_CTE}, {fit("plain", ("movie_id", "user_id"), "0")}
SELECT dimension AS effect_table,
    (row_number() OVER (PARTITION BY dimension ORDER BY key_id NULLS LAST, key_value NULLS LAST))::INT AS nr,
    key_value, effect, n
FROM (FROM single UNION ALL SELECT 'user_after_movie', user_id::VARCHAR, user_id, effect, n FROM plain_user_id)
QUALIFY nr <= 6
"""

ATTACH_EFFECTS = f"""
WITH {DATASET_CTES}, {fit("plain", penalty="0")}
SELECT user_id, movie_id, rating, rated_at, movie_id_effect AS movie_effect, user_id_effect AS user_effect,
    genres_effect, raw AS prediction
FROM {scored("plain", with_genres("test_ratings", "true"))}
"""

SHRINKAGE_IMPACT = f"""
WITH {DATASET_CTES},
totals AS (SELECT movie_id, count(*) AS n, sum((2 * rating)::BIGINT) AS halves FROM train GROUP BY movie_id),
centered AS (
    SELECT *, 2 * sum(n) OVER () AS scale, halves * sum(n) OVER () - n * sum(halves) OVER () AS surplus FROM totals
)
SELECT movie_id, title, n, surplus / scale / n AS plain_effect, surplus / scale / (n + 4.755) AS shrunk_effect,
    row_number() OVER (ORDER BY halves / n DESC, movie_id NULLS LAST) AS plain_rank,
    row_number() OVER (ORDER BY surplus / (1000 * n + 4755) DESC, movie_id NULLS LAST) AS shrunk_rank
FROM centered LEFT JOIN movies USING (movie_id)
"""

_PRIOR_ROWS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
)
_PAST_EFFECT_COLUMNS = ", ".join(
    f"""count(*) OVER same_{name} AS {name}_n,
    coalesce((sum(rating) OVER same_{name} - {name}_n * past_mean) / ({name}_n + 4.755), 0) AS {name}_effect"""
    for name in ("movie", "user", "genres")
)

POINT_IN_TIME_EFFECTS = f"""
WITH {DATASET_CTES}
SELECT user_id, movie_id, rating, rated_at, avg(rating) OVER ({_PRIOR_ROWS_WINDOW}) AS past_mean, {_PAST_EFFECT_COLUMNS}
FROM train WHERE rated_at IS NOT NULL
WINDOW same_movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW}), same_user AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW}),
    same_genres AS (PARTITION BY genres {_PRIOR_ROWS_WINDOW})
"""
