"""DuckDB SQL reference queries for :mod:`halfstar.plans.serving`."""

from halfstar.plans.shared_sql import (
    FINAL_MODEL_CTES,
    DATASET_CTES,
    fit,
    round_to_half_stars,
    model_effects_sql,
    rmse,
    scored,
    with_genres,
)

TRAIN_FINAL_MODEL = (
    f"WITH {FINAL_MODEL_CTES} SELECT * FROM {model_effects_sql('final')}"
)

PREDICT_RATINGS = f"""
WITH {FINAL_MODEL_CTES}
SELECT request_id, user_id, movie_id, raw AS raw_prediction, prediction, {round_to_half_stars("prediction")} AS stars
FROM {scored("final", with_genres("score_requests", "true"))}
"""

REFRESH_MODEL = f"""
WITH {FINAL_MODEL_CTES},
enlarged AS (FROM train UNION ALL BY NAME FROM {with_genres("(SELECT DISTINCT * FROM rating_feed)")}),
{fit("fresh", rows="enlarged")}
SELECT a.dimension, a.key_value, b.effect AS old_effect, a.effect AS new_effect, a.n
FROM {model_effects_sql("fresh")} a
LEFT JOIN {model_effects_sql("final")} b ON a.dimension = b.dimension AND a.key_value IS NOT DISTINCT FROM b.key_value
"""

MEDIAN_MODEL = f"""
WITH {DATASET_CTES} SELECT request_id, user_id, movie_id, (SELECT median(rating) FROM train) AS prediction FROM score_requests
"""

RETRAIN_AND_PROMOTE = f"""
WITH {FINAL_MODEL_CTES},
received AS (
    SELECT *, received_at > (SELECT max(received_at) FROM rating_feed) - INTERVAL 168 HOURS AS is_trial
    FROM {with_genres("(SELECT DISTINCT * FROM rating_feed)")}
),
trial AS (FROM received WHERE is_trial),
enlarged AS (FROM train UNION ALL BY NAME FROM received WHERE NOT is_trial),
penalties AS (SELECT range::DOUBLE AS penalty FROM range(1, 12)),
{fit("tried", penalty="penalty", rows="(FROM enlarged, penalties)", per="penalty")},
curve AS (
    SELECT penalty, {rmse("raw")} AS rmse FROM {scored("tried", "(FROM test, penalties)", per="penalty")} GROUP BY ALL
),
chosen AS (SELECT coalesce(min(penalty), 1) AS penalty FROM curve WHERE rmse <= (SELECT min(rmse) FROM curve) + 1e-12),
defended AS (SELECT count(*) AS n, {rmse("prediction")} AS rmse FROM {scored("final", "trial")}),
challenged AS (SELECT {rmse("prediction")} AS rmse FROM {scored("tried", "(FROM trial, chosen)", per="penalty")}),
outcome AS (SELECT n, d.rmse AS old_rmse, c.rmse AS new_rmse FROM defended d, challenged c)
SELECT 'current' AS model_name, 4.755::DOUBLE AS penalty, (SELECT count(*) FROM train) AS n_train, n AS n_trial,
    old_rmse AS rmse, (old_rmse - new_rmse > 1e-9) IS NOT TRUE AS is_served
FROM outcome
UNION ALL
SELECT 'challenger', penalty, (SELECT count(*) FROM enlarged), n, new_rmse, (old_rmse - new_rmse > 1e-9) IS TRUE
FROM outcome, chosen
"""
