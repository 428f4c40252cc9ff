"""DuckDB SQL reference queries for :mod:`halfstar.plans.scores`."""

from halfstar.plans.shared_sql import (
    FINAL_MODEL_CTES,
    RATED_AT_TIMESTAMP,
    DATASET_CTES,
    accuracy,
    fit,
    round_to_half_stars,
    rmse,
    scored,
)

_METRIC_COLUMNS = (
    f"count(*) AS n, {rmse('prediction')} AS rmse, {accuracy('prediction')} AS accuracy"
)

_MODEL_STEPS_CTES = f"""{fit("plain", penalty="0")}, {fit("final")},
{fit("solo", ("user_id",), "0")}, {fit("alone", ("genres",), "0")},
steps (step, model_name, rating, prediction) AS (
    SELECT 1, 'median alone', rating, (SELECT median(rating) FROM train) FROM test
    UNION ALL SELECT 2, 'mean alone', rating, raw FROM {scored("plain", "test", ())}
    UNION ALL SELECT 3, 'mean+user effect', rating, raw FROM {scored("solo", "test", ("user_id",))}
    UNION ALL SELECT 4, 'mean+movie effect', rating, raw FROM {scored("plain", "test", ("movie_id",))}
    UNION ALL SELECT 5, 'mean+genres effect', rating, raw FROM {scored("alone", "test", ("genres",))}
    UNION ALL SELECT 6, 'mean+movie+user effect', rating, raw FROM {scored("plain", "test", ("movie_id", "user_id"))}
    UNION ALL SELECT 7, 'mean+movie+user+genres effect', rating, raw FROM {scored("plain", "test")}
    UNION ALL SELECT 8, 'mean+movie+user+genres+lambda', rating, raw FROM {scored("final", "test")}
    UNION ALL SELECT 9, 'mean+movie+user+genres+lambda+interval', rating, prediction FROM {scored("final", "test")}
    UNION ALL SELECT 10, 'Final holdout test', rating, prediction FROM {scored("final", "holdout")}
)"""


def model_comparison_sql(dataset_ctes: str) -> str:
    """Build the ten-row model comparison query from CTEs defining ``train``, ``test`` and ``holdout``."""
    return f"WITH {dataset_ctes}, {_MODEL_STEPS_CTES} SELECT step, model_name, {_METRIC_COLUMNS} FROM steps GROUP BY step, model_name"


def verdict(rows: str) -> str:
    """Build a subquery with the final model's metrics on ``rows`` and whether its RMSE meets the target."""
    return f"(SELECT {_METRIC_COLUMNS}, rmse < 0.8649 AS meets_target FROM {scored('final', rows)})"


MODEL_COMPARISON = f"SELECT * EXCLUDE (n) FROM ({model_comparison_sql(DATASET_CTES)})"

CONSTANT_BASELINES = f"""
WITH {DATASET_CTES}, {_MODEL_STEPS_CTES}
SELECT model_name, prediction, {_METRIC_COLUMNS} FROM steps WHERE step <= 2 GROUP BY model_name, prediction
"""

EVALUATE_ROUNDED = f"""
WITH {DATASET_CTES}, {_MODEL_STEPS_CTES}
SELECT model_name, {rmse("prediction")} AS rmse, {rmse(round_to_half_stars("prediction"))} AS rounded_rmse,
    {accuracy("prediction")} AS accuracy
FROM steps WHERE step BETWEEN 2 AND 5 GROUP BY model_name
"""

RANK_EFFECTS = f"""
WITH errors AS ({EVALUATE_ROUNDED})
SELECT dimension, rmse, (SELECT rmse FROM errors WHERE model_name = 'mean alone') - rmse AS rmse_drop,
    (row_number() OVER (ORDER BY round(rmse, 12), place))::INT AS nr
FROM (VALUES (1, 'movie'), (2, 'user'), (3, 'genres')) d (place, dimension)
JOIN errors ON model_name = 'mean+' || dimension || ' effect'
"""

HOLDOUT_EVALUATION = f"WITH {FINAL_MODEL_CTES} SELECT 'Final holdout test' AS model_name, * FROM {verdict('holdout')}"

PAIRED_MODEL_TEST = f"""
WITH {FINAL_MODEL_CTES}, {fit("plain", penalty="0")},
shrunk AS (SELECT user_id, movie_id, genres, rating, raw AS p4, prediction AS p5 FROM {scored("final", "test")}),
chain AS (
    SELECT rating, mu AS p0, p0 + coalesce(movie_id_effect, 0) AS p1,
        p1 + coalesce(user_id_effect, 0) AS p2, raw AS p3, p4, p5
    FROM {scored("plain", "shrunk")}, plain_mean
),
gains AS (
    SELECT unnest(['movie', 'user', 'genres', 'penalty', 'clamp']) AS step_name,
        pow(unnest([p0, p1, p2, p3, p4]) - rating, 2) - pow(unnest([p1, p2, p3, p4, p5]) - rating, 2) AS gain
    FROM chain
)
SELECT step_name, count(*) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS standard_error
FROM gains GROUP BY step_name
"""

YEARLY_BACKTEST = f"""
WITH {DATASET_CTES},
dated AS (SELECT *, year({RATED_AT_TIMESTAMP})::INT AS cutoff FROM train WHERE cutoff IS NOT NULL),
past AS (
    SELECT d.* EXCLUDE (cutoff), y.cutoff FROM dated d JOIN (SELECT DISTINCT cutoff FROM dated) y ON d.cutoff < y.cutoff
),
{fit("yearly", rows="past", per="cutoff")}
SELECT cutoff AS rating_year, n AS n_train, count(*) AS n_test, {rmse("prediction")} AS rmse,
    avg((movie_id_n IS NULL OR user_id_n IS NULL)::DOUBLE) AS cold_share
FROM {scored("yearly", "dated", per="cutoff")} JOIN yearly_mean USING (cutoff) GROUP BY cutoff, n
"""
