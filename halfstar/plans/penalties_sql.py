"""DuckDB reference queries for :mod:`halfstar.plans.penalties`, fitting each model separately."""

from itertools import permutations

from halfstar.plans.shared_sql import (
    DATASET_CTES,
    EFFECT_KEYS,
    accuracy,
    fit,
    rmse,
    scored,
)


def _penalty_curve_sql(penalty_table: str, keys: tuple[str, ...] = EFFECT_KEYS) -> str:
    """Build a subquery returning ``penalty``, ``rmse`` and ``accuracy`` for a table of distinct penalties."""
    return f"""(
    WITH {fit("tried", keys, "penalty", f"(FROM train, {penalty_table})", "penalty")}
    SELECT penalty, {rmse("raw")} AS rmse, {accuracy("raw")} AS accuracy
    FROM {scored("tried", f"(FROM test, {penalty_table})", keys, "penalty")} GROUP BY penalty
)"""


PENALTY_SWEEP = f"""
WITH {DATASET_CTES},
grids (grid, nr, penalty) AS (
    SELECT 'coarse', range + 1, (range + 1)::DOUBLE FROM range(11)
    UNION ALL SELECT 'fine', range + 1, 4 + range / 4 FROM range(9)
    UNION ALL SELECT 'finest', range + 1, (4700 + 25 * range) / 1000 FROM range(9)
)
SELECT grid, nr::INT AS nr, penalty, rmse
FROM grids JOIN {_penalty_curve_sql("(SELECT DISTINCT penalty FROM grids)")} USING (penalty)
"""

_IS_BEST_COLUMN = "row_number() OVER (ORDER BY round(rmse, 12), penalty) = 1 AS is_best"

TUNE_PENALTY = f"""
WITH {DATASET_CTES},
coarse_grid AS (SELECT range::DOUBLE AS penalty FROM range(1, 12)),
coarse AS MATERIALIZED (SELECT penalty, rmse, {_IS_BEST_COLUMN} FROM {_penalty_curve_sql("coarse_grid")}),
fine_grid AS (SELECT penalty + range / 4 AS penalty FROM coarse, range(-4, 5) WHERE is_best)
SELECT 'coarse' AS stage, * FROM coarse
UNION ALL SELECT 'fine', penalty, rmse, {_IS_BEST_COLUMN} FROM {_penalty_curve_sql("fine_grid")}
"""

PENALTY_ESTIMATES = f"""
WITH {DATASET_CTES}, {fit("base", ("movie_id",))},
residuals AS (
    SELECT 'movie' AS dimension, movie_id AS member_id, rating AS residual FROM train
    UNION ALL SELECT 'user', user_id, rating - raw FROM {scored("base", "train", ("movie_id",))}
),
centered AS (
    SELECT *, avg(residual) OVER own AS own_mean, count(*) OVER own AS own_rows,
        avg(residual) OVER (PARTITION BY dimension) AS overall_mean
    FROM residuals WINDOW own AS (PARTITION BY dimension, member_id)
)
SELECT dimension, count(DISTINCT [member_id]) AS n_keys,
    sum(pow(residual - own_mean, 2)) / (count(*) - n_keys) AS noise_variance,
    (sum(pow(own_mean - overall_mean, 2)) - (n_keys - 1) * noise_variance) / (count(*) - avg(own_rows))
        AS effect_variance,
    if(effect_variance > 0, noise_variance / effect_variance, NULL) AS penalty
FROM centered GROUP BY dimension
"""

_STAGE_PENALTY_COLUMNS = ("movie_penalty", "user_penalty", "genres_penalty")
_STAGE_PENALTY_COLUMNS_SQL = ", ".join(_STAGE_PENALTY_COLUMNS)

PER_STAGE_PENALTY_GRID = f"""
WITH {DATASET_CTES},
choices AS (FROM {", ".join(f"(SELECT unnest([1, 3, 5, 7, 9, 11]) AS {name})" for name in _STAGE_PENALTY_COLUMNS)}),
{fit("tried", EFFECT_KEYS, _STAGE_PENALTY_COLUMNS, "(FROM train, choices)", _STAGE_PENALTY_COLUMNS_SQL)}
SELECT {_STAGE_PENALTY_COLUMNS_SQL}, {rmse("raw")} AS rmse FROM {scored("tried", "(FROM test, choices)", per=_STAGE_PENALTY_COLUMNS_SQL)} GROUP BY ALL
"""

CROSS_VALIDATED_PENALTY = f"""
WITH {DATASET_CTES},
folded AS (SELECT train.*, coalesce((rated_at % 5 + 5) % 5, 0) AS fold, range::INT AS penalty FROM train, range(1, 12)),
others AS (SELECT folded.* EXCLUDE (fold), range AS fold FROM folded, range(5) WHERE folded.fold <> range),
{fit("tried", EFFECT_KEYS, "penalty", "others", "penalty, fold")},
losses AS (
    SELECT penalty, fold, count(*) AS n, sum(pow(raw - rating, 2)) AS loss
    FROM {scored("tried", "folded", per="penalty, fold")} GROUP BY ALL
)
SELECT penalty, sqrt(sum(loss) / sum(n)) AS rmse,
    min(sqrt(loss / n)) AS min_fold_rmse, max(sqrt(loss / n)) AS max_fold_rmse
FROM losses GROUP BY penalty
"""

_PENALTY_CHOICES_SQL = "(SELECT unnest([0, 4.755])::DOUBLE AS penalty)"

EFFECT_ORDER_SEARCH = f"WITH {DATASET_CTES}" + " UNION ALL ".join(
    f"\nSELECT '{'+'.join(keys).replace('_id', '')}' AS effect_order, * FROM {_penalty_curve_sql(_PENALTY_CHOICES_SQL, keys)}"
    for length in (1, 2, 3)
    for keys in permutations(EFFECT_KEYS, length)
)
