"""DuckDB SQL equivalents of the jobs in :mod:`halfstar.plans.splits`."""

from halfstar.plans.shared_sql import (
    FINAL_MODEL_CTES,
    IS_VALID_RATING,
    rmse,
    scored,
    split,
)


def _flag_unseen_keys_sql(table: str) -> str:
    return f"""(
    SELECT *,
        NOT EXISTS (FROM ratings r WHERE r.movie_id IS NOT DISTINCT FROM t.movie_id) AS unseen_movie,
        NOT EXISTS (FROM ratings r WHERE r.user_id IS NOT DISTINCT FROM t.user_id) AS unseen_user
    FROM {table} t
)"""


THREE_WAY_SPLIT = f"WITH used AS (FROM ratings WHERE {IS_VALID_RATING}), {split('used')} SELECT * FROM sets"

SEMI_JOIN_KNOWN = f"""
SELECT user_id, movie_id, rating, rated_at FROM {_flag_unseen_keys_sql("test_ratings")} WHERE NOT (unseen_movie OR unseen_user)
"""

ANTI_JOIN_REMOVED = f"""
SELECT user_id, movie_id, rating, rated_at, title, genres, unseen_movie, unseen_user
FROM {_flag_unseen_keys_sql("holdout_ratings")} LEFT JOIN movies USING (movie_id)
WHERE unseen_movie OR unseen_user
"""

HOLDOUT_REPAIR = f"""
SELECT *, 'development' AS set_name, false AS moved FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, rated_at,
    if(unseen_movie OR unseen_user, 'development', 'holdout'), unseen_movie OR unseen_user
FROM {_flag_unseen_keys_sql("holdout_ratings")}
"""

SET_BALANCE = f"""
SELECT set_name, stars, count(*) AS n, (sum(count(*)) OVER (PARTITION BY set_name))::BIGINT AS set_rows,
    n / set_rows AS row_share
FROM (
    SELECT set_name, if({IS_VALID_RATING}, rating, NULL) AS stars
    FROM (
        SELECT 'train' AS set_name, rating FROM ratings
        UNION ALL SELECT 'test', rating FROM test_ratings
        UNION ALL SELECT 'holdout', rating FROM holdout_ratings
    )
)
GROUP BY set_name, stars
"""

_MATCHING_TRAIN_PAIR_SQL = (
    "FROM train t WHERE t.user_id = s.user_id AND t.movie_id = s.movie_id"
)

SPLIT_LEAKAGE_AUDIT = f"WITH {FINAL_MODEL_CTES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS set_name, count(*) AS n,
        count(*) FILTER (leaked) AS n_leaked, count(*) FILTER (copied) AS n_copies, {rmse("prediction")} AS rmse,
        {rmse("if(leaked, prediction, NULL)")} AS leaked_rmse, {rmse("if(leaked, NULL, prediction)")} AS clean_rmse
    FROM (
        SELECT *, EXISTS ({_MATCHING_TRAIN_PAIR_SQL}) AS leaked,
            EXISTS ({_MATCHING_TRAIN_PAIR_SQL} AND t.rating = s.rating AND t.rated_at IS NOT DISTINCT FROM s.rated_at) AS copied
        FROM {scored("final", name)} s
    )""" for name in ("test", "holdout"))
