"""DuckDB SQL equivalents of the jobs in :mod:`halfstar.plans.study`."""

from halfstar.plans.scores_sql import model_comparison_sql, verdict
from halfstar.plans.shared_sql import (
    IS_VALID_RATING,
    PARSED_MOVIES_CTE,
    PARSED_RATINGS_CTE,
    fit,
    split,
)

_PREPARED_DATASET_CTES = f"""{PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE},
joined AS MATERIALIZED (
    SELECT user_id, movie_id, rating, rated_at, title, genres
    FROM parsed_ratings LEFT JOIN parsed_movies USING (movie_id) WHERE {IS_VALID_RATING}
),
{split("joined", ", title, genres")},
train AS (FROM sets WHERE set_name = 'train'),
test AS (FROM sets WHERE set_name = 'test'),
holdout AS (FROM sets WHERE set_name = 'holdout')"""

PREPARE_DATASETS = f"WITH {_PREPARED_DATASET_CTES} SELECT * FROM sets"

FILES_TO_HOLDOUT_SCORE = f"""
WITH {_PREPARED_DATASET_CTES}, {fit("final")}
SELECT 'test' AS set_name, * FROM {verdict("test")} UNION ALL SELECT 'holdout', * FROM {verdict("holdout")}
"""

FILES_TO_MODEL_REPORT = model_comparison_sql(_PREPARED_DATASET_CTES)
