"""DuckDB SQL reference queries for :mod:`halfstar.plans.profiles`."""

from halfstar.plans.shared_sql import (
    IS_VALID_RATING,
    DATASET_CTES,
    GENRE_TAGS_CTE,
    unpivot_dimensions,
    with_genres,
)

_KEYED_HISTORY_CTES = f"history AS {with_genres('ratings', 'true')}, keyed AS {unpivot_dimensions('history')}"

_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
    "title": "string",
    "genres": "string",
}

TABLE_PROFILE = (
    "WITH joined AS (FROM ratings LEFT JOIN movies USING (movie_id))"
    + " UNION ALL ".join(
        f"""
    SELECT {position} AS column_no, '{name}' AS column_name, '{data_type}' AS column_type,
        count(*) AS n_rows, count(*) - count({name}) AS n_null
    FROM joined"""
        for position, (name, data_type) in enumerate(_COLUMN_TYPES.items(), start=1)
    )
)

DISTINCT_KEYS = (
    f"WITH {_KEYED_HISTORY_CTES} SELECT DISTINCT dimension, key_value FROM keyed"
)

DISTINCT_COUNTS = (
    f"SELECT dimension, count(*) AS n_keys FROM ({DISTINCT_KEYS}) GROUP BY ALL"
)

RATING_SUMMARY = """
SELECT 'Ratings in general' AS description, count(*) AS n, min(rating) AS min_value, max(rating) AS max_value,
    avg(rating) AS mean_value, median(rating) AS median_value
FROM ratings WHERE isfinite(rating)
"""

GROUP_RATING_STATS = f"""
WITH {_KEYED_HISTORY_CTES}
SELECT dimension, key_value, count(*) AS rating_count,
    avg(rating) FILTER ({IS_VALID_RATING}) AS mean_rating
FROM keyed GROUP BY ALL
"""

GROUP_COUNT_SUMMARY = f"""
SELECT dimension, min(rating_count) AS min_count, max(rating_count) AS max_count,
    avg(rating_count) AS mean_count, median(rating_count) AS median_count
FROM ({GROUP_RATING_STATS}) GROUP BY ALL
"""

RATING_HISTOGRAM = """
WITH used AS (FROM ratings WHERE rating BETWEEN 0 AND 5),
bins AS (
    SELECT center, count(rating) AS n
    FROM (SELECT range / 2 AS center FROM range(11))
    LEFT JOIN (SELECT rating, rating = min(rating) OVER () AS smallest FROM used)
        ON if(smallest, rating >= center - 0.25 AND rating < center + 0.25,
            rating > center - 0.25 AND rating <= center + 0.25)
    GROUP BY center
)
SELECT center, n, (SELECT avg(rating) FROM used) AS mean_rating FROM bins
QUALIFY center BETWEEN min(if(n > 0, center, NULL)) OVER () AND max(if(n > 0, center, NULL)) OVER ()
"""

GROUP_MEAN_HISTOGRAM = f"""
WITH {DATASET_CTES},
means AS (
    SELECT dimension, sum(20 * rating)::BIGINT AS twentieths, count(*) AS n
    FROM {unpivot_dimensions("train")} GROUP BY dimension, key_value
),
placed AS (
    SELECT dimension, twentieths / n = min(twentieths / n) OVER (PARTITION BY dimension) AS smallest,
        (twentieths + n - if(smallest, 0, 1)) // (2 * n) AS bin_no
    FROM means
),
bins AS (SELECT dimension, unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no FROM placed GROUP BY dimension)
SELECT dimension, bin_no::INT AS bin_no, bin_no / 10 AS center, count(placed.bin_no) AS n
FROM bins LEFT JOIN placed USING (dimension, bin_no) GROUP BY ALL
"""

POPULARITY_CURVE = f"""
WITH {_KEYED_HISTORY_CTES}
SELECT dimension, key_value, rating_count,
    row_number() OVER (
        PARTITION BY dimension ORDER BY rating_count DESC, key_id NULLS LAST, key_value NULLS LAST
    ) AS nr,
    avg(rating_count) OVER (PARTITION BY dimension) AS mean_count
FROM (SELECT dimension, key_value, key_id, count(*) AS rating_count FROM keyed GROUP BY ALL)
"""

SINGLE_GENRE_STATS = f"""
WITH {DATASET_CTES}, {GENRE_TAGS_CTE}
SELECT genre, count(*) AS rating_count, count(DISTINCT train.movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, avg((rating = floor(rating))::DOUBLE) AS whole_share
FROM train LEFT JOIN tags USING (movie_id) GROUP BY genre
"""


def _report_values_sql(rows: str) -> str:
    return f"""(
    SELECT 'Ratings in general' AS description, rating AS amount FROM {rows}
    UNION ALL SELECT 'Rating counts for movies', count(*) FROM {rows} GROUP BY movie_id
    UNION ALL SELECT 'Rating counts for users', count(*) FROM {rows} GROUP BY user_id
    UNION ALL SELECT 'Rating counts for genres', count(*) FROM {rows} GROUP BY genres
)"""


EXPLORATION_REPORT = f"""
WITH {DATASET_CTES}
SELECT description, min(amount) AS min_value, max(amount) AS max_value,
    if(description LIKE '%genres', avg(amount), round_even(100 * sum(amount) / count(*), 0) / 100) AS mean_value,
    median(amount) AS median_value, count(*) AS test_n, train_n
FROM {_report_values_sql("test")}
JOIN (SELECT description, count(*) AS train_n FROM {_report_values_sql("train")} GROUP BY ALL) USING (description)
GROUP BY description, train_n
"""
