"""DuckDB reference queries for :mod:`halfstar.plans.ingest`."""

from halfstar.plans.shared_sql import (
    HAS_BOTH_IDS,
    IS_VALID_RATING,
    PARSED_MOVIES_CTE,
    PARSED_RATINGS_CTE,
)

LOAD_RATINGS = f"WITH {PARSED_RATINGS_CTE} SELECT user_id, movie_id, rating, rated_at FROM parsed_ratings"

LOAD_MOVIES = (
    f"WITH {PARSED_MOVIES_CTE} SELECT movie_id, title, genres FROM parsed_movies"
)

_FIELDS_BY_EXPORT = {
    "rating": ("user_id", "movie_id", "rating", "rated_at"),
    "movie": ("movie_id", "title", "genres"),
}

UNREADABLE_FIELDS = f"WITH {PARSED_RATINGS_CTE}, {PARSED_MOVIES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{export}_lines' AS export, '{name}' AS field_name, count(*) FILTER (piece = '') AS n_missing,
        count(*) FILTER (piece <> '' AND {name} IS NULL) AS n_unreadable, count({name}) FILTER (piece <> '') AS n_parsed
    FROM (SELECT *, trim(split_part(raw_line, '::', {position}), ' ' || chr(9)) AS piece FROM parsed_{export}s)"""
    for export, field_names in _FIELDS_BY_EXPORT.items()
    for position, name in enumerate(field_names, start=1)
)

ENRICH_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

QUARANTINE_RATING_LINES = f"""
WITH {PARSED_RATINGS_CTE} SELECT line_no, raw_line, reason FROM parsed_ratings WHERE reason IS NOT NULL
"""

QUARANTINE_MOVIE_LINES = f"""
WITH {PARSED_MOVIES_CTE} SELECT line_no, raw_line, reason FROM parsed_movies WHERE reason IS NOT NULL
"""

RATINGS_QUALITY_AUDIT = f"""
SELECT check_name, n_rows, n_rows / (SELECT count(*) FROM ratings) AS row_share
FROM (
    SELECT 'null_user_id' AS check_name, count(*) AS n_rows FROM ratings WHERE user_id IS NULL
    UNION ALL SELECT 'null_movie_id', count(*) FROM ratings WHERE movie_id IS NULL
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'null_rated_at', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'off_scale', count(*) FROM ratings WHERE NOT {IS_VALID_RATING}
    UNION ALL SELECT 'unlisted_movie', count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'surplus_copy', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) FROM ratings
    UNION ALL SELECT 'surplus_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings WHERE {HAS_BOTH_IDS}
)
"""

MERGE_NEW_RATINGS = f"""
SELECT user_id, movie_id, rating, rated_at,
    CASE WHEN bool_and(from_feed) OVER pair THEN 'inserted' WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS from_feed FROM ratings UNION ALL BY NAME SELECT *, true AS from_feed FROM rating_feed)
WHERE {HAS_BOTH_IDS} AND {IS_VALID_RATING}
WINDOW pair AS (PARTITION BY user_id, movie_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1
"""

NATURAL_ANTI_JOIN = f"""
SELECT o.* FROM ({ENRICH_RATINGS}) o ANTI JOIN ({MERGE_NEW_RATINGS}) n
    ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in _FIELDS_BY_EXPORT["rating"])}
"""

MERGE_CATALOG_EXPORT = f"""
WITH {PARSED_MOVIES_CTE}
SELECT movie_id, coalesce(e.title, m.title) AS title, coalesce(e.genres, m.genres) AS genres,
    CASE WHEN m.movie_id IS NULL THEN 'inserted'
        WHEN e.movie_id IS NULL OR (e.title = m.title AND e.genres = m.genres) THEN 'kept'
        ELSE 'updated' END AS outcome
FROM movies m FULL JOIN (FROM parsed_movies WHERE reason IS NULL) e USING (movie_id)
"""
