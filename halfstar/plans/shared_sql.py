"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries follow each job's definition as directly as possible and are not designed to scale. They
expect each site table to be registered as a view of the same name.
"""

IS_VALID_RATING = "rating IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
HAS_BOTH_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"
RATED_AT_TIMESTAMP = "CASE WHEN rated_at >= 31536000 AND rated_at < 4102444800 THEN make_timestamp(rated_at * 1000000) END"
EFFECT_KEYS = ("movie_id", "user_id", "genres")

GENRE_TAGS_CTE = """tags AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies) WHERE genre <> ''
)"""


def with_genres(table: str, where: str = IS_VALID_RATING) -> str:
    """Build a subquery that left-joins each movie's genres string to ``table`` and filters by ``where``."""
    return f"(SELECT r.*, m.genres FROM {table} r LEFT JOIN movies m USING (movie_id) WHERE {where})"


DATASET_CTES = f"""train AS {with_genres("ratings")},
test AS {with_genres("test_ratings")},
holdout AS {with_genres("holdout_ratings")}"""


def unpivot_dimensions(rows: str) -> str:
    """Unpivot each row into three, adding ``dimension``, ``key_value`` and, for IDs, a numeric ``key_id``."""
    return f"""(
    SELECT 'movie' AS dimension, movie_id::VARCHAR AS key_value, movie_id AS key_id, * FROM {rows}
    UNION ALL SELECT 'user', user_id::VARCHAR, user_id, * FROM {rows}
    UNION ALL SELECT 'genres', genres, NULL, * FROM {rows}
)"""


def clamp_to_star_range(expr: str) -> str:
    """Clamp ``expr`` to the star range, 0.5 to 5."""
    return f"least(greatest({expr}, 0.5), 5)"


def round_to_multiple(expr: str, step: float) -> str:
    """Round ``expr`` to a multiple of ``step``, rounding half to even within 1e-9 of a midpoint."""
    midpoint = f"(floor(({expr}) / {step}) + 0.5)"
    return f"{step} * round_even(if(abs({expr} - {midpoint} * {step}) <= 1e-9, {midpoint}, ({expr}) / {step}), 0)"


def round_to_half_stars(expr: str) -> str:
    """Round ``expr`` to the nearest half star between 0 and 5."""
    return f"least(greatest({round_to_multiple(expr, 0.5)}, 0), 5)"


def rmse(prediction: str) -> str:
    """Build an aggregate for the root mean squared error of ``prediction``."""
    return f"sqrt(avg(pow({prediction} - rating, 2)))"


def accuracy(prediction: str) -> str:
    """Build an aggregate for the fraction of ratings that equal ``prediction`` rounded to half stars."""
    return f"avg(({round_to_half_stars(prediction)} = rating)::DOUBLE)"


def fit(
    model_name: str,
    keys: tuple[str, ...] = EFFECT_KEYS,
    penalty="4.755",
    rows: str = "train",
    per: str = "",
) -> str:
    """Build the CTEs that fit a model: ``<model_name>_mean`` and ``<model_name>_<key>`` for each key.

    ``penalty`` is a single expression or one per key. ``per`` lists grouping columns of ``rows``;
    a separate model is fitted for each group.
    """
    penalties = [penalty] * len(keys) if isinstance(penalty, str) else penalty
    group_prefix = f"{per}, " if per else ""
    ctes = [
        f"{model_name}_mean AS MATERIALIZED (SELECT {group_prefix}avg(rating) AS mu, count(*) AS n FROM {rows} GROUP BY ALL)"
    ]
    for i, key in enumerate(keys):
        ctes.append(f"""{model_name}_{key} AS MATERIALIZED (
    SELECT {group_prefix}{key}, sum(rating - raw) / (count(*) + {penalties[i]}) AS effect, count(*) AS n
    FROM {scored(model_name, rows, keys[:i], per)} GROUP BY {group_prefix}{key}
)""")
    return ",\n".join(ctes)


def scored(
    model_name: str, rows: str, keys: tuple[str, ...] = EFFECT_KEYS, per: str = ""
) -> str:
    """Score ``rows`` with a :func:`fit` model, adding ``raw``, the clamped ``prediction`` and each key's effect and count."""
    group_columns = [column.strip() for column in per.split(",") if column]

    def build_join_condition(alias: str, join_keys: list[str]) -> str:
        return (
            " AND ".join(
                f"r.{column} IS NOT DISTINCT FROM {alias}.{column}"
                for column in join_keys
            )
            or "true"
        )

    raw_prediction = "mu" + "".join(
        f" + coalesce(e{i}.effect, 0)" for i in range(len(keys))
    )
    effect_columns = "".join(
        f", e{i}.effect AS {key}_effect, e{i}.n AS {key}_n"
        for i, key in enumerate(keys)
    )
    joins = "".join(
        f" LEFT JOIN {model_name}_{key} e{i} ON {build_join_condition(f'e{i}', [*group_columns, key])}"
        for i, key in enumerate(keys)
    )
    return f"""(
    SELECT r.*, {raw_prediction} AS raw, {clamp_to_star_range(raw_prediction)} AS prediction{effect_columns}
    FROM {rows} r JOIN {model_name}_mean m ON {build_join_condition("m", group_columns)}{joins}
)"""


def model_effects_sql(model_name: str) -> str:
    """Union a three-key :func:`fit` model's effects and mean into ``dimension``, ``key_value``, ``effect`` and ``n``."""
    return f"""(
    SELECT 'movie' AS dimension, movie_id::VARCHAR AS key_value, effect, n FROM {model_name}_movie_id
    UNION ALL SELECT 'user', user_id::VARCHAR, effect, n FROM {model_name}_user_id
    UNION ALL SELECT 'genres', genres, effect, n FROM {model_name}_genres
    UNION ALL SELECT 'mean', NULL, mu, n FROM {model_name}_mean
)"""


FINAL_MODEL_CTES = f"{DATASET_CTES},\n{fit('final')}"
TEST_PREDICTIONS_CTES = f"{FINAL_MODEL_CTES},\ntested AS {scored('final', 'test')}"


def _numeric_text_sql(text: str) -> str:
    pattern = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN trim({text}, ' ' || chr(9)) END"


def _parse_integer_sql(text: str) -> str:
    return f"try_cast(trunc(try_cast({_numeric_text_sql(text)} AS DECIMAL(38, 18))) AS BIGINT)"


def _parse_double_sql(text: str) -> str:
    value = f"try_cast({_numeric_text_sql(text)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _line_format_error_sql(field_count: int) -> str:
    return f"WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank' WHEN len(f) <> {field_count} THEN 'field_count'"


PARSED_RATINGS_CTE = f"""parsed_ratings AS (
    SELECT line_no, raw_line, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS movie_id,
        {_parse_double_sql("f[3]")} AS rating, {_parse_integer_sql("f[4]")} AS rated_at,
        CASE {_line_format_error_sql(4)} WHEN user_id IS NULL THEN 'user_id' WHEN movie_id IS NULL THEN 'movie_id'
            WHEN ({IS_VALID_RATING}) IS NOT TRUE THEN 'rating' WHEN rated_at IS NULL THEN 'rated_at' END AS reason
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM rating_lines)
)"""

PARSED_MOVIES_CTE = f"""parsed_movies AS (
    SELECT *,
        coalesce(fault, if(line_no < max(line_no) OVER (PARTITION BY movie_id, fault), 'superseded', NULL)) AS reason
    FROM (
        SELECT line_no, raw_line, {_parse_integer_sql("f[1]")} AS movie_id, coalesce(f[2], '') AS title,
            coalesce(f[3], '') AS genres, CASE {_line_format_error_sql(3)} WHEN movie_id IS NULL THEN 'movie_id' END AS fault
        FROM (SELECT *, string_split(raw_line, '::') AS f FROM movie_lines)
    )
)"""


def with_score_tiers_sql(
    rows: str, score: str, tolerance: float, partition_by: str = "true"
) -> str:
    """Add ``tier`` to ``rows``: a zero-based dense rank by descending score within each partition.

    Consecutive scores that differ by at most ``tolerance`` are treated as ties.
    """
    window = f"(PARTITION BY {partition_by} ORDER BY {score} DESC)"
    return f"""(
    SELECT * EXCLUDE (gap), count(*) FILTER (gap > {tolerance}) OVER {window} AS tier
    FROM (SELECT *, lag({score}) OVER {window} - {score} AS gap FROM {rows})
)"""


def _sample_strata_sql(rows: str, salt: str, tie_breakers: str) -> str:
    row_hash = f"md5(concat('{salt}|', user_id, '|', movie_id, '|', (2 * rating)::INT, '|', rated_at))"
    return f"""(
    SELECT * EXCLUDE (stratum),
        row_number() OVER (PARTITION BY stratum ORDER BY {row_hash}{tie_breakers})
            <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM (
        SELECT r.*, len([q FOR q IN list_distinct(quartiles) IF q > lowest AND q < rating]) AS stratum
        FROM {rows} r, (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles, min(rating) AS lowest FROM {rows})
    )
)"""


def split(rows: str, tie_breakers: str = "") -> str:
    """Build the train/test/holdout split CTEs. The last one, ``sets``, labels ``rows`` with ``set_name``."""
    has_known_ids = " AND ".join(
        f"EXISTS (FROM first_draw k WHERE NOT k.drawn AND k.{key} IS NOT DISTINCT FROM d.{key})"
        for key in ("movie_id", "user_id")
    )
    return f"""first_draw AS MATERIALIZED {_sample_strata_sql(rows, "1:holdout", tie_breakers)},
repaired AS MATERIALIZED (SELECT * EXCLUDE (drawn), drawn AND {has_known_ids} AS held FROM first_draw d),
development AS (SELECT * EXCLUDE (held) FROM repaired WHERE NOT held),
sets AS MATERIALIZED (
    SELECT * EXCLUDE (drawn), if(drawn, 'test', 'train') AS set_name FROM {_sample_strata_sql("development", "1:test", tie_breakers)}
    UNION ALL SELECT * EXCLUDE (held), 'holdout' FROM repaired WHERE held
)"""
