"""Backfit the movie, user and genres effects until they converge to the joint ridge solution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.functions.metrics import row_count
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import DEFAULT_PENALTY
from halfstar.operators.blocks import in_user_blocks, get_user_grouping_keys
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources.scratch import discard

# A movie's residual sum after subtracting the current movie and genres effects.
RESIDUAL_SUM_SQL = "total - n * (effect + genres_effect)"


def backfit(
    ratings: DataFrame,
    genres: LookupTable,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = 0.005,
    max_sweeps: int = 500,
) -> AdditiveModel:
    """Fit a model in which refitting any single effect would change it by at most ``tolerance``.

    Initializes like the single-pass model, then alternates between user and movie updates, each of
    which reduces the loss. Movies are nested within genres strings, so alternating between those two
    would converge slowly and they are solved jointly instead. With ``total`` the residual sum after
    subtracting the mean and user effects, and ``w = 1 / (n + penalty)`` for each movie::

        genres effect = sum(w * total) / (1 + sum(w * n))
        movie effect = w * (total - n * genres effect)
    """
    with in_user_blocks(
        ratings.select("user_id", "movie_id", "rating")
    ) as blocked_ratings:
        return _fit_until_converged(
            blocked_ratings, genres, penalty, tolerance, max_sweeps
        )


def _fit_until_converged(
    ratings: DataFrame,
    genres: LookupTable,
    penalty: float,
    tolerance: float,
    max_sweeps: int,
) -> AdditiveModel:
    """Run the backfitting loop. User effects are computed per user block, and only the final ones are materialized."""
    initial_model = AdditiveModel.fit(ratings, keys=["movie_id"], penalty=penalty)
    centered = ratings.selectExpr(
        "*", f"rating - {double_sql(initial_model.mean)} AS residual"
    )
    with_genres = lookup(initial_model.effects["movie_id"].frame, genres, even=True)
    movie_effects = LookupTable.materialize(
        with_genres.selectExpr("*", "0D AS genres_effect"), "movie_id"
    )
    catalog = movie_effects.frame
    genres_effects = None
    totals = None
    penalty_sql = double_sql(penalty)

    for _ in range(max_sweeps):
        user_effects = _fit_user_effects(centered, movie_effects, penalty_sql)
        previous_totals = totals
        totals = _compute_movie_totals(
            centered, user_effects, movie_effects, penalty_sql
        )
        next_genres_effects = _fit_genres_effects(totals, penalty_sql)
        if (
            genres_effects
            and max(totals.stats["drift"] or 0, next_genres_effects.stats["drift"] or 0)
            <= tolerance
        ):
            user_effects = LookupTable.stage(
                user_effects.frame.select("user_id", "effect", "n"), "user_id"
            )
            tables = {
                "movie_id": movie_effects,
                "user_id": user_effects,
                "genres": genres_effects,
            }
            effects = {
                key: table.select("effect", "n") for key, table in tables.items()
            }
            return AdditiveModel(initial_model.mean, initial_model.n, effects, penalty)
        genres_effects = next_genres_effects
        movie_effects = _fit_movie_effects(
            totals, next_genres_effects, penalty_sql, catalog
        )
        if previous_totals:
            discard(previous_totals.frame)
    raise RuntimeError(
        f"The effects did not settle to within {tolerance} in {max_sweeps} sweeps"
    )


def _fit_user_effects(
    centered: DataFrame, movie_effects: LookupTable, penalty_sql: str
) -> LookupTable:
    joined = lookup(centered, movie_effects.select("effect + genres_effect AS offset"))
    effect = F.expr(f"sum(residual - offset) / (count(1) + {penalty_sql}) AS effect")
    return LookupTable(
        joined.groupBy(*get_user_grouping_keys(joined)).agg(effect, row_count()),
        "user_id",
    )


def _compute_movie_totals(
    centered: DataFrame,
    user_effects: LookupTable,
    movie_effects: LookupTable,
    penalty_sql: str,
) -> LookupTable:
    """Add each movie's residual ``total``. The ``drift`` metric is the largest change from refitting a single movie."""
    joined = lookup(centered, user_effects)
    totals = lookup(
        joined.groupBy("movie_id").agg(F.expr("sum(residual - effect) AS total")),
        movie_effects,
        even=True,
    )
    drift = (
        f"max(abs({RESIDUAL_SUM_SQL} - {penalty_sql} * effect) / (n + {penalty_sql}))"
    )
    return LookupTable.stage(totals, "movie_id", drift=drift)


def _fit_genres_effects(totals: LookupTable, penalty_sql: str) -> LookupTable:
    """Compute the next genres effects and the ``drift`` of the current ones."""
    effects = totals.frame.groupBy("genres").agg(
        F.expr(
            f"sum(total / (n + {penalty_sql})) / (1 + sum(n / (n + {penalty_sql}))) AS effect"
        ),
        F.expr("sum(n) AS n"),
        F.expr(
            f"abs(sum({RESIDUAL_SUM_SQL}) - {penalty_sql} * max(genres_effect)) / (sum(n) + {penalty_sql}) AS drift"
        ),
    )
    return LookupTable.materialize(effects, "genres", drift="max(drift)")


def _fit_movie_effects(
    totals: LookupTable, genres_effects: LookupTable, penalty_sql: str, like: DataFrame
) -> LookupTable:
    joined = lookup(
        totals.frame.drop("effect", "genres_effect"),
        genres_effects.select("effect AS genres_effect"),
        like=like,
    )
    effect = f"(total - n * genres_effect) / (n + {penalty_sql}) AS effect"
    return LookupTable(
        joined.selectExpr("* EXCEPT (total)", effect), "movie_id", size=totals.size()
    )
