"""Hyperparameter tuning for penalties and effects. The number of passes over the data is independent of grid size."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import rank_by_error, score_recipes
from halfstar.models.family import EFFECT_ORDER, ModelFamily, Recipe
from halfstar.models.held_out import held_out_errors
from halfstar.operators.lookup import LookupTable
from halfstar.operators.rows import union_with_label
from halfstar.sources.scratch import materialize


def grid(start: float, stop: float, step: float) -> list[float]:
    """Return evenly spaced values from ``start`` to ``stop`` inclusive, without accumulating rounding error."""
    return [
        round(start + i * step, 12)
        for i in range(math.floor((stop - start) / step + 1e-9) + 1)
    ]


# Search grids used to select the final model's penalty.
COARSE_GRID = grid(1, 11, 1)
FINE_GRID = grid(4, 6, 0.25)
FINEST_GRID = grid(4.7, 4.9, 0.025)

GRID_LABEL_SCHEMA = "grid STRING, nr INT, penalty DOUBLE"


def evaluate_recipes(
    train: DataFrame,
    test: DataFrame,
    recipes: Mapping[tuple, Recipe],
    label_schema: str,
    genres: LookupTable | None = None,
    extra_metrics: Sequence[Column] = (),
) -> DataFrame:
    """Fit all recipes and return each one's key (as the columns in ``label_schema``) and test ``rmse``."""
    family = ModelFamily.fit(train, recipes.values(), genres)
    return score_recipes(
        family, test, recipes, label_schema, [rmse(), *extra_metrics], genres
    )


def sweep(
    train: DataFrame,
    test: DataFrame,
    penalties: Sequence[float],
    genres: LookupTable | None = None,
) -> DataFrame:
    """Return the test ``rmse`` of the unclamped three-effect model for each ``penalty``."""
    recipes = {(penalty,): Recipe.of(EFFECT_ORDER, penalty) for penalty in penalties}
    return evaluate_recipes(train, test, recipes, "penalty DOUBLE", genres)


def build_grid_recipes(**grids: Sequence[float]) -> dict[tuple, Recipe]:
    """Build a three-effect recipe for each penalty in the named grids, with keys matching ``GRID_LABEL_SCHEMA``."""
    return {
        (name, position, penalty): Recipe.of(EFFECT_ORDER, penalty)
        for name, penalties in grids.items()
        for position, penalty in enumerate(penalties, start=1)
    }


def tune(
    train: DataFrame,
    test: DataFrame,
    genres: LookupTable | None = None,
    coarse_grid: Sequence[float] = COARSE_GRID,
) -> DataFrame:
    """Run a coarse grid search, then a fine one within 1 of the best coarse penalty.

    Returns the columns ``stage``, ``penalty``, ``rmse`` and ``is_best``.
    """

    def run_grid_search(penalties: Sequence[float]) -> tuple[DataFrame, float]:
        scores_df, _ = materialize(sweep(train, test, penalties, genres))
        best_penalty = _select_best_penalty(scores_df)
        return (
            scores_df.withColumn("is_best", F.col("penalty") == best_penalty),
            best_penalty,
        )

    coarse_df, coarse_best = run_grid_search(coarse_grid)
    fine_df, _ = run_grid_search(grid(max(coarse_best - 1, 0), coarse_best + 1, 0.25))
    return union_with_label({"coarse": coarse_df, "fine": fine_df}, "stage")


def fit_tuned(
    train: DataFrame,
    test: DataFrame,
    genres: LookupTable | None = None,
    penalties: Sequence[float] = COARSE_GRID,
) -> tuple[AdditiveModel, DataFrame]:
    """Return the model with the best of the ``penalties`` (the smallest on a tie) and the :func:`sweep` results.

    The best model is reused from the sweep rather than refitted.
    """
    recipes = {(penalty,): Recipe.of(EFFECT_ORDER, penalty) for penalty in penalties}
    family = ModelFamily.fit(train, recipes.values(), genres)
    scores_df, _ = materialize(
        score_recipes(family, test, recipes, "penalty DOUBLE", [rmse()], genres)
    )
    return (
        AdditiveModel.from_family(
            family, Recipe.of(EFFECT_ORDER, _select_best_penalty(scores_df))
        ),
        scores_df,
    )


def _select_best_penalty(scores_df: DataFrame) -> float:
    return rank_by_error(dict(sorted(scores_df.collect())))[0]


def find_best_penalty(
    train: DataFrame,
    test: DataFrame,
    genres: LookupTable | None = None,
    low: float = 0.0,
    high: float = 11.0,
) -> float:
    """Find the penalty in the continuous range from ``low`` to ``high`` that minimizes the test error.

    The squared error is a rational function of the penalty with poles only at -1 and below. It is smooth
    enough in ``log(1 + penalty)`` that one sweep at Chebyshev nodes interpolates the whole curve
    to about 1e-10. The global minimum is at an endpoint or at a root of the derivative.
    """
    log_bounds = np.log1p([low, high])
    nodes = np.polynomial.chebyshev.chebpts1(max(16, math.ceil(6 * np.ptp(log_bounds))))
    penalties = np.expm1(np.interp(nodes, [-1, 1], log_bounds)).tolist()
    errors = dict(sweep(train, test, penalties, genres).collect())
    if None in errors.values():
        return low
    mse = np.polynomial.Chebyshev.fit(
        np.log1p([*errors]), np.square([*errors.values()]), len(errors) - 1, log_bounds
    )
    candidates = np.clip([*log_bounds, *mse.deriv().roots().real], *log_bounds)
    return float(np.clip(np.expm1(candidates[np.argmin(mse(candidates))]), low, high))


def cross_validate(
    ratings: DataFrame,
    penalties: Sequence[float],
    genres: LookupTable | None = None,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate each ``penalty``, returning its overall ``rmse``, ``min_fold_rmse`` and ``max_fold_rmse``.

    Folds are assigned by timestamp modulo ``folds``, so duplicate rows cannot leak across folds.
    """
    with_fold_df = ratings.withColumn(
        "part", F.expr(f"int(coalesce(pmod(rated_at, {folds}), 0))")
    )
    fold_errors_df = held_out_errors(
        with_fold_df, ~np.eye(folds, dtype=bool), penalties, genres
    )
    # A fold that contains every row has no training data, so its loss is undefined.
    fold_errors_df = fold_errors_df.withColumn(
        "loss", F.expr("if(n_train > 0, loss, NULL)")
    )
    return fold_errors_df.groupBy("penalty").agg(
        F.expr("sqrt(sum(loss) / sum(n)) AS rmse"),
        F.expr("sqrt(min(loss / n)) AS min_fold_rmse"),
        F.expr("sqrt(max(loss / n)) AS max_fold_rmse"),
    )


def estimate_variance_components(residuals: DataFrame, key: str) -> DataFrame:
    """Decompose the variance of ``residual`` into ``noise_variance`` and ``effect_variance`` across ``n_keys`` keys.

    These are the one-way ANOVA estimates for unbalanced groups. Their ratio is the ``penalty`` that makes
    a regularized effect the best linear predictor; it is null unless the effect variance is positive.
    """
    group_stats_df = residuals.groupBy(key).agg(
        F.expr("double(count(1)) AS n"),
        F.expr("sum(residual) AS total"),
        F.expr("sum(residual * residual) AS squares"),
    )
    anova_df = group_stats_df.selectExpr(
        "count(1) AS n_keys",
        "try_divide(sum(squares - total * total / n), sum(n - 1)) AS noise_variance",
        "sum(total * total / n) - sum(total) * sum(total) / sum(n) AS between",
        "sum(n) - sum(n * n) / sum(n) AS weight",
    )
    return anova_df.selectExpr(
        "n_keys",
        "noise_variance",
        "try_divide(between - (n_keys - 1) * noise_variance, weight) AS effect_variance",
        "if(effect_variance > 0, noise_variance / effect_variance, NULL) AS penalty",
    )
