"""Prediction intervals from conformal calibration of locally scaled errors (Lei et al., JASA 2018).

A prediction's *spread* estimates the relative size of its error. It is larger for users and movies with large
training residuals or few training ratings. A held-out calibration set then determines the distance from a
prediction to its bounds as a multiple of the spread, separately for the lower and upper bound.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.functions.stars import STAR_RANGE, clamp, is_whole_star
from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import get_user_grouping_keys
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.session import run_concurrently

# Pseudo-counts used to shrink each key's mean squared error toward the global average.
PRIOR_RATINGS = {"user_id": 15, "movie_id": 40}
# Users with at least this many ratings and no half stars are assumed to give only whole stars.
MIN_HABIT_RATINGS = 3


@dataclass(frozen=True)
class IntervalModel:
    """A ``base`` model with user and movie ``noise`` tables and the spread multipliers ``below`` and ``above``."""

    base: AdditiveModel
    noise: list[LookupTable]
    below: float
    above: float

    @classmethod
    def fit(
        cls,
        base_model: AdditiveModel,
        ratings: DataFrame,
        calibration_df: DataFrame,
        genres: LookupTable | None = None,
        coverage: float = 0.9,
    ) -> "IntervalModel":
        """Estimate spreads from the training ``ratings`` of ``base_model`` and calibrate them on ``calibration_df``.

        The calibration set must be held out from training. If it is too small to guarantee ``coverage``,
        every interval spans the full star range.
        """
        spark = ratings.sparkSession
        scored = base_model.predict(ratings, genres)
        noise_tables = run_concurrently(
            spark,
            (partial(_noise, scored, key, base_model.penalty) for key in PRIOR_RATINGS),
        )
        scaled_errors = _with_prediction_uncertainty(
            base_model, noise_tables, calibration_df, genres
        ).selectExpr("(rating - prediction) / spread AS error")
        count = calibration_df.count()
        # Finite-sample correction: rank among count + 1 errors to account for the rating being predicted.
        tail_fraction = int((1 - coverage) / 2 * (count + 1)) / max(count, 1)
        if not tail_fraction:
            return cls(base_model, noise_tables, float("inf"), float("inf"))
        low, high = scaled_errors.agg(
            F.percentile_approx(
                "error", [tail_fraction, min(1 - tail_fraction + 1 / count, 1.0)]
            )
        ).first()[0]
        return cls(base_model, noise_tables, max(-low, 0.0), max(high, 0.0))

    def predict(self, df: DataFrame, genres: LookupTable | None = None) -> DataFrame:
        """Add ``prediction``, ``lower_bound`` and ``upper_bound`` columns, clamped to the star range.

        Bounds are rounded to the nearest rating the user can give, since width between valid ratings adds no coverage.
        """
        scored = _with_prediction_uncertainty(self.base, self.noise, df, genres)
        prediction = F.col("prediction")
        step = F.when(
            F.col("user_id_whole") & (F.col("user_id_n") >= MIN_HABIT_RATINGS), 1.0
        ).otherwise(0.5)

        def compute_bound(multiplier: float) -> Column:
            return (
                F.greatest(
                    F.rint(
                        clamp(prediction + multiplier * F.col("spread"), STAR_RANGE)
                        / step
                    ),
                    F.lit(1),
                )
                * step
            )

        lower = F.least(compute_bound(-self.below), prediction)
        upper = F.greatest(compute_bound(self.above), prediction)
        return scored.select(
            *df.columns,
            prediction,
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )


def interval_quality(df: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Compute the row count, empirical coverage, mean width and mean interval score of ratings with bounds.

    The interval score is the width plus a penalty for the distance by which the rating falls outside the interval
    (Gneiting and Raftery, JASA 2007).
    """
    miss_distance_sql = "greatest(lower_bound - rating, rating - upper_bound, 0D)"
    return df.selectExpr(
        "count(1) AS n",
        f"avg(double({miss_distance_sql} = 0)) AS share_within",
        "avg(upper_bound - lower_bound) AS mean_width",
        f"avg(upper_bound - lower_bound + {double_sql(2 / (1 - coverage))} * {miss_distance_sql}) AS mean_loss",
    )


def _noise(scored: DataFrame, key: str, penalty: float) -> LookupTable:
    """Compute each key's smoothed MSE relative to the global MSE, and whether all its ratings are whole stars."""
    # Correct for in-sample bias: a rating pulls its own effects toward itself, especially for keys with few ratings.
    leverage_correction_sql = " / ".join(
        f"(1 - 1 / ({effect_key}_n + {double_sql(max(penalty, 1))}))"
        for effect_key in PRIOR_RATINGS
    )
    sum_of_squares = F.expr(
        f"sum(pow(rating - prediction, 2) / {leverage_correction_sql}) AS squares"
    )
    by_key = scored.groupBy(
        get_user_grouping_keys(scored) if key == "user_id" else [key]
    )
    key_stats = by_key.agg(
        F.count("*").alias("n"),
        sum_of_squares,
        F.bool_and(is_whole_star()).alias("whole"),
    )
    key_stats = key_stats.select(key, "n", "squares", "whole")
    table = LookupTable.materialize(key_stats, key, usual="sum(squares) / sum(n)")
    prior_count = PRIOR_RATINGS[key]
    relative_mse_sql = f"(squares / {double_sql(table.stats['usual'] or 1)} + {prior_count}) / (n + {prior_count})"
    return table.select(f"{relative_mse_sql} AS {key}_noise", f"whole AS {key}_whole")


def _with_prediction_uncertainty(
    base_model: AdditiveModel,
    noise_tables: list[LookupTable],
    df: DataFrame,
    genres: LookupTable | None,
) -> DataFrame:
    """Add predictions and their ``spread``, which combines rating noise with the variance of the fitted effects.

    Each effect has the variance of a mean over its key's ratings, with the penalty acting as a pseudo-count.
    """
    noise_variance_sql = " * ".join(
        f"coalesce({key}_noise, 1D)" for key in PRIOR_RATINGS
    )
    effect_variance_sql = " + ".join(
        f"1 / (coalesce({key}_n, 0) + {double_sql(max(base_model.penalty, 1))})"
        for key in PRIOR_RATINGS
    )
    scored = lookup(base_model.predict(df, genres), *noise_tables, like=df)
    return scored.selectExpr(
        "*", f"sqrt({noise_variance_sql} + {effect_variance_sql}) AS spread"
    )
