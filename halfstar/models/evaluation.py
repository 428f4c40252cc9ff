"""Evaluate multiple models against held-out ratings in a single pass."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_year
from halfstar.functions.literals import double_sql, struct_array_literal
from halfstar.functions.metrics import accuracy, rmse, row_count, squared_error
from halfstar.functions.stars import STAR_RANGE, clamp
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import EFFECT_ORDER, DEFAULT_PENALTY, ModelFamily, Recipe
from halfstar.models.held_out import held_out_errors
from halfstar.operators.lookup import LookupTable, get_user_blocks
from halfstar.operators.profile import summarize
from halfstar.operators.rows import aggregate_rows, top_n_rows
from halfstar.operators.ties import with_score_tiers
from halfstar.sources.scratch import materialize, compute_metrics

# A model is accepted only if its holdout RMSE is below this threshold.
TARGET_RMSE = 0.8649

# Errors within these tolerances are treated as ties.
RMSE_TOLERANCE = 1e-12
LOSS_TOLERANCE = 1e-9

MEAN = Recipe()
FINAL = Recipe.of(EFFECT_ORDER, DEFAULT_PENALTY)

# The steps of the model comparison, in order. The first predicts the median instead of the mean,
# and the last is clamped to the star range.
COMPARED = {
    "median alone": MEAN,
    "mean alone": MEAN,
    "mean+user effect": Recipe.of(["user_id"]),
    "mean+movie effect": Recipe.of(["movie_id"]),
    "mean+genres effect": Recipe.of(["genres"]),
    "mean+movie+user effect": Recipe.of(["movie_id", "user_id"]),
    "mean+movie+user+genres effect": Recipe.of(EFFECT_ORDER),
    "mean+movie+user+genres+lambda": FINAL,
    "mean+movie+user+genres+lambda+interval": FINAL,
}
HOLDOUT_NAME = "Final holdout test"


def standard_metrics() -> list[Column]:
    """Return the ``n``, ``rmse`` and ``accuracy`` aggregate expressions for the ``prediction`` column."""
    return [F.expr("count(rating) AS n"), rmse(), accuracy()]


def evaluate(scored: DataFrame) -> DataFrame:
    """Return a single row with the standard metrics and a ``meets_target`` flag."""
    return scored.agg(*standard_metrics()).selectExpr(
        "*", f"rmse < {TARGET_RMSE}D AS meets_target"
    )


def score_recipes(
    family: ModelFamily,
    test: DataFrame,
    recipes: Mapping[tuple, Recipe],
    label_schema: str,
    metrics: Sequence[Column],
    genres: LookupTable | None = None,
    prediction_override: Column | None = None,
) -> DataFrame:
    """Return one row per recipe with its key (as the columns in ``label_schema``) and its ``metrics`` on ``test``.

    ``prediction_override`` replaces ``prediction`` and may reference ``model_no``. Metrics must ignore null ratings,
    because an all-null row is appended so that every recipe appears even when ``test`` is empty.
    """
    padded_df = test.unionByName(
        test.sparkSession.sql("SELECT double(NULL) AS rating"), allowMissingColumns=True
    )
    # Skip the padding for non-empty data in user blocks, since the union would lose that partitioning.
    input_df = test if get_user_blocks(test) and not test.isEmpty() else padded_df
    scored = family.predict_each(input_df, list(recipes.values()), genres)
    if prediction_override is not None:
        scored = scored.withColumn("prediction", prediction_override)
    metrics_df = scored.groupBy("model_no").agg(*metrics)
    return metrics_df.withColumn(
        "_label", F.get(struct_array_literal(list(recipes), label_schema), "model_no")
    ).selectExpr("_label.*", "* EXCEPT (_label, model_no)")


def rank_by_error(errors: Mapping) -> list:
    """Return the keys sorted by ascending error. Ties keep their input order, and keys with no error come last."""
    remaining = {key: value for key, value in errors.items() if value is not None}
    ranked_keys = []
    while remaining:
        min_error = min(remaining.values())
        ranked_keys.append(
            next(
                key
                for key, value in remaining.items()
                if value <= min_error + RMSE_TOLERANCE
            )
        )
        del remaining[ranked_keys[-1]]
    return ranked_keys + [key for key, value in errors.items() if value is None]


def compare_models(
    family: ModelFamily,
    train: DataFrame,
    test: DataFrame,
    holdout: DataFrame,
    genres: LookupTable | None = None,
) -> DataFrame:
    """Evaluate the nine ``COMPARED`` models on ``test``, and the final model on ``holdout``.

    The result has ``step``, ``model_name`` and the standard metrics.
    ``family`` must have been fitted on ``train`` and include the ``COMPARED`` recipes.
    """
    median = summarize(train, "rating").first().median_value
    steps = {
        (step, name): recipe
        for step, (name, recipe) in enumerate(COMPARED.items(), start=1)
    }
    prediction_override = (
        F.when(F.expr("model_no = 0"), F.expr(double_sql(median)))
        .when(F.expr(f"model_no = {len(steps) - 1}"), clamp("prediction"))
        .otherwise(F.expr("prediction"))
    )
    metrics = standard_metrics()
    test_metrics = score_recipes(
        family,
        test,
        steps,
        "step INT, model_name STRING",
        metrics,
        genres,
        prediction_override,
    )
    holdout_metrics = (
        AdditiveModel.from_family(family, FINAL).predict(holdout, genres).agg(*metrics)
    )
    return test_metrics.union(
        holdout_metrics.select(F.lit(len(steps) + 1), F.lit(HOLDOUT_NAME), "*")
    )


def summarize_predictions(scored: DataFrame) -> DataFrame:
    """Return the minimum, maximum, mean (rounded to two decimals) and exact median of the unclamped predictions."""
    return summarize(scored, "raw_prediction").selectExpr(
        "'Rating range after prediction' AS description",
        "min_value",
        "max_value",
        "bround(mean_value, 2) AS mean_value",
        "median_value",
    )


def get_worst_predicted_movies(scored: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` movies with the largest total ``squared_error``, along with their ``error_share``.

    Ties are broken by movie ID, with nulls last.
    """
    movie_errors = scored.groupBy("movie_id").agg(
        row_count(), F.sum(squared_error()).alias("squared_error")
    )
    tiered_df = with_score_tiers(movie_errors, "squared_error", LOSS_TOLERANCE)
    total_error_sql = double_sql(
        compute_metrics(tiered_df, total="sum(squared_error)")["total"]
    )
    worst_movies = top_n_rows(
        tiered_df, [F.desc("tier"), F.asc_nulls_last("movie_id")], count
    ).drop("tier")
    return worst_movies.withColumn(
        "error_share", F.expr(f"try_divide(squared_error, {total_error_sql})")
    )


def compute_paired_gains(
    scored: DataFrame, start: str, steps: Mapping[str, str]
) -> DataFrame:
    """Compute the per-row reduction in squared error achieved by each step.

    The result has ``step_name``, ``n``, ``mean_gain`` and ``standard_error``. ``steps`` maps step names to
    prediction columns. Each step is compared with the previous one, and the first with the ``start`` column.
    """
    errors = [squared_error(column) for column in (start, *steps.values())]
    gains = {
        name: before - after for name, before, after in zip(steps, errors, errors[1:])
    }
    metric_structs = [
        F.struct(
            F.lit(name).alias("step_name"),
            row_count(),
            F.avg(gain).alias("mean_gain"),
            F.try_divide(F.stddev_samp(gain), F.expr("sqrt(count(1))")).alias(
                "standard_error"
            ),
        )
        for name, gain in gains.items()
    ]
    return aggregate_rows(scored, metric_structs)


def compute_error_by_set(
    scored: DataFrame, set_names: Sequence[str], prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``meets_target`` for each ``set_name`` and ``model_name``.

    ``prediction_cols`` maps model names to prediction columns.
    """
    metric_structs = [
        F.struct(
            F.lit(set_name).alias("set_name"),
            F.lit(model_name).alias("model_name"),
            F.count_if(F.col("set_name") == set_name).alias("n"),
            rmse(F.when(F.col("set_name") == set_name, F.col(column))),
        )
        for set_name in set_names
        for model_name, column in prediction_cols.items()
    ]
    return aggregate_rows(scored, metric_structs).selectExpr(
        "*", f"rmse < {TARGET_RMSE}D AS meets_target"
    )


def compute_error_by_leakage(scored: DataFrame, set_names: Sequence[str]) -> DataFrame:
    """Count leaked rows and copies per ``set_name``, and compute the RMSE over all, leaked and non-leaked rows.

    Empty sets are included. ``scored`` must have the flags added by
    :func:`halfstar.operators.overlap.flag_leaked_rows`.
    """

    def build_metrics_struct(set_name: str) -> Column:
        in_set = F.col("set_name") == set_name
        is_leaked = F.col("is_leaked")
        count_filters = {
            "n": in_set,
            "n_leaked": in_set & is_leaked,
            "n_copies": in_set & F.col("is_copy"),
        }
        rmse_filters = {
            "rmse": in_set,
            "leaked_rmse": in_set & is_leaked,
            "clean_rmse": in_set & ~is_leaked,
        }
        return F.struct(
            F.lit(set_name).alias("set_name"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
            *(
                rmse(F.when(condition, F.col("prediction"))).alias(name)
                for name, condition in rmse_filters.items()
            ),
        )

    return aggregate_rows(scored, map(build_metrics_struct, set_names))


def backtest_by_year(
    ratings: DataFrame,
    genres: LookupTable | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Run an expanding-window backtest: score each year after the first with a clamped model fitted on earlier years.

    The result has ``rating_year``, ``n_train``, ``n_test``, ``rmse`` and ``cold_share``, the fraction of rows
    with an unseen movie or user. The models for all years are fitted in the same three passes.
    """
    dated_df = ratings.withColumn("rating_year", utc_year()).filter(
        "rating_year IS NOT NULL"
    )
    years = sorted(
        row.rating_year for row in dated_df.select("rating_year").distinct().collect()
    )
    if len(years) < 2:
        schema = "rating_year INT, n_train BIGINT, n_test BIGINT, rmse DOUBLE, cold_share DOUBLE"
        return ratings.sparkSession.createDataFrame([], schema)
    years_sql = f"array({', '.join(map(str, years))})"
    folds_df = dated_df.withColumn(
        "part", F.expr(f"int(array_position({years_sql}, rating_year)) - 1")
    )
    errors = held_out_errors(
        folds_df, np.tri(len(years), k=-1, dtype=bool), [penalty], genres, STAR_RANGE
    )
    return errors.filter("part > 0").selectExpr(
        f"{years_sql}[part] AS rating_year",
        "n_train",
        "n AS n_test",
        "sqrt(loss / n) AS rmse",
        "cold / n AS cold_share",
    )


def compute_rmse_interval(scored: DataFrame, cluster_col: str = "user_id") -> DataFrame:
    """Return ``n``, ``rmse``, and the ``lower_bound`` and ``upper_bound`` of its 95% cluster bootstrap interval.

    Errors are correlated within a user, so the user is the default resampling unit. No replicates are drawn: their
    limiting variance is the sum of squared differences between each user's loss and their share of the total loss.
    """
    losses = scored.groupBy(cluster_col).agg(
        row_count(), F.sum(squared_error()).alias("loss")
    )
    cluster_losses, stats = materialize(
        losses, n="coalesce(sum(n), 0)", rmse="sqrt(sum(loss) / sum(n))"
    )
    rmse_sql = double_sql(stats["rmse"])
    std_error_sql = f"coalesce(try_divide(sqrt(sum(pow(loss - n * {rmse_sql} * {rmse_sql}, 2))), 2 * {rmse_sql} * sum(n)), 0D)"
    return cluster_losses.selectExpr(f"{std_error_sql} AS deviation").selectExpr(
        f"{stats['n']}L AS n",
        f"{rmse_sql} AS rmse",
        f"{rmse_sql} - 1.96D * deviation AS lower_bound",
        f"{rmse_sql} + 1.96D * deviation AS upper_bound",
    )
