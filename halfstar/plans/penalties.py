"""Jobs for tuning the regularization penalty and effect order. Predictions are not clamped to the rating range."""

from itertools import permutations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import accuracy
from halfstar.models import tuning
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import EFFECT_ORDER, DEFAULT_PENALTY, Recipe
from halfstar.operators.blocks import in_user_blocks
from halfstar.operators.profile import DIMENSIONS
from halfstar.operators.rows import union_with_label
from halfstar.sources.scratch import resolve_output_dir, stage
from halfstar.sources.store import write_table
from halfstar.sources.tables import Site

STAGE_PENALTIES = (1, 3, 5, 7, 9, 11)


def penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test error of the three-effect model over the coarse, fine and finest penalty grids."""
    tables = Site(spark, data_dir)
    recipes = tuning.build_grid_recipes(
        coarse=tuning.COARSE_GRID, fine=tuning.FINE_GRID, finest=tuning.FINEST_GRID
    )
    return tuning.evaluate_recipes(
        tables.train, tables.test, recipes, tuning.GRID_LABEL_SCHEMA, tables.genres
    )


def tune_penalty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the penalty by coarse-to-fine grid search and write ``tuning_curves`` and ``chosen_penalty``."""
    tables = Site(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    curves = write_table(
        tuning.tune(tables.train, tables.test, tables.genres),
        f"{base_dir}/tuning_curves",
    )
    write_table(
        curves.filter("stage = 'fine' AND is_best").select("penalty", "rmse"),
        f"{base_dir}/chosen_penalty",
    )
    return curves


def penalty_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal penalty over the continuous range 0 to 11 and compute its test error."""
    tables = Site(spark, data_dir)
    return tuning.sweep(
        tables.train,
        tables.test,
        [tuning.find_best_penalty(tables.train, tables.test, tables.genres)],
        tables.genres,
    )


def penalty_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the movie and user penalties from the training set's variance components, without a test set.

    This is a cheap check that the current penalty still suits the data.
    """
    train = Site(spark, data_dir).train
    residuals = {
        "movie": train.withColumn("residual", F.col("rating")),
        "user": AdditiveModel.fit(train, keys=["movie_id"]).residuals(train),
    }
    estimates = {
        name: tuning.estimate_variance_components(df, DIMENSIONS[name])
        for name, df in residuals.items()
    }
    return union_with_label(estimates, "dimension")


def per_stage_penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search separate movie, user and genres penalties; all 216 models share the same passes over the data."""
    tables = Site(spark, data_dir)
    recipes = {
        penalties: Recipe(tuple(zip(EFFECT_ORDER, penalties)))
        for penalties in product(STAGE_PENALTIES, repeat=3)
    }
    label_schema = "movie_penalty INT, user_penalty INT, genres_penalty INT"
    return tuning.evaluate_recipes(
        tables.train, tables.test, recipes, label_schema, tables.genres
    )


def cross_validated_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate penalties 1 to 11 by five-fold cross-validation on the training set instead of a single holdout."""
    tables = Site(spark, data_dir)
    cv_errors = tuning.cross_validate(tables.train, tuning.COARSE_GRID, tables.genres)
    return cv_errors.withColumn("penalty", F.expr("int(penalty)"))


def effect_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every ordering of every non-empty subset of the three effects, with and without regularization."""
    tables = Site(spark, data_dir)
    orders = [
        order for length in (1, 2, 3) for order in permutations(DIMENSIONS, length)
    ]
    recipes = {
        ("+".join(order), penalty): Recipe.of(
            [DIMENSIONS[name] for name in order], penalty
        )
        for order, penalty in product(orders, (0.0, DEFAULT_PENALTY))
    }
    label_schema = "effect_order STRING, penalty DOUBLE"
    with tables.train_in_blocks() as train, in_user_blocks(
        tables.test.drop("rated_at")
    ) as test:
        return stage(
            tuning.evaluate_recipes(
                train, test, recipes, label_schema, tables.genres, [accuracy()]
            )
        ).frame
