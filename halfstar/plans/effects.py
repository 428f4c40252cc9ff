"""Jobs for inspecting the additive model's effects and the impact of regularization on them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.functions.metrics import row_count
from halfstar.models.additive import AdditiveModel
from halfstar.models.backfit import backfit
from halfstar.models.family import DEFAULT_PENALTY, ModelFamily, Recipe
from halfstar.operators.lookup import lookup
from halfstar.operators.profile import DIMENSIONS, stack_dimensions
from halfstar.operators.rows import add_row_numbers, top_n_rows
from halfstar.operators.running import with_past_totals
from halfstar.session import sparing_disk
from halfstar.sources.scratch import materialize, resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import RATING_COLUMNS, Site

SINGLE_EFFECTS = {name: Recipe.of([key]) for name, key in DIMENSIONS.items()}
HEAD_ROWS = 6


def _fit_effect_tables(
    tables: Site, recipes: dict[str, Recipe]
) -> dict[str, DataFrame]:
    family = ModelFamily.fit(tables.train, recipes.values(), tables.genres)
    return {
        name: family.table(recipe).frame.withColumnRenamed(recipe.key, "key")
        for name, recipe in recipes.items()
    }


def single_key_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie, user and genres effects independently, as average deviations from the global mean rating."""
    return stack_dimensions(_fit_effect_tables(Site(spark, data_dir), SINGLE_EFFECTS))


def sequential_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized movie, user and genres effects, each fitted on the previous stage's residuals."""
    tables = Site(spark, data_dir)
    return AdditiveModel.fit(tables.train, tables.genres, penalty=0.0).describe()


def effect_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first six rows of each unregularized effect table, ordered by key."""
    recipes = {**SINGLE_EFFECTS, "user_after_movie": Recipe.of(["movie_id", "user_id"])}
    effect_tables = _fit_effect_tables(Site(spark, data_dir), recipes)
    previews = {
        name: top_n_rows(table, [F.asc_nulls_last("key")], HEAD_ROWS)
        for name, table in effect_tables.items()
    }
    return stack_dimensions(previews, "effect_table").select(
        "effect_table", "nr", "key_value", "effect", "n"
    )


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized model's test predictions with their three effects, which are null for unseen keys."""
    tables = Site(spark, data_dir)
    model = AdditiveModel.fit(tables.train, tables.genres, penalty=0.0, bounds=None)
    return model.predict(tables.read("test_ratings"), tables.genres).selectExpr(
        *RATING_COLUMNS,
        "movie_id_effect AS movie_effect",
        "user_id_effect AS user_effect",
        "genres_effect",
        "prediction",
    )


def shrinkage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how regularization shrinks rarely rated movies toward the mean and changes the movie ranking."""
    tables = Site(spark, data_dir)
    totals = tables.train.groupBy("movie_id").agg(
        row_count(), F.sum("rating").alias("total")
    )
    movie_totals, global_stats = materialize(totals, n="sum(n)", total="sum(total)")

    # Start each effect as a ratio of exactly representable values, so equal effects are bit-identical and tie.
    n_rows, (penalty_num, penalty_den) = (
        double_sql(global_stats["n"]),
        Fraction(str(DEFAULT_PENALTY)).as_integer_ratio(),
    )
    scaled_residual_sum = (
        f"(total * {n_rows} - n * {double_sql(global_stats['total'])})"
    )
    ranked = movie_totals.selectExpr(
        "movie_id",
        "n",
        f"{scaled_residual_sum} / n / {n_rows} AS plain_effect",
        f"{scaled_residual_sum} / (n * {penalty_den} + {penalty_num}) * {penalty_den} / {n_rows} AS shrunk_effect",
    )
    for kind in ("plain", "shrunk"):
        ranked = add_row_numbers(
            ranked,
            [F.desc(f"{kind}_effect"), F.asc_nulls_last("movie_id")],
            f"{kind}_rank",
        )
    return lookup(ranked, tables.titles, even=True).select(
        "movie_id", "title", *ranked.columns[1:]
    )


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit the three effects until convergence instead of stopping after one pass."""
    tables = Site(spark, data_dir)
    return (
        backfit(tables.train, tables.genres)
        .effect_rows()
        .select("dimension", "key_value", "n", "effect")
    )


def point_in_time_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each timestamped rating, compute the mean, counts and regularized effects of strictly earlier ratings.

    Writes ``point_in_time_effects`` for analyses that must avoid look-ahead bias. Each effect is computed
    independently against the historical mean, and is 0 when the movie, user or genres string has no earlier ratings.
    """
    tables = Site(spark, data_dir)
    timestamped = tables.train.filter("rated_at IS NOT NULL")
    # Process genres first to keep their strings out of the later sorts.
    group_keys = {
        "genres": ["genres"],
        "movie": ["movie_id"],
        "user": ["user_id"],
        "all": [],
    }
    columns = ["try_divide(all_total, all_n) AS past_mean"]
    for name in DIMENSIONS:
        residual_sum = f"{name}_total - {name}_n * coalesce(past_mean, 0D)"
        columns += [
            f"{name}_n",
            f"({residual_sum}) / ({name}_n + {double_sql(DEFAULT_PENALTY)}) AS {name}_effect",
        ]
    with sparing_disk(spark):
        totals = with_past_totals(
            lookup(timestamped, tables.genres),
            "rated_at",
            "rating",
            group_keys,
            like=timestamped,
        )
        effects = totals.selectExpr(*RATING_COLUMNS, *columns)
        return write_table(
            effects, f"{resolve_output_dir(spark, output_dir)}/point_in_time_effects"
        )
