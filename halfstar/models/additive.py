"""Fit, save, load and apply the additive rating model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.functions.stars import STAR_RANGE, clamp, sum_ignoring_missing
from halfstar.models.family import (
    EFFECT_ORDER,
    DEFAULT_PENALTY,
    ModelFamily,
    Recipe,
    order_tables_for_join,
)
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.profile import DIMENSIONS, stack_dimensions, summarize
from halfstar.sources.bundles import read_bundle, write_bundle

DIMENSION_BY_KEY = {key: name for name, key in DIMENSIONS.items()}


@dataclass(frozen=True)
class AdditiveModel:
    """The global ``mean`` of ``n`` ratings, plus a lookup table of ``effect`` and ``n`` per key, in fitting order.

    If ``baseline`` is ``median``, then ``mean`` holds the median.
    """

    mean: float | None
    n: int
    effects: dict[str, LookupTable]
    penalty: float
    bounds: tuple[float, float] | None = STAR_RANGE
    baseline: str = "mean"

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        genres: LookupTable | None = None,
        keys: Sequence[str] = EFFECT_ORDER,
        penalty: float = DEFAULT_PENALTY,
        bounds: tuple[float, float] | None = STAR_RANGE,
        label: str = "rating",
        baseline: str = "mean",
    ) -> "AdditiveModel":
        """Fit on ``ratings``; the defaults produce the final model. See :mod:`halfstar.models.family`.

        With ``baseline="median"``, the median replaces the mean and the effects are computed relative to it.
        """
        if baseline not in ("mean", "median"):
            raise ValueError(
                f"The baseline is the mean or the median, not {baseline!r}"
            )
        recipe = Recipe.of(keys, penalty)
        center = (
            summarize(ratings, label).first().median_value
            if baseline == "median"
            else None
        )
        family = ModelFamily.fit(ratings, [recipe], genres, label, center)
        return replace(cls.from_family(family, recipe, bounds), baseline=baseline)

    @classmethod
    def from_family(
        cls,
        family: ModelFamily,
        recipe: Recipe,
        bounds: tuple[float, float] | None = STAR_RANGE,
    ) -> "AdditiveModel":
        """Extract one model from a fitted family without rescanning the ratings."""
        effects = {step.key: family.table(step) for step in recipe.steps()}
        penalty = recipe.penalty if recipe.stages else 0.0
        return cls(
            family.mean(recipe.where),
            family.count(recipe.where),
            effects,
            penalty,
            bounds,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the model most recently saved at ``path``."""
        return cls.from_bundle(*read_bundle(spark, path))

    @classmethod
    def from_bundle(
        cls, tables: dict[str, LookupTable], settings: dict
    ) -> "AdditiveModel":
        """Build a model from its effect tables and :meth:`settings`."""
        effects = {key: tables[key] for key in settings["order"]}
        bounds = tuple(settings["bounds"]) if settings["bounds"] else None
        baseline = settings.get("baseline", "mean")
        return cls(
            settings["mean"],
            settings["n"],
            effects,
            settings["penalty"],
            bounds,
            baseline,
        )

    def settings(self) -> dict:
        """Return all model parameters except the effect tables."""
        baseline_settings = {"baseline": self.baseline, "mean": self.mean, "n": self.n}
        return {
            **baseline_settings,
            "order": list(self.effects),
            "penalty": self.penalty,
            "bounds": self.bounds,
        }

    def save(self, spark: SparkSession, path: str, **metadata) -> "AdditiveModel":
        """Overwrite the entire model at ``path`` and return it reloaded from storage."""
        write_bundle(spark, path, self.effects, **self.settings(), **metadata)
        return self.load(spark, path)

    def predict(
        self,
        df: DataFrame,
        genres: LookupTable | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Score every row.

        Adds ``raw_prediction``, ``prediction`` (clamped to the bounds) and, per key, ``<key>_effect`` and
        ``<key>_n``, which are null for unseen keys. ``like`` is passed to :func:`lookup`.
        """
        tables = [
            table.select(f"effect AS {key}_effect", f"n AS {key}_n")
            for key, table in self.effects.items()
        ]
        raw = F.expr(double_sql(self.mean)) + sum_ignoring_missing(
            *(f"{key}_effect" for key in self.effects)
        )
        scored = lookup(
            df, *order_tables_for_join(tables, genres), like=like
        ).withColumn("raw_prediction", raw)
        clamped = (
            clamp("raw_prediction", self.bounds)
            if self.bounds
            else F.expr("raw_prediction")
        )
        return scored.withColumn("prediction", clamped)

    def residuals(
        self, ratings: DataFrame, genres: LookupTable | None = None
    ) -> DataFrame:
        """Add a ``residual`` column to ``ratings``: the rating minus the unclamped prediction."""
        return self.predict(ratings, genres).selectExpr(
            *ratings.columns, "rating - raw_prediction AS residual"
        )

    def effect_rows(self) -> DataFrame:
        """Return all effects in one DataFrame with columns ``dimension``, ``key_value``, ``effect`` and ``n``."""
        return stack_dimensions(
            {
                DIMENSION_BY_KEY.get(key, key): table.frame.withColumnRenamed(
                    key, "key"
                )
                for key, table in self.effects.items()
            }
        )

    def describe(self) -> DataFrame:
        """Return :meth:`effect_rows` plus a row with dimension ``mean`` for the global mean and total rating count."""
        rows = self.effect_rows()
        return rows.union(
            rows.sparkSession.sql(
                f"SELECT 'mean', string(NULL), {double_sql(self.mean)}, {self.n}L"
            )
        )
