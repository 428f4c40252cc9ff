"""Fit multiple additive models together, sharing passes over the data.

An additive model predicts the mean rating plus one effect per key column. Effects are fitted once,
in order, each on the residuals of the previous stages::

    effect = sum(rating - mean - earlier effects) / (row count of the key + penalty)

The sum depends on the previous stages but not on the current stage's penalty. One table per stage and key
therefore stores a sum for each distinct prefix of stages, and models with the same prefix share it.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql, struct_array_literal
from halfstar.operators.blocks import get_user_grouping_keys
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import compute_metrics

# The final model's keys, ordered by how much each reduces the error on its own, and its tuned penalty.
EFFECT_ORDER = ("movie_id", "user_id", "genres")
DEFAULT_PENALTY = 4.755

ALL_ROWS_FILTER = "true"

# Per-row storage overhead of an array, excluding its elements, in 8-byte words.
ARRAY_OVERHEAD_WORDS = 3


@dataclass(frozen=True)
class Recipe:
    """A model specification: ordered ``(key, penalty)`` stages and a SQL predicate that selects the training rows."""

    stages: tuple[tuple[str, float], ...] = ()
    where: str = ALL_ROWS_FILTER

    def __post_init__(self):
        if not all(penalty >= 0 for _, penalty in self.stages):
            raise ValueError(f"Penalties must not be negative: {self.stages}")
        if len(dict(self.stages)) < len(self.stages):
            raise ValueError(f"A key can have only one effect: {self.stages}")

    @classmethod
    def of(
        cls,
        keys: Sequence[str] = EFFECT_ORDER,
        penalty: float = 0.0,
        where: str = ALL_ROWS_FILTER,
    ) -> "Recipe":
        """Create a recipe that uses the same penalty for every stage."""
        return cls(tuple((key, penalty) for key in keys), where)

    @property
    def key(self) -> str:
        """The key of the last stage."""
        return self.stages[-1][0]

    @property
    def penalty(self) -> float:
        """The penalty of the last stage."""
        return self.stages[-1][1]

    @property
    def parent(self) -> "Recipe":
        """The recipe without its last stage."""
        return Recipe(self.stages[:-1], self.where)

    def steps(self) -> list["Recipe"]:
        """Return a recipe for each non-empty prefix of the stages, shortest first."""
        return [
            Recipe(self.stages[:end], self.where)
            for end in range(1, len(self.stages) + 1)
        ]


class _FittedStage(NamedTuple):
    """A fitted table, with the names of its count column per training filter and its sum column per parent recipe."""

    table: LookupTable
    counts: dict[str, str]
    sums: dict[Recipe, str]


class ModelFamily:
    """A set of recipes fitted on the same ratings.

    If ``genres`` (a lookup table keyed by movie) is passed, it is joined as needed; otherwise the input must
    contain every key column.
    """

    def __init__(self, center: float | None = None):
        self._center = center
        self._stages: dict[tuple[int, str], _FittedStage] = {}
        self._totals: dict[str, tuple[int | None, float | None]] = {}

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        recipes: Iterable[Recipe],
        genres: LookupTable | None = None,
        label_col: str = "rating",
        center: float | None = None,
    ) -> "ModelFamily":
        """Fit all recipes, with one pass over ``ratings`` for each stage and key in use.

        If given, ``center`` replaces the mean as the baseline for the effects.
        """
        family, recipes = cls(center), list(recipes)
        for depth in range(1, max(len(recipe.stages) for recipe in recipes) + 1):
            parents_by_key = defaultdict(list)
            for step in (
                recipe.steps()[depth - 1]
                for recipe in recipes
                if len(recipe.stages) >= depth
            ):
                if step.parent not in parents_by_key[step.key]:
                    parents_by_key[step.key].append(step.parent)
            tasks = [
                partial(
                    family._fit_stage,
                    ratings,
                    label_col,
                    key,
                    parents_by_key[key],
                    genres,
                )
                for key in parents_by_key
            ]
            run_concurrently(
                ratings.sparkSession,
                [*tasks, genres.size] if genres and depth == 1 else tasks,
            )
        for where in {recipe.where for recipe in recipes} - set(family._totals):
            stats = compute_metrics(
                ratings.filter(where).select(label_col),
                n=f"count({label_col})",
                total=f"sum({label_col})",
            )
            family._totals[where] = (stats["n"], stats["total"])
        return family

    def count(self, where: str = ALL_ROWS_FILTER) -> int:
        """Return the number of training ratings."""
        return self._totals[where][0] or 0

    def mean(self, where: str = ALL_ROWS_FILTER) -> float | None:
        """Return the center if set, otherwise the mean training rating (None if there were no ratings)."""
        if self._center is not None:
            return self._center
        count, total = self._totals[where]
        return total / count if count else None

    def table(self, recipe: Recipe) -> LookupTable:
        """Return the recipe's last stage as a lookup table with its key, ``effect`` and ``n``."""
        stage = self._stage(recipe)
        return stage.table.select(
            f"{self._effect_sql(recipe)} AS effect",
            f"{stage.counts[recipe.where]} AS n",
        )

    def predict(
        self,
        df: DataFrame,
        recipes: dict[str, Recipe],
        genres: LookupTable | None = None,
    ) -> DataFrame:
        """Add one unclamped prediction column per named recipe. Intended for a small number of recipes."""
        steps = [step for recipe in recipes.values() for step in recipe.steps()]
        return lookup(
            df, *order_tables_for_join(self._tables(steps), genres)
        ).selectExpr(
            *df.columns,
            *(
                f"{double_sql(self.mean(recipe.where))} + {self._offset_sql(recipe.steps())} AS {name}"
                for name, recipe in recipes.items()
            ),
        )

    def predict_each(
        self,
        df: DataFrame,
        recipes: Sequence[Recipe],
        genres: LookupTable | None = None,
        first: str = "0",
        count: int | None = None,
    ) -> DataFrame:
        """Return one row per input row and recipe, with ``model_no``, unclamped ``prediction`` and ``<key>_effect``.

        ``model_no`` is an index into ``recipes``. Each row is scored by ``count`` recipes (all by default), starting
        at the index given by the SQL expression ``first``. The models are passed as data to a single short
        expression, because one expression per model quickly generates too much code for the JVM to compile.
        """
        steps_by_stage = defaultdict(list)
        for step in dict.fromkeys(
            step for recipe in recipes for step in recipe.steps()
        ):
            steps_by_stage[len(step.stages), step.key].append(step)
        step_groups = list(steps_by_stage.values())

        # Pack each table's effects into an array. Each model stores its index into every array, or -1 if unused.
        tables = [
            self._effect_array(steps, f"_effects{i}")
            for i, steps in enumerate(step_groups)
        ]
        models = struct_array_literal(
            [
                (i, self.mean(recipe.where), *_get_step_indices(recipe, step_groups))
                for i, recipe in enumerate(recipes)
            ],
            ", ".join(
                [
                    "model_no INT",
                    "_mean DOUBLE",
                    *(f"_slot{i} INT" for i in range(len(step_groups))),
                ]
            ),
        )
        exprs_by_key = defaultdict(list)
        for i, steps in enumerate(step_groups):
            exprs_by_key[steps[0].key].append(f"get(_effects{i}, _slot{i})")
        effects = {
            key: f"coalesce({', '.join(exprs)})" for key, exprs in exprs_by_key.items()
        }

        exploded_models = F.inline(
            F.slice(models, F.expr(f"{first} + 1"), count or len(recipes))
        )
        exploded_df = lookup(df, *order_tables_for_join(tables, genres)).select(
            "*", exploded_models
        )
        return exploded_df.selectExpr(
            *df.columns,
            "model_no",
            " + ".join(
                ["_mean", *(f"coalesce({effect}, 0D)" for effect in effects.values())]
            )
            + " AS prediction",
            *(f"{effect} AS {key}_effect" for key, effect in effects.items()),
        )

    def _effect_array(self, steps: Sequence[Recipe], name: str) -> LookupTable:
        table = self._stage(steps[0]).table
        effects_df = table.frame.selectExpr(
            *table.keys, f"array({', '.join(map(self._effect_sql, steps))}) AS {name}"
        )
        added_words = len(steps) + ARRAY_OVERHEAD_WORDS - (len(table.frame.columns) - 1)
        return LookupTable(
            effects_df,
            *table.keys,
            size=table.size() + 8 * added_words * table.stats["rows"],
        )

    def _fit_stage(
        self,
        ratings: DataFrame,
        label_col: str,
        key: str,
        parents: list[Recipe],
        genres: LookupTable | None,
    ) -> None:
        """Sum the ratings minus each parent's effects, grouped by ``key``. The mean is subtracted later."""
        depth = len(parents[0].stages) + 1
        filters = dict.fromkeys(parent.where for parent in parents)
        count_cols = {where: f"_{key}{depth}_n{i}" for i, where in enumerate(filters)}
        sum_cols = {parent: f"_{key}{depth}_sum{i}" for i, parent in enumerate(parents)}

        # For genres, pre-aggregate by movie to avoid joining the ratings to the catalog or the movie effects.
        grain = "movie_id" if key == "genres" and genres is not None else key
        row_steps = {
            parent: [step for step in parent.steps() if step.key != grain]
            for parent in parents
        }
        grain_steps = {
            parent: [step for step in parent.steps() if step.key == grain]
            for parent in parents
        }

        joined_df = lookup(
            ratings, *order_tables_for_join(self._tables(*row_steps.values()), genres)
        )
        agg_df = joined_df.groupBy(
            get_user_grouping_keys(joined_df) if grain == "user_id" else [grain]
        ).agg(
            *(
                F.expr(f"count(if({where}, {label_col}, NULL)) AS {name}")
                for where, name in count_cols.items()
            ),
            *(
                F.expr(
                    f"sum(if({parent.where}, {label_col} - {self._offset_sql(row_steps[parent])}, NULL)) AS {name}"
                )
                for parent, name in sum_cols.items()
            ),
        )
        agg_df = agg_df.select(grain, *count_cols.values(), *sum_cols.values())
        if grain != key:
            movie_totals = lookup(
                agg_df, genres, *self._tables(*grain_steps.values()), even=True
            )
            agg_df = movie_totals.groupBy(key).agg(
                *(F.expr(f"sum({name}) AS {name}") for name in count_cols.values()),
                *(
                    F.expr(
                        f"sum({name} - {count_cols[parent.where]} * {self._offset_sql(grain_steps[parent])}) AS {name}"
                    )
                    for parent, name in sum_cols.items()
                ),
            )

        total_exprs = (
            {
                name: f"sum({name})"
                for name in (*count_cols.values(), *sum_cols.values())
            }
            if depth == 1
            else {}
        )
        table = LookupTable.materialize(agg_df, key, **total_exprs)
        self._stages[depth, key] = _FittedStage(table, count_cols, sum_cols)
        if total_exprs:
            for parent, name in sum_cols.items():
                self._totals[parent.where] = (
                    table.stats[count_cols[parent.where]],
                    table.stats[name],
                )

    def _stage(self, step: Recipe) -> _FittedStage:
        return self._stages[len(step.stages), step.key]

    def _tables(self, *step_lists: Iterable[Recipe]) -> list[LookupTable]:
        return list(
            dict.fromkeys(
                self._stage(step).table for steps in step_lists for step in steps
            )
        )

    def _effect_sql(self, step: Recipe) -> str:
        _, count_cols, sum_cols = self._stage(step)
        count_col = count_cols[step.where]
        mean_sql = double_sql(self.mean(step.where))
        return f"try_divide({sum_cols[step.parent]} - {count_col} * {mean_sql}, {count_col} + {double_sql(step.penalty)})"

    def _offset_sql(self, steps: Sequence[Recipe]) -> str:
        return f"({' + '.join(f'coalesce({self._effect_sql(step)}, 0D)' for step in steps) or '0D'})"


def _get_step_indices(recipe: Recipe, step_groups: Sequence[list[Recipe]]) -> list[int]:
    """Return the index of the recipe's step in each group, or -1 if the group contains none of its steps."""
    recipe_steps = set(recipe.steps())
    return [
        next((i for i, step in enumerate(steps) if step in recipe_steps), -1)
        for steps in step_groups
    ]


def order_tables_for_join(
    tables: Sequence[LookupTable], genres: LookupTable | None
) -> list[LookupTable]:
    """Order ``tables`` so that equal join keys are adjacent, prepending ``genres`` if any table joins on it."""
    if genres is not None and any("genres" in table.keys for table in tables):
        tables = [genres, *tables]
    join_keys = [table.keys for table in tables]
    return sorted(tables, key=lambda table: join_keys.index(table.keys))
