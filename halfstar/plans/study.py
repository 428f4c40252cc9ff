"""End-to-end pipeline from the two export files to the holdout score, run in resumable stages."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.functions.stars import on_scale
from halfstar.models import evaluation, tuning
from halfstar.models.additive import AdditiveModel
from halfstar.models.family import ModelFamily
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import union_with_label
from halfstar.operators.split import three_way_split
from halfstar.plans.profiles import get_exploration_table_builders
from halfstar.plans.splits import set_sizes
from halfstar.session import run_concurrently, memoize_once
from halfstar.sources.delimited import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    parse_lines,
    read_lines,
)
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import (
    get_latest_version,
    fingerprint,
    read_table,
    write_table,
)
from halfstar.sources.tables import Site

logger = logging.getLogger(__name__)

InputPath = str | Callable[[], str]


class Study:
    """Analysis pipeline over the ratings and movies files that writes one table per stage to ``output_dir``.

    A stage that already completed for the same inputs is read from storage instead of being recomputed.
    Inputs are identified by ``inputs_id``, which defaults to a fingerprint of file names, sizes and modification times.
    If ``inputs_id`` is given, an input may also be a callable that returns the path; it is only called when needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        ratings_path: InputPath,
        movies_path: InputPath,
        output_dir: str,
        inputs_id: str | None = None,
    ):
        self.spark = spark
        self.ratings_path = ratings_path
        self.movies_path = movies_path
        self.folder = output_dir.rstrip("/")
        self.inputs_id = inputs_id or fingerprint(spark, ratings_path) + fingerprint(
            spark, movies_path
        )

    @cached_property
    def sets(self) -> DataFrame:
        """Valid ratings joined to the movie catalog and labeled with ``set_name``: train, test or holdout."""
        sets_df = self._table("sets", self._split, partition_by=["set_name"])
        logger.info(
            "Rows per set: %s",
            dict(self._table("set_sizes", partial(set_sizes, sets_df)).collect()),
        )
        return sets_df

    def rows(self, set_name: str) -> DataFrame:
        """Return the rows of the train, test or holdout set."""
        return self.sets.filter(F.col("set_name") == set_name).drop("set_name")

    def holdout_score(self) -> DataFrame:
        """Split, profile and tune, then save the final ``model`` and return its test and holdout ``scores``."""
        train_df, test_df, holdout_df = map(self.rows, ("train", "test", "holdout"))
        grid_recipes = tuning.build_grid_recipes(
            coarse=tuning.COARSE_GRID, fine=tuning.FINE_GRID
        )
        get_family = memoize_once(
            lambda: ModelFamily.fit(
                train_df, [evaluation.FINAL, *grid_recipes.values()]
            )
        )

        def compute_scores() -> DataFrame:
            model = self._final_model(get_family)
            predictions = {
                "test": model.predict(test_df),
                "holdout": model.predict(holdout_df),
            }
            return union_with_label(
                {name: evaluation.evaluate(df) for name, df in predictions.items()},
                "set_name",
            )

        stages = {
            "scores": compute_scores,
            "tuning_curves": lambda: evaluation.score_recipes(
                get_family(), test_df, grid_recipes, tuning.GRID_LABEL_SCHEMA, [rmse()]
            ),
            **get_exploration_table_builders(train_df, test_df),
        }
        return self._tables(stages)["scores"]

    def model_report(self) -> DataFrame:
        """Split, profile and tune, then return the ten-row ``model_comparison`` table."""
        train_df, test_df, holdout_df = map(self.rows, ("train", "test", "holdout"))
        grid_recipes = tuning.build_grid_recipes(
            coarse=tuning.COARSE_GRID, finest=tuning.FINEST_GRID
        )
        get_family = memoize_once(
            lambda: ModelFamily.fit(
                train_df, [*evaluation.COMPARED.values(), *grid_recipes.values()]
            )
        )
        stages = {
            "model_comparison": lambda: evaluation.compare_models(
                get_family(), train_df, test_df, holdout_df
            ),
            "report_curves": lambda: evaluation.score_recipes(
                get_family(), test_df, grid_recipes, tuning.GRID_LABEL_SCHEMA, [rmse()]
            ),
            "prediction_range": lambda: evaluation.summarize_predictions(
                self._final_model(get_family).predict(test_df)
            ),
            **get_exploration_table_builders(train_df, test_df),
        }
        return self._tables(stages)["model_comparison"].orderBy("step")

    def _split(self) -> DataFrame:
        stages = {
            "parsed_ratings": partial(
                self._parse, self.ratings_path, RATING_FIELDS, on_scale()
            ),
            "parsed_movies": partial(
                self._parse, self.movies_path, MOVIE_FIELDS, F.isnotnull("movie_id")
            ),
        }
        parsed_tables = self._tables(stages)
        self._table(
            "unusable_lines",
            lambda: union_with_label(
                {
                    name: _select_rejected_lines(df)
                    for name, df in parsed_tables.items()
                },
                "stage",
            ),
        )
        ratings_df, movies_df = (
            df.filter("raw_line IS NULL").drop("raw_line")
            for df in parsed_tables.values()
        )
        return three_way_split(
            lookup(ratings_df, LookupTable(movies_df, "movie_id", repeats=True))
        )

    def _parse(
        self, path: InputPath, fields: Mapping[str, str], is_valid: Column
    ) -> DataFrame:
        """Parse a file into typed columns. ``raw_line`` is retained for invalid lines and null otherwise."""
        parsed_df = parse_lines(
            read_lines(self.spark, path() if callable(path) else path), fields
        )
        return parsed_df.select(
            *fields,
            F.when(is_valid, None).otherwise(F.col("raw_line")).alias("raw_line"),
        )

    def _final_model(self, get_family: Callable[[], ModelFamily]) -> AdditiveModel:
        path = f"{self.folder}/model"
        if self._is_finished("model"):
            return AdditiveModel.load(self.spark, path)
        return AdditiveModel.from_family(get_family(), evaluation.FINAL).save(
            self.spark, path, inputs_id=self.inputs_id
        )

    def _tables(
        self, stages: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        return dict(
            zip(
                stages,
                run_concurrently(
                    self.spark,
                    (partial(self._table, *stage) for stage in stages.items()),
                ),
            )
        )

    def _table(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        if self._is_finished(name):
            logger.info("Keeping finished stage %s", name)
            return read_table(self.spark, f"{self.folder}/{name}")
        return write_table(
            build_fn(), f"{self.folder}/{name}", partition_by, inputs_id=self.inputs_id
        )

    def _is_finished(self, name: str) -> bool:
        version = get_latest_version(self.spark, f"{self.folder}/{name}")
        return (
            version is not None and version.manifest.get("inputs_id") == self.inputs_id
        )


def _select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select("raw_line").filter("raw_line IS NOT NULL").hint("rebalance")


def _create_study_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Study:
    site = Site(spark, data_dir)
    tables = ("rating_lines", "movie_lines")
    path_providers = (partial(site.unpack, table) for table in tables)
    inputs_id = "".join(fingerprint(spark, site.path(table)) for table in tables)
    return Study(
        spark, *path_providers, resolve_output_dir(spark, output_dir), inputs_id
    )


def prepare_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the two export files and write train, test and holdout sets that are reproducible across engines."""
    return _create_study_from_exports(spark, data_dir, output_dir).sets


def files_to_holdout_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run splitting, profiling and tuning on the export files and return the final model's test and holdout scores."""
    return _create_study_from_exports(spark, data_dir, output_dir).holdout_score()


def files_to_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run splitting, profiling and tuning on the export files and return the ten-row model comparison."""
    return _create_study_from_exports(spark, data_dir, output_dir).model_report()
