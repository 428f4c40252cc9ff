"""Split stored ratings into train, test and holdout sets, and validate the splits."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import row_count
from halfstar.functions.stars import on_scale
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import compute_error_by_leakage
from halfstar.operators import split
from halfstar.operators.lookup import lookup
from halfstar.operators.overlap import flag_leaked_rows
from halfstar.operators.rows import union_with_label
from halfstar.session import run_concurrently
from halfstar.sources.scratch import resolve_output_dir
from halfstar.sources.store import write_table
from halfstar.sources.tables import RATING_COLUMNS, Site

logger = logging.getLogger(__name__)

SET_TABLES = {"train": "ratings", "test": "test_ratings", "holdout": "holdout_ratings"}


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 90/10 split, stratified by rating quartile with exact per-stratum counts."""
    return split.stratified_split(Site(spark, data_dir).read("ratings"))


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the ratings into about 81% train, 9% test and 10% holdout, reproducibly on any engine with MD5.

    Writes the ``sets`` table, partitioned by ``set_name``, and the ``set_sizes`` table.
    """
    output_path = resolve_output_dir(spark, output_dir)
    observation = Observation()
    count_exprs = (
        F.expr(f"count_if(set_name = '{name}') AS {name}") for name in SET_TABLES
    )
    observed_df = split.three_way_split(Site(spark, data_dir).train).observe(
        observation, *count_exprs
    )
    sets = write_table(observed_df, f"{output_path}/sets", ["set_name"])
    sizes_sql = ", ".join(
        f"('{name}', {size}L)" for name, size in observation.get.items()
    )
    write_table(
        spark.sql(f"VALUES {sizes_sql} AS sizes(set_name, n_rows)").coalesce(1),
        f"{output_path}/set_sizes",
    )
    logger.info("Rows per set: %s", observation.get)
    return sets


def set_sizes(sets: DataFrame) -> DataFrame:
    """Return the row count (``n_rows``) for each ``set_name``."""
    return sets.groupBy("set_name").agg(row_count("n_rows"))


def semi_join_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test ratings whose movie and user both appear in the training data."""
    site = Site(spark, data_dir)
    return split.filter_known_keys(site.read("test_ratings"), site.read("ratings"))


def anti_join_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings whose movie or user is missing from the training data, with a flag for each case."""
    site = Site(spark, data_dir)
    holdout_df = site.read("holdout_ratings")
    unseen_df = split.flag_unseen_keys(holdout_df, site.read("ratings")).filter(
        "movie_id_unseen OR user_id_unseen"
    )
    return lookup(unseen_df, site.catalog, like=holdout_df).selectExpr(
        *RATING_COLUMNS,
        "title",
        "genres",
        "movie_id_unseen AS unseen_movie",
        "user_id_unseen AS unseen_user",
    )


def holdout_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move holdout rows with an unseen movie or user to the development set, without dropping or duplicating rows.

    Writes the ``repaired_sets`` table, partitioned by ``set_name``.
    """
    site = Site(spark, data_dir)
    repaired_df = split.repair_holdout(
        site.read("ratings"), site.read("holdout_ratings")
    )
    stored_df = write_table(
        repaired_df,
        f"{resolve_output_dir(spark, output_dir)}/repaired_sets",
        ["set_name"],
    )
    return stored_df.select(*repaired_df.columns)


def set_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's row count and rating distribution, to check that the splits are balanced."""
    site = Site(spark, data_dir)
    ratings_df = union_with_label(
        {name: site.read(table) for name, table in SET_TABLES.items()}, "set_name"
    )
    counts_df = ratings_df.groupBy(
        "set_name", F.when(on_scale(), F.col("rating")).alias("stars")
    ).agg(row_count())
    with_totals_df = counts_df.withColumn(
        "set_rows", F.sum("n").over(Window.partitionBy("set_name"))
    )
    return with_totals_df.selectExpr("*", "n / set_rows AS row_share")


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test and holdout ratings whose (user, movie) pair is also in train, and show how they bias the final RMSE."""
    site = Site(spark, data_dir)
    sets = {"test": site.test, "holdout": site.holdout}
    eval_df = union_with_label(sets, "set_name")
    model, flagged_df = run_concurrently(
        spark,
        [
            lambda: AdditiveModel.fit(site.train, site.genres),
            lambda: flag_leaked_rows(eval_df, site.train),
        ],
    )
    return compute_error_by_leakage(
        model.predict(flagged_df, site.genres, like=eval_df), list(sets)
    )
