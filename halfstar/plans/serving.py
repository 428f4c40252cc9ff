"""Model training, promotion and batch scoring. The served model is stored at ``<output_dir>/model``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.literals import create_literal_df
from halfstar.functions.metrics import rmse, row_count
from halfstar.functions.stars import half_stars
from halfstar.models.additive import AdditiveModel
from halfstar.models.intervals import IntervalModel, interval_quality
from halfstar.models.tuning import fit_tuned
from halfstar.operators.blocks import in_user_blocks
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.merge import deduplicate_rating_events
from halfstar.session import run_concurrently
from halfstar.sources.bundles import read_bundle
from halfstar.sources.scratch import compute_metrics, resolve_output_dir, stage
from halfstar.sources.store import (
    TableVersion,
    get_latest_version,
    require_latest_version,
    get_version_at,
    write_table,
)
from halfstar.sources.tables import RATING_COLUMNS, Site

logger = logging.getLogger(__name__)

# A challenger is promoted only if it lowers RMSE by more than PROMOTION_MARGIN over the feed's last TRIAL_HOURS.
TRIAL_HOURS = 168
PROMOTION_MARGIN = 1e-9

DECISION_FIELDS = "model_name STRING, penalty DOUBLE, n_train BIGINT, n_trial BIGINT, rmse DOUBLE, is_served BOOLEAN"


def load_or_train_model(site: Site, output_root: str) -> AdditiveModel:
    """Load the model saved under ``output_root``, or fit and save the final model if none exists."""
    path = f"{output_root}/model"
    if get_latest_version(site.spark, path):
        return AdditiveModel.load(site.spark, path)
    return AdditiveModel.fit(site.train, site.genres).save(site.spark, path)


def train_final_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the regularized mean + movie + user + genres model, and return its mean and effects."""
    site = Site(spark, data_dir)
    model = AdditiveModel.fit(site.train, site.genres)
    return model.save(
        spark, f"{resolve_output_dir(spark, output_dir)}/model"
    ).describe()


def predict_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all requests with the saved model and write the results to ``predictions``."""
    site = Site(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    scored = load_or_train_model(site, output_root).predict(
        site.read("score_requests"), site.genres
    )
    stars = half_stars("prediction").alias("stars")
    predictions = scored.select(
        "request_id", "user_id", "movie_id", "raw_prediction", "prediction", stars
    )
    return write_table(predictions, f"{output_root}/predictions")


def prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 90% prediction interval for each of the final model's holdout predictions.

    Intervals are calibrated on the test set and are wider for users and movies with high variance or few ratings.
    Writes them to ``prediction_intervals``, and their holdout coverage, width and loss to ``interval_quality``.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    with site.train_in_blocks() as train, in_user_blocks(
        site.test.drop("rated_at")
    ) as test:
        model = IntervalModel.fit(
            AdditiveModel.fit(train, site.genres), train, test, site.genres
        )
    with in_user_blocks(site.holdout) as holdout:
        intervals = model.predict(holdout, site.genres).select(
            *RATING_COLUMNS, "prediction", "lower_bound", "upper_bound"
        )
        intervals = write_table(intervals, f"{output_root}/prediction_intervals")
    quality = write_table(
        interval_quality(intervals), f"{output_root}/interval_quality"
    ).first()
    logger.info(
        "Share of holdout ratings within their bounds: %s", quality.share_within
    )
    return intervals


def median_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the median rating as ``median_model`` and score all requests with the saved model.

    This fallback has no user or movie effects, and is loaded and applied like any other model.
    """
    site = Site(spark, data_dir)
    fitted_model = AdditiveModel.fit(site.train, keys=[], baseline="median")
    saved_model = fitted_model.save(
        spark, f"{resolve_output_dir(spark, output_dir)}/median_model"
    )
    return saved_model.predict(site.read("score_requests")).select(
        "request_id", "user_id", "movie_id", "prediction"
    )


def refresh_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the saved model with one fitted on the history plus the feed, and return the old and new effects.

    A new rating shifts the mean and therefore every effect, so the model is refitted from scratch. The feed
    must contain all events since the end of the history; redelivered events are deduplicated. The old
    effects always come from the model fitted on the history alone, so reruns produce the same report.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{output_root}/model"

    def resolve_base_version() -> TableVersion:
        load_or_train_model(site, output_root)
        current_version = require_latest_version(spark, path)
        base_version = get_version_at(
            spark,
            f"{path}/{current_version.manifest.get('base', current_version.name)}",
        )
        if base_version is None:
            raise FileNotFoundError(
                f"The model that {current_version.folder} was refreshed from has been removed"
            )
        return base_version

    def refit() -> AdditiveModel:
        events, _ = stage(
            deduplicate_rating_events(site.read("rating_feed")).select(*RATING_COLUMNS)
        )
        return AdditiveModel.fit(site.train.unionByName(events), site.genres)

    base_version, new_model = run_concurrently(spark, [resolve_base_version, refit])
    old_model = AdditiveModel.from_bundle(*read_bundle(spark, base_version))
    new_effects = new_model.save(
        spark, path, base=base_version.folder.removeprefix(f"{path}/")
    ).describe()
    old_effects = LookupTable(old_model.describe(), "dimension", "key_value").select(
        "effect AS old_effect"
    )
    joined = lookup(new_effects, old_effects, even=True)
    return joined.selectExpr(
        "dimension", "key_value", "old_effect", "effect AS new_effect", "n"
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and fit a challenger on the history plus the feed, and promote it only if it lowers the latest week's RMSE.

    The latest week is held out from all fitting and tuning. The final model fitted on the history and the challenger
    are saved as ``current_model`` and ``challenger_model``, alongside ``challenger_curve`` and ``promotion_decision``.
    The winner atomically replaces ``model`` as the last step, so an interrupted run leaves the served model unchanged.
    """
    site = Site(spark, data_dir)
    output_root = resolve_output_dir(spark, output_dir)
    pre_trial_ratings, trial_ratings = _split_trial_period(site.read("rating_feed"))

    def fit_challenger() -> AdditiveModel:
        model, tuning_curve = fit_tuned(
            site.train.unionByName(pre_trial_ratings), site.test, site.genres
        )
        write_table(tuning_curve, f"{output_root}/challenger_curve")
        return model

    def train_and_evaluate(name: str) -> tuple[AdditiveModel, int, float | None]:
        fitted_model = (
            fit_challenger()
            if name == "challenger"
            else AdditiveModel.fit(site.train, site.genres)
        )
        saved_model = fitted_model.save(spark, f"{output_root}/{name}_model")
        return (
            saved_model,
            *saved_model.predict(trial_ratings, site.genres)
            .agg(row_count(), rmse())
            .first(),
        )

    model_names = ("current", "challenger")
    results = dict(
        zip(
            model_names,
            run_concurrently(
                spark, (partial(train_and_evaluate, name) for name in model_names)
            ),
        )
    )
    old_rmse, new_rmse = (trial_rmse for *_, trial_rmse in results.values())
    winner = (
        "challenger"
        if None not in (old_rmse, new_rmse) and old_rmse - new_rmse > PROMOTION_MARGIN
        else "current"
    )
    rows = [
        (name, model.penalty, model.n, n_trial, trial_rmse, name == winner)
        for name, (model, n_trial, trial_rmse) in results.items()
    ]
    decision = write_table(
        create_literal_df(spark, rows, DECISION_FIELDS),
        f"{output_root}/promotion_decision",
    )

    # Later refreshes compare against the model fitted on the history alone, regardless of which model is served.
    base_version = require_latest_version(spark, f"{output_root}/current_model")
    results[winner][0].save(
        spark,
        f"{output_root}/model",
        base=f"../current_model/{base_version.name}",
        winner=winner,
    )
    return decision


def _split_trial_period(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed's deduplicated ratings into those received before and during the trial period.

    The trial period is the ``TRIAL_HOURS`` ending at the feed's latest event, whether or not that event is valid.
    """
    metrics = compute_metrics(
        feed.select("received_at"),
        start=f"string(max(received_at) - INTERVAL {TRIAL_HOURS} HOURS)",
    )
    is_trial = F.col("received_at") > F.lit(metrics["start"]).cast("timestamp_ntz")
    events, _ = stage(
        deduplicate_rating_events(feed).select(
            *RATING_COLUMNS, is_trial.alias("is_trial")
        )
    )
    return events.filter("NOT is_trial").drop("is_trial"), events.filter(
        "is_trial"
    ).drop("is_trial")
