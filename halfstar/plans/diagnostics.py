"""Error analysis for the final model."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.metrics import error, mean_error, rmse, row_count, squared_error
from halfstar.functions.stars import STAR_RANGE, half_stars
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import summarize_predictions, get_worst_predicted_movies
from halfstar.models.recommend import ndcg_by_user
from halfstar.operators.lookup import lookup
from halfstar.operators.rows import aggregate_rows
from halfstar.operators.sketches import approximate_percentiles
from halfstar.sources.scratch import stage
from halfstar.sources.tables import Site

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
WORST_MOVIES = 100


def _predict_test_set(tables: Site) -> DataFrame:
    return AdditiveModel.fit(tables.train, tables.genres).predict(
        tables.test, tables.genres
    )


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the unclamped test predictions to show whether they fall outside the rating range."""
    return summarize_predictions(_predict_test_set(Site(spark, data_dir)))


def clamp_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions outside the rating range and compare RMSE before and after clamping."""
    low, high = STAR_RANGE
    band_conditions = {
        "below": F.expr(f"raw_prediction < {low}D"),
        "above": F.expr(f"raw_prediction > {high}D"),
        "inside": F.expr(f"raw_prediction BETWEEN {low}D AND {high}D"),
        "all": F.lit(True),
    }
    losses = {
        "raw_rmse": squared_error("raw_prediction"),
        "clamped_rmse": squared_error("prediction"),
    }
    band_metrics = [
        F.struct(
            F.lit(band).alias("band"),
            F.count_if(in_band).alias("n"),
            *(
                F.sqrt(F.avg(F.when(in_band, loss))).alias(name)
                for name, loss in losses.items()
            ),
        )
        for band, in_band in band_conditions.items()
    ]
    return aggregate_rows(_predict_test_set(Site(spark, data_dir)), band_metrics)


def rounded_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of actual ratings against predictions rounded to half stars."""
    predictions = _predict_test_set(Site(spark, data_dir))
    counts = predictions.groupBy(
        "rating", half_stars("prediction").alias("predicted_stars")
    ).agg(row_count())
    return counts.withColumn(
        "row_share", F.col("n") / F.sum("n").over(Window.partitionBy("rating"))
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test error by movie and user training rating counts, rounded down to a power of ten or 0."""

    def build_bucket_sql(count_col: str) -> str:
        cases = " ".join(
            f"WHEN {count_col} >= {10**power} THEN {10**power}L"
            for power in range(18, -1, -1)
        )
        return f"CASE {cases} ELSE 0 END"

    buckets = (
        F.expr(f"{build_bucket_sql(f'{entity}_id_n')} AS {entity}_support")
        for entity in ("movie", "user")
    )
    return (
        _predict_test_set(Site(spark, data_dir))
        .groupBy(*buckets)
        .agg(row_count(), rmse(), mean_error())
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down test error by individual genre to show where the model performs poorly."""
    tables = Site(spark, data_dir)
    by_movie = _predict_test_set(tables).groupBy("movie_id")
    totals = by_movie.agg(
        row_count(), F.sum(error()).alias("total"), F.sum(squared_error()).alias("loss")
    )
    metric_exprs = (
        "sum(n) AS n",
        "sqrt(sum(loss) / sum(n)) AS rmse",
        "sum(total) / sum(n) AS mean_error",
    )
    return (
        lookup(totals, tables.genre_tags, even=True)
        .groupBy("genre")
        .agg(*map(F.expr, metric_exprs))
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean prediction and mean rating per predicted half-star value to detect over- or under-shrinkage."""
    predictions = _predict_test_set(Site(spark, data_dir))
    means = (F.expr(f"avg({name}) AS mean_{name}") for name in ("prediction", "rating"))
    return predictions.groupBy(half_stars("prediction").alias("predicted_stars")).agg(
        row_count(), *means, rmse()
    )


def worst_predicted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 movies with the highest total squared test error."""
    tables = Site(spark, data_dir)
    worst_movies = lookup(
        get_worst_predicted_movies(_predict_test_set(tables), WORST_MOVIES),
        tables.titles,
        even=True,
    )
    return worst_movies.select(
        "nr", "movie_id", "title", "n", "squared_error", "error_share"
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG@10 for the model's ranking of each user's test movies."""
    return ndcg_by_user(_predict_test_set(Site(spark, data_dir)))


def approx_prediction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the unclamped predictions and their absolute errors on the training set."""
    tables = Site(spark, data_dir)
    with tables.train_in_blocks() as train:
        predictions = AdditiveModel.fit(train, tables.genres, bounds=None).predict(
            train, tables.genres
        )
        measures = predictions.selectExpr(
            "prediction", "abs(prediction - rating) AS absolute_error"
        )
        return stage(
            approximate_percentiles(measures, measures.columns, PERCENTS)
        ).frame
