from itertools import permutations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from halfstar.models import evaluation, tuning
from halfstar.models.additive import AdditiveModel
from halfstar.models.estimator import AdditiveEffects
from halfstar.models.family import EFFECT_ORDER, ModelFamily, Recipe
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.sources import bundles
from tests.support import to_multiset, frame

SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
TRAIN_ROWS = [
    (1, 10, 5),
    (1, 20, 4),
    (2, 10, 4),
    (2, 30, 2),
    (2, 99, 4),
    (3, 10, 4.5),
    (3, 20, 3),
    (3, 30, 1.5),
]
TEST_ROWS = [(1, 30, 3), (2, 20, 3.5), (4, 10, 4.5), (1, 40, 4), (5, 98, 3.5)]
GENRES = [(10, "Action|Comedy"), (20, "Drama"), (30, "Action|Comedy"), (40, "Horror")]

# Hand-computed expected values for penalties 0 and 1.
EXPECTED_EFFECTS = {
    0: {
        "movie_id": {10: 1, 20: 0, 30: -7 / 4, 99: 1 / 2},
        "user_id": {1: 1 / 2, 2: -1 / 12, 3: -1 / 4},
        "genres": {"Action|Comedy": 1 / 30, "Drama": -1 / 8, None: 1 / 12},
    },
    1: {
        "movie_id": {10: 3 / 4, 20: 0, 30: -7 / 6, 99: 1 / 4},
        "user_id": {1: 5 / 12, 2: -1 / 12, 3: -13 / 48},
        "genres": {"Action|Comedy": -1 / 48, "Drama": -7 / 144, None: 1 / 6},
    },
}
EXPECTED_PREDICTIONS = {
    0: [2.283333, 3.291667, 4.533333, 4, 3.583333],
    1: [2.729167, 3.368056, 4.229167, 3.916667, 3.666667],
}
EXPECTED_METRICS = {0: (5, 0.336175, 0.8, True), 1: (5, 0.199416, 0.6, True)}


@pytest.fixture
def train(spark):
    return frame(spark, TRAIN_ROWS, SCHEMA)


@pytest.fixture
def held_out(spark):
    return frame(spark, TEST_ROWS, SCHEMA)


@pytest.fixture
def genres(spark):
    return LookupTable(
        frame(spark, GENRES, "movie_id BIGINT, genres STRING"), "movie_id"
    )


def collect_in_test_order(predictions_df, column="prediction"):
    values_by_key = {
        (row.user_id, row.movie_id): row[column] for row in predictions_df.collect()
    }
    return [values_by_key[user_id, movie_id] for user_id, movie_id, _ in TEST_ROWS]


@pytest.mark.parametrize("penalty", [0, 1])
@pytest.mark.parametrize(
    "joined", [False, True], ids=["genres by movie", "genres in rows"]
)
def test_effects_predictions_and_metrics_match_hand_computed_values(
    train, held_out, genres, penalty, joined
):
    if joined:
        train = lookup(train, genres)
        held_out = lookup(held_out, genres)
        genres = None
    model = AdditiveModel.fit(train, genres, penalty=penalty)
    assert (model.mean, model.n) == (3.5, 8)
    for key, expected in EXPECTED_EFFECTS[penalty].items():
        assert dict(
            model.effects[key].frame.select(key, "effect").collect()
        ) == pytest.approx(expected)
    predictions_df = model.predict(held_out, genres)
    assert collect_in_test_order(predictions_df) == pytest.approx(
        EXPECTED_PREDICTIONS[penalty], abs=1e-6
    )
    assert evaluation.evaluate(predictions_df).first() == pytest.approx(
        EXPECTED_METRICS[penalty], abs=1e-6
    )


def test_bounds_clip_prediction_but_not_raw_prediction(train, held_out, genres):
    predictions_df = AdditiveModel.fit(train, genres, penalty=0, bounds=(3, 4)).predict(
        held_out, genres
    )
    assert collect_in_test_order(predictions_df) == pytest.approx(
        [3, 3.291667, 4, 4, 3.583333], abs=1e-6
    )
    assert collect_in_test_order(predictions_df, "raw_prediction") == pytest.approx(
        EXPECTED_PREDICTIONS[0], abs=1e-6
    )


def test_model_without_keys_predicts_global_mean(train, held_out):
    assert (
        collect_in_test_order(AdditiveModel.fit(train, keys=[]).predict(held_out))
        == [3.5] * 5
    )


def test_batch_fit_matches_individual_fits(train, held_out, genres):
    effect_orders = list(permutations(EFFECT_ORDER))[::2]
    recipes = [
        recipe
        for order in effect_orders
        for recipe in (Recipe.of(order), Recipe.of(order, 2, "user_id > 1"))
    ]
    batch_predictions_df = (
        ModelFamily.fit(train, recipes, genres)
        .predict_each(held_out, recipes, genres)
        .checkpoint()
    )
    for model_no, recipe in enumerate(recipes):
        subset_df = lookup(train.filter(recipe.where), genres)
        single_model = AdditiveModel.fit(
            subset_df, keys=[key for key, _ in recipe.stages], penalty=recipe.penalty
        )
        expected = collect_in_test_order(
            single_model.predict(held_out, genres), "raw_prediction"
        )
        assert collect_in_test_order(
            batch_predictions_df.filter(f"model_no = {model_no}")
        ) == pytest.approx(expected)


def test_spark_job_count_is_independent_of_grid_size(spark, train, genres):
    def count_fit_jobs(grid_size: int) -> int:
        spark.sparkContext.setJobGroup(f"grid of {grid_size}", "")
        ModelFamily.fit(
            train,
            [Recipe.of(EFFECT_ORDER, penalty) for penalty in range(grid_size)],
            genres,
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"grid of {grid_size}")
        )

    genres.size()
    assert count_fit_jobs(1) == count_fit_jobs(12) > 0


@pytest.mark.parametrize(
    "stages",
    [
        (("movie_id", -1),),
        (("movie_id", float("nan")),),
        (("genres", 1), ("genres", 2)),
    ],
)
def test_rejects_invalid_recipes(stages):
    with pytest.raises(ValueError):
        Recipe(stages)


def test_save_load_round_trip_across_sessions(spark, train, genres, tmp_path):
    model = AdditiveModel.fit(
        train,
        genres,
        keys=["user_id", "genres", "movie_id"],
        penalty=0.3,
        bounds=(1.0, 4.0),
    )
    model.save(spark, str(tmp_path))
    loaded = AdditiveModel.load(spark.newSession(), str(tmp_path))
    assert loaded.settings() == model.settings()
    assert to_multiset(loaded.describe()) == to_multiset(model.describe())


def test_interrupted_save_preserves_previous_model(
    spark, train, genres, tmp_path, monkeypatch
):
    previous_model = AdditiveModel.fit(train, genres, penalty=0).save(
        spark, str(tmp_path)
    )

    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(bundles, "commit_version", fail_commit)
    with pytest.raises(InterruptedError):
        AdditiveModel.fit(train, genres, penalty=1).save(spark, str(tmp_path))
    assert to_multiset(
        AdditiveModel.load(spark, str(tmp_path)).describe()
    ) == to_multiset(previous_model.describe())


def test_estimator_supports_pipeline_persistence(train, held_out, genres, tmp_path):
    estimator = AdditiveEffects(penalty=1, labelCol="stars", predictionCol="guess")
    Pipeline(stages=[estimator]).fit(
        lookup(train, genres).withColumnRenamed("rating", "stars")
    ).save(f"{tmp_path}/saved")
    test_df = lookup(held_out, genres)
    predictions_df = PipelineModel.load(f"{tmp_path}/saved").transform(test_df)
    assert predictions_df.columns == [*test_df.columns, "guess"]
    assert collect_in_test_order(predictions_df, "guess") == pytest.approx(
        EXPECTED_PREDICTIONS[1], abs=1e-6
    )


def test_estimator_supports_train_validation_split(spark):
    df = spark.range(200).selectExpr("id % 4 AS shelf", "1D + id % 4 AS rating")
    estimator = AdditiveEffects(keyCols=["shelf"])
    param_grid = ParamGridBuilder().addGrid(estimator.penalty, [50, 0]).build()
    evaluator = RegressionEvaluator(labelCol="rating")
    grid_search = TrainValidationSplit(
        estimator=estimator, estimatorParamMaps=param_grid, evaluator=evaluator
    )
    assert grid_search.fit(df).bestModel.fitted.penalty == 0


def test_grid_includes_endpoints_without_rounding_error():
    assert tuning.grid(4.7, 4.9, 0.025) == [
        4.7,
        4.725,
        4.75,
        4.775,
        4.8,
        4.825,
        4.85,
        4.875,
        4.9,
    ]
    assert tuning.grid(0, 1, 0.4) == [0, 0.4, 0.8]


def test_rank_by_error_preserves_input_order_for_near_ties():
    assert evaluation.rank_by_error(
        {"a": None, "b": 0.5 + 9e-13, "c": 0.5, "d": 0.4}
    ) == ["d", "b", "c", "a"]


def test_saved_model_and_estimator_support_median_baseline(
    spark, train, held_out, tmp_path
):
    baseline_model = AdditiveModel.fit(train, keys=[], baseline="median").save(
        spark, str(tmp_path)
    )
    assert collect_in_test_order(baseline_model.predict(held_out)) == [4] * 5
    regularized_model = AdditiveEffects(
        keyCols=["movie_id"], penalty=1, baseline="median"
    ).fit(train)
    assert collect_in_test_order(
        regularized_model.transform(held_out)
    ) == pytest.approx([4 - 4.5 / 3, 4 - 1 / 3, 4 + 1.5 / 4, 4, 4])
