"""Shuffle volume of jobs that scan the ratings repeatedly, when user and movie tables are too large to broadcast."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.cli import JOBS
from halfstar.models.family import EFFECT_ORDER, ModelFamily, Recipe
from halfstar.models.tuning import cross_validate
from halfstar.operators import kmeans, lookup, nearest
from halfstar.operators.blocks import in_user_blocks
from halfstar.operators.vectors import Points
from halfstar.session import SHUFFLE_OPTIMIZATION_SETTINGS
from halfstar.sources.tables import Site
from tests.support import to_multiset, frame, get_sample_dir, settings

# Use more shuffle partitions than blocks, so Spark may prefer to reshuffle the ratings to match the lookup tables.
LARGE_SITE_CONF = {
    lookup.BROADCAST_LIMIT_SETTING: "40000",
    "spark.sql.shuffle.partitions": "13",
}


class ShuffleMetrics(NamedTuple):
    bytes: float
    rows: float
    jobs: int


def measure_shuffle(spark, action: Callable[[], object]) -> ShuffleMetrics:
    """Run the action and return its shuffle write bytes, shuffle write records and Spark job count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
    ]
    byte_counts, row_counts = zip(
        *((stage.shuffleWriteBytes(), stage.shuffleWriteRecords()) for stage in stages)
    )
    return ShuffleMetrics(sum(byte_counts), sum(row_counts), len(job_ids))


def measure_shuffle_per_rating(spark, job_name: str) -> ShuffleMetrics:
    data_dir = get_sample_dir("sf0.01")
    with settings(spark, LARGE_SITE_CONF):
        metrics = measure_shuffle(
            spark,
            lambda: JOBS[job_name](spark, data_dir)
            .write.format("noop")
            .mode("append")
            .save(),
        )
    rating_count = Site(spark, data_dir).train.count()
    return ShuffleMetrics(
        metrics.bytes / rating_count, metrics.rows / rating_count, metrics.jobs
    )


def random_vectors(spark, count: int, num_dims: int, seed: int):
    coordinates = F.array(*(F.randn(seed + 100 * axis) for axis in range(num_dims)))
    return spark.range(0, count, numPartitions=2).withColumn("coordinates", coordinates)


def random_points(spark, count: int, num_dims: int) -> Points:
    return Points.store(
        random_vectors(spark, count, num_dims, 1).selectExpr(
            "*", f"sequence(0, {num_dims - 1}) AS axes"
        )
    )


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return skewed ratings in which user 0 and the null user each have a third of the rows."""
    monkeypatch.setattr(lookup, "PROBE_FRACTION", 1.0)
    return spark.range(0, 900, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END AS user_id",
        "nullif(id % 97, 5) AS movie_id",
        "(pmod(hash(id), 10) + 1) / 2 AS rating",
        "id DIV 7 AS rated_at",
        "string(nullif(id % 4, 0)) AS genres",
    )


def test_user_blocks_split_hot_keys_preserve_join_results_and_restore_session_conf(
    spark, skewed
):
    tables = [
        lookup.LookupTable(skewed.groupBy(key).agg(F.count(key)), key)
        for key in ("user_id", "movie_id")
    ]
    expected = to_multiset(lookup.lookup(skewed, *tables))
    with settings(spark, {lookup.BROADCAST_LIMIT_SETTING: "0"}), in_user_blocks(
        skewed
    ) as blocked_df:
        block_col = lookup.get_user_blocks(blocked_df).column
        assert (
            to_multiset(lookup.lookup(blocked_df, *tables).drop(block_col)) == expected
        )
        assert (
            blocked_df.filter("user_id IS NULL").select(block_col).distinct().count()
            > 1
        )
    assert [spark.conf.get(name, None) for name in SHUFFLE_OPTIMIZATION_SETTINGS] == [
        None,
        None,
    ]


def test_cross_validation_with_skewed_users_matches_per_fold_fit(spark, skewed):
    recipes = [
        Recipe.of(EFFECT_ORDER, penalty, f"rated_at % 2 != {fold}")
        for fold in (0, 1)
        for penalty in (0, 3)
    ]
    scored_df = ModelFamily.fit(skewed, recipes).predict_each(
        skewed, recipes, first="int(rated_at % 2) * 2", count=2
    )
    expected_df = scored_df.groupBy(F.expr("model_no % 2 * 3")).agg(
        F.expr("sqrt(avg(pow(prediction - rating, 2)))")
    )
    actual_df = cross_validate(skewed, [0, 3], folds=2).select("penalty", "rmse")
    np.testing.assert_allclose(
        sorted(actual_df.collect()), sorted(expected_df.collect()), rtol=1e-12
    )


def test_cross_validation_does_not_shuffle_user_effects(spark):
    assert measure_shuffle_per_rating(spark, "cross_validated_penalty").bytes < 100


def test_point_in_time_effects_shuffle_ratings_once(spark):
    assert measure_shuffle_per_rating(spark, "point_in_time_effects").rows < 3.5


def test_query_points_are_shuffled_to_parent_cells_only(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_SIZE", 10)
    points = random_points(spark, 2000, 24)
    assert (
        measure_shuffle(
            spark, lambda: nearest.nearest_neighbors(points, count=2).count()
        ).rows
        < 25 * 2000
    )


def test_kmeans_caches_only_seeding_sample_but_updates_centroids_from_all_points(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_POINTS", 20)
    sample_sizes, original_fit = [], kmeans.KMeans.fit
    monkeypatch.setattr(
        kmeans.KMeans,
        "fit",
        lambda *args: sample_sizes.append(args[1].count()) or original_fit(*args),
    )
    points_df = spark.range(1000).selectExpr(
        "id", "array(0) AS axes", "array(double(id)) AS coordinates"
    )
    cluster_sizes = to_multiset(
        kmeans.kmeans(Points.store(points_df), 2, restarts=2, tolerance=0).select(
            "cluster_no"
        )
    )
    assert sample_sizes == [20, 20] and list(cluster_sizes.values()) == pytest.approx(
        [500, 500], abs=1
    )


def test_rare_points_get_clusters_when_duplicates_fill_seeding_sample(
    spark, monkeypatch
):
    monkeypatch.setattr(kmeans, "SEEDING_POINTS", 5)
    points_df = spark.range(500).selectExpr(
        "id", "array(0) AS axes", "array(double(least(id, 2))) AS coordinates"
    )
    clustered_df = kmeans.kmeans(Points.store(points_df), 3)
    assert sorted(
        to_multiset(clustered_df.filter("distance = 0").select("cluster_no")).values()
    ) == [1, 1, 498]


def test_prediction_intervals_shuffle_ratings_once(spark):
    assert measure_shuffle_per_rating(spark, "prediction_intervals").rows < 3.5


def test_converged_effects_iterations_do_not_shuffle_ratings(spark):
    assert measure_shuffle_per_rating(spark, "converged_effects").rows < 3


def test_coclustering_keeps_most_matrix_entries_partitioned_by_user(spark):
    assert measure_shuffle_per_rating(spark, "cocluster_model").rows < 3


def test_effect_order_search_shuffles_ratings_once(spark):
    assert measure_shuffle_per_rating(spark, "effect_order_search").rows < 4


def test_prediction_quantiles_shuffle_ratings_once(spark):
    assert measure_shuffle_per_rating(spark, "approx_prediction_quantiles").rows < 2
