"""Check jobs that have more than one valid result against brute-force references or holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.stars import STAR_SCALE
from halfstar.plans import (
    diagnostics,
    effects,
    penalties,
    profiles,
    segments,
    serving,
    splits,
)
from halfstar.plans.profiles_sql import GROUP_RATING_STATS
from halfstar.plans.shared_sql import (
    HAS_BOTH_IDS,
    FINAL_MODEL_CTES,
    IS_VALID_RATING,
    RATED_AT_TIMESTAMP,
    DATASET_CTES,
    GENRE_TAGS_CTE,
    scored,
)
from halfstar.sources.store import read_table
from tests.support import assert_same_rows, query, run_sql, get_sample_dir

PENALTY = 4.755
DIMENSIONS = {"movie": "movie_id", "user": "user_id", "genres": "genres"}
RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]

# Cast keys to strings with a null sentinel, because pandas would round 64-bit IDs in columns that contain nulls.
DIMENSION_KEYS_SQL = ", ".join(
    f"coalesce({column}::VARCHAR, '?') AS {name}" for name, column in DIMENSIONS.items()
)


@pytest.fixture
def sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(params=["sample", "awkward_dir"])
def site(request):
    return request.getfixturevalue(request.param)


def query_predictions_with_keys(data_dir: str, split: str) -> pd.DataFrame:
    return query(
        data_dir,
        f"WITH {FINAL_MODEL_CTES} SELECT {DIMENSION_KEYS_SQL}, rating, raw, prediction FROM {scored('final', split)}",
    )


def root_mean_square(values) -> float:
    return math.sqrt(np.mean(np.square(values)))


def build_user_preference_matrix(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    preferences = query(
        data_dir,
        f"""WITH {DATASET_CTES}, {GENRE_TAGS_CTE}
        SELECT user_id, n, coalesce(genre, '') AS genre, sum(rating - own_mean) / (count(*) + {PENALTY}) AS taste
        FROM (
            SELECT *, avg(rating) OVER own AS own_mean, count(*) OVER own AS n
            FROM train WHERE user_id IS NOT NULL WINDOW own AS (PARTITION BY user_id)
        ) LEFT JOIN tags USING (movie_id) GROUP BY ALL""",
    )
    matrix = preferences.pivot(index="user_id", columns="genre", values="taste").drop(
        columns="", errors="ignore"
    )
    return matrix.fillna(0.0), preferences.groupby("user_id").n.first()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def best_kmeans_inertia(points: np.ndarray) -> float:
    inertias = []
    for seed in range(10):
        rng = np.random.default_rng(100 + seed)
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 8:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_clustering_quality(
    result: pd.DataFrame, points: pd.DataFrame, slack: float
) -> None:
    assert result.index.equals(points.index)
    assert set(result.cluster_no) == set(range(8))
    assert (
        result.cluster_no.groupby([points[name].round(12) for name in points]).nunique()
        == 1
    ).all()
    centroids = points.groupby(result.cluster_no).transform("mean")
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(points - centroids, axis=1), atol=1e-9
    )
    assert (result.distance**2).sum() <= slack * best_kmeans_inertia(points.to_numpy())


def assert_test_rows_unchanged(data_dir: str, result) -> None:
    assert_same_rows(
        result.select(RATING_COLUMNS),
        run_sql(data_dir, f"FROM test_ratings WHERE {IS_VALID_RATING}"),
    )


def test_stratified_split_samples_exact_count_per_stratum_without_bias(spark, site):
    result = splits.stratified_split(spark, site).toArrow()
    assert_same_rows(
        result.select(RATING_COLUMNS),
        run_sql(site, f"FROM ratings WHERE {IS_VALID_RATING}"),
    )
    ratings = result.to_pandas().assign(drawn=lambda df: df.set_name == "test")
    boundaries = {
        quartile
        for quartile in ratings.rating.quantile([0.25, 0.5, 0.75])
        if quartile > ratings.rating.min()
    }
    assert (
        ratings.stratum == sum(ratings.rating > boundary for boundary in boundaries)
    ).all()
    strata = ratings.groupby("stratum").drawn.agg(["sum", "size"])
    assert (strata["sum"] == (strata["size"] + 9) // 10).all()
    for column in RATING_COLUMNS:
        groups = ratings.groupby(column).drawn.agg(["sum", "size"]).query("size >= 300")
        assert (
            abs(groups["sum"] - 0.1 * groups["size"])
            < 5 * np.sqrt(0.09 * groups["size"])
        ).all()


def test_dense_core_matches_naive_k_core_pruning(spark, site):
    all_pairs = query(
        site,
        f"SELECT DISTINCT user_id, movie_id FROM ratings WHERE {HAS_BOTH_IDS} AND {IS_VALID_RATING}",
    )
    core, previous_size = all_pairs, None
    while previous_size != len(core):
        previous_size = len(core)
        for key in all_pairs.columns:
            core = core[core.groupby(key)[key].transform("size") >= 10]
    expected = []
    for dimension in ("user", "movie"):
        core_counts, total_counts = (
            pairs[f"{dimension}_id"].value_counts() for pairs in (core, all_pairs)
        )
        expected += [
            (dimension, member_id, count, total_counts[member_id])
            for member_id, count in core_counts.items()
        ]
    assert expected
    assert sorted(
        map(tuple, profiles.dense_rating_core(spark, site).collect())
    ) == sorted(expected)


def test_approx_distinct_counts_are_within_tolerance(spark, site):
    exact = query(
        site,
        f"""SELECT period_name, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
        FROM (SELECT *, unnest([coalesce(year({RATED_AT_TIMESTAMP})::VARCHAR, 'unknown'), 'all']) AS period_name FROM ratings)
        GROUP BY ALL""",
    )
    merged = (
        profiles.approx_distinct_counts(spark, site)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (merged.n_rows == merged.n).all()
    for name in ("users", "movies"):
        assert (
            abs(merged[f"approx_{name}"] - merged[name])
            <= np.maximum(2, 0.05 * merged[name])
        ).all()


def test_approx_popular_keys_finds_all_heavy_hitters(spark, site):
    expected_sql = f"""
        SELECT dimension, key_value, rating_count AS approx_count, (SELECT count(*) FROM ratings) AS total_rows
        FROM ({GROUP_RATING_STATS}) WHERE 1000 * rating_count >= (SELECT count(*) FROM ratings)"""
    assert_same_rows(
        profiles.approx_popular_keys(spark, site).toArrow(), run_sql(site, expected_sql)
    )


def test_converged_effects_reach_fixed_point_with_lower_loss_than_one_pass(spark, site):
    train = query_predictions_with_keys(site, "train")
    result = (
        effects.converged_effects(spark, site)
        .fillna("?")
        .toPandas()
        .set_index(["dimension", "key_value"])
    )
    residual = (
        train.rating
        - train.rating.mean()
        - sum(train[name].map(result.effect[name]) for name in DIMENSIONS)
    )
    one_pass_residual = train.rating - train.rating.mean()
    one_pass_l2 = 0.0
    for name in DIMENSIONS:
        groups = residual.groupby(train[name])
        fitted = result.loc[name].sort_index()
        assert fitted.n.tolist() == groups.size().tolist()
        refitted = (groups.sum() + fitted.n * fitted.effect) / (fitted.n + PENALTY)
        assert abs(refitted - fitted.effect).max() <= 0.005
        effect = one_pass_residual.groupby(train[name]).sum() / (
            groups.size() + PENALTY
        )
        one_pass_residual = one_pass_residual - train[name].map(effect)
        one_pass_l2 = one_pass_l2 + (effect**2).sum()
    assert (residual**2).sum() + PENALTY * (result.effect**2).sum() < (
        one_pass_residual**2
    ).sum() + PENALTY * one_pass_l2


def test_penalty_optimum_minimizes_test_rmse(spark, site):
    train = query_predictions_with_keys(site, "train")
    test = query_predictions_with_keys(site, "test")
    codes_by_dimension = [
        pd.factorize(pd.concat([train[name], test[name]]))[0] for name in DIMENSIONS
    ]

    def compute_rmse(penalty: float) -> float:
        residuals = np.concatenate([train.rating, test.rating]) - train.rating.mean()
        for codes in codes_by_dimension:
            totals = np.bincount(
                codes[: len(train)], residuals[: len(train)], minlength=codes.max() + 1
            )
            counts = np.bincount(codes[: len(train)], minlength=codes.max() + 1)
            residuals -= (totals / np.maximum(counts + penalty, 1))[codes]
        return root_mean_square(residuals[len(train) :])

    penalty, rmse = penalties.penalty_optimum(spark, site).first()
    assert 0 <= penalty <= 11
    assert rmse == pytest.approx(compute_rmse(penalty), abs=1e-10)
    candidates = np.clip(
        [*np.linspace(0, 11, 111), *(penalty + np.linspace(-0.05, 0.05, 41))], 0, 11
    )
    assert rmse <= min(map(compute_rmse, candidates)) + 1e-9


def test_approx_percentiles_are_within_rank_error(spark, site):
    train = query_predictions_with_keys(site, "train")
    sorted_values = {
        "prediction": np.sort(train.raw),
        "absolute_error": np.sort(abs(train.raw - train.rating)),
    }
    result = diagnostics.approx_prediction_quantiles(spark, site).collect()
    assert len({row[:2] for row in result}) == len(result) == 14
    for name, pct, n, estimate in result:
        assert n == len(train)
        min_rank = max(math.floor((pct - 0.1) * n / 100), 1)
        max_rank = min(math.ceil((pct + 0.1) * n / 100) + 1, n)
        assert (
            sorted_values[name][min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[name][max_rank - 1] + 1e-9
        )


def test_user_cluster_inertia_is_close_to_best_of_ten_runs(spark, site):
    points, rating_counts = build_user_preference_matrix(site)
    result = (
        segments.cluster_users(spark, site).toPandas().set_index("user_id").sort_index()
    )
    assert result.n.equals(rating_counts)
    assert_clustering_quality(result, points, slack=1.06)


def test_movie_cluster_inertia_is_close_to_best_of_ten_runs(spark, site):
    ratings = query(
        site,
        f"SELECT movie_id, rating FROM ratings WHERE movie_id IS NOT NULL AND {IS_VALID_RATING}",
    )
    points = (
        pd.DataFrame({stars: ratings.rating <= stars for stars in STAR_SCALE})
        .groupby(ratings.movie_id)
        .mean()
    )
    result = (
        segments.cluster_movies(spark, site)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        result[["n", "mean_rating"]],
        ratings.groupby("movie_id").rating.agg(["size", "mean"]),
    )
    assert_clustering_quality(result, points, slack=1.25)


def test_coclusters_reduce_squared_error_by_at_least_ten_percent(
    spark, sample, tmp_path
):
    train = (
        query_predictions_with_keys(sample, "train")
        .query("user != '?' and movie != '?'")
        .eval("residual = rating - raw")
    )
    result = (
        segments.cocluster_model(spark, sample, str(tmp_path))
        .toPandas()
        .astype({"member_id": str})
    )
    for dimension, members in result.set_index("member_id").groupby("dimension"):
        assert members.n.to_dict() == train[dimension].value_counts().to_dict()
        assert set(members.cluster_no) <= set(range(8))
        train[f"{dimension}_cluster"] = train[dimension].map(members.cluster_no)
    block_residuals = train.groupby(["user_cluster", "movie_cluster"]).residual
    assert ((train.residual - block_residuals.transform("mean")) ** 2).sum() <= 0.9 * (
        train.residual**2
    ).sum()
    saved_blocks = (
        read_table(spark, f"{tmp_path}/blocks")
        .orderBy("user_cluster", "movie_cluster")
        .toPandas()
    )
    np.testing.assert_allclose(
        saved_blocks, block_residuals.agg(["size", "mean"]).reset_index(), atol=1e-9
    )


def test_intervals_contain_final_prediction_and_have_90_percent_coverage(
    spark, site, tmp_path
):
    result = serving.prediction_intervals(spark, site, str(tmp_path)).toArrow()
    columns = [*RATING_COLUMNS, "prediction"]
    expected = run_sql(
        site,
        f"WITH {FINAL_MODEL_CTES} SELECT {', '.join(columns)} FROM {scored('final', 'holdout')}",
    )
    assert_same_rows(result.select(columns), expected)
    intervals = result.to_pandas(
        types_mapper={result["user_id"].type: pd.Int64Dtype()}.get
    )
    test = query_predictions_with_keys(site, "test")
    assert intervals.eval("0.5 <= lower_bound <= prediction <= upper_bound <= 5").all()
    by_pair = intervals.groupby(["user_id", "movie_id"], dropna=False)
    assert (by_pair[["lower_bound", "upper_bound"]].nunique() == 1).all(axis=None)
    coverage = intervals.rating.between(
        intervals.lower_bound, intervals.upper_bound
    ).mean()
    assert coverage >= 0.89 - 2 / math.sqrt(min(len(intervals), len(test)))
    assert read_table(
        spark, f"{tmp_path}/interval_quality"
    ).first().share_within == pytest.approx(coverage)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_intervals_outperform_fixed_width_baseline(spark, scale):
    intervals = serving.prediction_intervals(spark, get_sample_dir(scale)).toPandas()
    test = query_predictions_with_keys(get_sample_dir(scale), "test")
    half_width = np.quantile(
        abs(test.prediction - test.rating), 0.9, method="inverted_cdf"
    )

    def interval_score(lower, upper) -> float:
        return np.mean(
            upper
            - lower
            + 20
            * np.maximum(
                np.maximum(lower - intervals.rating, intervals.rating - upper), 0
            )
        )

    baseline_score = interval_score(
        *(
            np.clip(intervals.prediction + offset, 0.5, 5)
            for offset in (-half_width, half_width)
        )
    )
    assert (
        interval_score(intervals.lower_bound, intervals.upper_bound)
        <= 0.98 * baseline_score
    )
