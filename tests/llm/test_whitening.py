import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm import whitening
from halfstar.llm.jobs import whitened_embeddings
from halfstar.llm.spectrum import Spectrum, rank_one_eigenpairs
from halfstar.llm.whitening import Whitening
from tests.llm.support import load_sample_table
from tests.support import to_multiset, frame, get_sample_dir

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"

POINT_CLOUD_GENERATORS = {
    "round": lambda rng: rng.normal(size=(90, 12)),
    "graded": lambda rng: rng.normal(size=(90, 12)) * np.logspace(-9, 3, 12),
    "flat": lambda rng: rng.normal(size=(90, 3)) @ rng.normal(size=(3, 12)),
    "equal eigenvalues": lambda rng: np.vstack([np.eye(12), -np.eye(12)] * 3),
    "copies": lambda rng: rng.integers(2, size=(4, 12))
    .repeat(20, axis=0)
    .astype(float),
    "far away": lambda rng: 1e4 + rng.integers(5, size=(90, 12)),
    "tiny": lambda rng: 1e-100 * rng.normal(size=(30, 12)),
    "huge": lambda rng: 1e100 * rng.normal(size=(30, 12)),
    "one point": lambda rng: np.full((7, 12), 0.1),
}


def run_job(spark, data_dir, rows):
    df = frame(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("x", "n", "whitened")}
    )
    df.write.parquet(f"{data_dir}/embeddings.parquet")
    return whitened_embeddings(spark, str(data_dir))


def assert_equals_direct_decomposition(actual, vec_ids, vectors):
    quantized = np.floor(256 * vectors).astype(np.int64)
    distinct = np.unique(quantized, axis=0)
    _, singular_values, axes = np.linalg.svd(
        distinct - distinct.mean(axis=0), full_matrices=False
    )
    variances = singular_values**2 / len(distinct)
    actual = actual.toPandas().sort_values(["vec_id", "deviation"])
    assert (
        set(actual.n) == {len(distinct)}
        and actual.identity_error.nunique() == 1
        and actual.identity_error[0] < 1e-12
    )
    assert set(actual.component) == set(range(1, min(len(variances), 4) + 1))
    for component, group in actual.groupby("component"):
        expected = (
            (quantized - distinct.mean(axis=0))
            @ axes[component - 1]
            / np.sqrt(variances[component - 1])
        )
        assert list(group.vec_id) == list(vec_ids)
        assert list(group.deviation) == list(
            ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
        )
        np.testing.assert_allclose(
            group.whitened, expected * np.sign(expected @ group.whitened), atol=1e-10
        )
        np.testing.assert_allclose(
            group.explained, variances[component - 1] / variances.sum(), rtol=1e-12
        )


@pytest.mark.parametrize("seed", range(20))
def test_secular_roots_match_eigenvalues_near_poles(seed):
    rng = np.random.default_rng(seed)
    poles = np.cumsum(10.0 ** rng.uniform(-13, 0, 1 + seed * 2))
    weights = rng.normal(size=len(poles)) * 10.0 ** rng.uniform(-12, 1, len(poles))
    eigenvalues, eigenvectors = rank_one_eigenpairs(poles, weights)
    matrix = np.diag(poles) + np.outer(weights, weights)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(poles)), atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors * eigenvalues @ eigenvectors.T,
        matrix,
        atol=1e-13 * eigenvalues.max(),
    )


@pytest.mark.parametrize("block", [1, 7, 100])
@pytest.mark.parametrize("cloud", POINT_CLOUD_GENERATORS)
def test_updated_and_merged_spectra_reconstruct_scatter_matrix(cloud, block):
    points = POINT_CLOUD_GENERATORS[cloud](np.random.default_rng(block))
    merged = Spectrum.empty(12)
    for partition in np.array_split(points, [0, 5, 40]):
        partial_spectrum = Spectrum.empty(12)
        for start in range(0, len(partition), block):
            partial_spectrum.add_points(partition[start : start + block])
        merged.merge(partial_spectrum)
    scatter = np.cov((points - points[0]).T, bias=True) * len(points)
    assert merged.count == len(points) and list(merged.values) == sorted(merged.values)
    np.testing.assert_allclose(
        merged.mean, points.mean(axis=0), atol=1e-14 * np.abs(points).max()
    )
    np.testing.assert_allclose(
        merged.axes.T @ merged.axes, np.eye(len(merged.values)), atol=1e-12
    )
    np.testing.assert_allclose(
        merged.axes * merged.values @ merged.axes.T, scatter, atol=1e-11 * scatter.max()
    )


@pytest.mark.parametrize("cloud", POINT_CLOUD_GENERATORS)
def test_add_blocks_batches_updates_across_small_blocks(cloud, monkeypatch):
    points = np.tile(POINT_CLOUD_GENERATORS[cloud](np.random.default_rng(2)), (4, 1))
    update_calls = []
    original_update = Spectrum.update
    monkeypatch.setattr(
        Spectrum,
        "update",
        lambda self, vector: update_calls.append(original_update(self, vector)),
    )
    spectrum = Spectrum.empty(12)
    spectrum.add_blocks(points[start : start + 6] for start in range(0, len(points), 6))
    scatter = np.cov((points - points[0]).T, bias=True) * len(points)
    assert spectrum.count == len(points) and len(update_calls) <= 13 * math.ceil(
        len(points) / 12**2
    )
    np.testing.assert_allclose(
        spectrum.axes * spectrum.values @ spectrum.axes.T,
        scatter,
        atol=1e-11 * scatter.max(),
    )


def test_roots_solved_in_multiple_batches_give_consistent_eigenpairs():
    rng = np.random.default_rng(3)
    poles = np.cumsum(10.0 ** rng.uniform(-10, 0, 300))
    weights = rng.normal(size=300)
    eigenvalues, eigenvectors = rank_one_eigenpairs(poles, weights)
    expected = np.linalg.eigvalsh(np.diag(poles) + np.outer(weights, weights))
    np.testing.assert_allclose(eigenvalues, expected, atol=1e-13 * eigenvalues.max())
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(300), atol=1e-13)


def test_high_dimensional_spectra_merge_pairwise_across_empty_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "UPDATES_PER_TEAM", 8)
    points = np.random.default_rng(4).normal(size=(100, 14))
    df = frame(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA).repartition(
        9, F.col("vec_id") % 6
    )
    model = Whitening.fit(df, components=3)
    assert model.count == 100
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:-4:-1],
        rtol=1e-12,
    )


def test_job_matches_direct_decomposition(spark):
    embeddings_pdf = load_sample_table("embeddings", "sf0.01").sort_values("vec_id")
    result_df = whitened_embeddings(spark, get_sample_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_equals_direct_decomposition(
        result_df,
        embeddings_pdf.vec_id,
        np.stack(embeddings_pdf.embedding).astype(float),
    )


def test_fit_merges_many_partitions_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_CELLS", 200)
    points = 1e6 + np.random.default_rng(1).normal(size=(600, 14)) * np.linspace(
        1, 1.5, 14
    )
    points[::3] = points[0]
    df = frame(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA).repartition(
        11
    )
    model = Whitening.fit(df, components=3, fan_in=3)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[:-4:-1],
        rtol=1e-12,
    )
    whitened = np.array([row.whitened for row in model.transform(df).collect()])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-12)
    scaled_df = df.withColumn("embedding", F.transform("embedding", lambda x: 2 * x))
    assert model.identity_error(scaled_df) == pytest.approx(3)


def test_handles_edge_cases(spark, tmp_path):
    valid_rows = [
        (1, []),
        (2, [0.0, 0.01]),
        (3, [1.0, -0.3]),
        (3, [1.0, -0.3]),
        (4, [-2.0, 5.0, 1.0]),
    ]
    valid_rows += [(5, [0.0, 0.0, 3.0]), (6, [0.01] * 5000), (7, [7.0, 1.0])]
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    padded = np.array(
        [vector + [0.0] * (5000 - len(vector)) for _, vector in valid_rows]
    )
    result_df = run_job(spark, tmp_path, [*valid_rows, *enumerate(invalid_vectors, 10)])
    assert_equals_direct_decomposition(
        result_df, [vec_id for vec_id, _ in valid_rows], padded
    )


def test_zero_variance_components_are_null(spark, tmp_path):
    result_df = run_job(
        spark, tmp_path, [(1, [0.0, 5.0]), (None, [2 / 256, 5.0])]
    ).drop("identity_error")
    first_component_rows = [(1, 1, 2, 4, -1.0, 1.0), (None, 1, 2, 4, 1.0, 1.0)]
    assert to_multiset(result_df) == dict.fromkeys(
        [*first_component_rows, (1, 2, 2, 4, None, 0.0), (None, 2, 2, 4, None, 0.0)], 1
    )


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    result_df = run_job(spark, tmp_path, [(1, [-1e15]), (2, [0.0]), (3, [1e15])])
    assert dict(result_df.select("vec_id", "deviation").collect()) == {
        1: None,
        2: 0,
        3: None,
    }


def test_transform_pads_or_truncates_vectors_to_fitted_dimension(spark):
    model = Whitening.fit(
        frame(spark, [(1, [1.0]), (2, [3.0])], EMBEDDINGS_SCHEMA), components=2
    )
    df = frame(
        spark, list(enumerate([None, [], [4.0, 9.0], [math.nan]])), EMBEDDINGS_SCHEMA
    )
    assert dict(model.transform(df).select("vec_id", "whitened").collect()) == {
        0: None,
        1: [-2],
        2: [2],
        3: None,
    }


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(1, None)], []),
        ([(1, [])], []),
        ([(1, [0.5])], [(1, 1, 1, 0, None, 0, 0)]),
    ],
)
def test_handles_fewer_than_two_vectors(spark, tmp_path, rows, expected):
    assert run_job(spark, tmp_path, rows).collect() == expected


@pytest.mark.parametrize("count", [0, 1, 40])
def test_save_load_round_trip_preserves_transform_output(spark, tmp_path, count):
    rows = list(
        enumerate(POINT_CLOUD_GENERATORS["flat"](np.random.default_rng(1)).tolist())
    )
    model = Whitening.fit(frame(spark, rows[:count], EMBEDDINGS_SCHEMA), 4)
    unseen_df = frame(spark, rows[40:], EMBEDDINGS_SCHEMA)
    model.save(spark, str(tmp_path))
    loaded = Whitening.load(spark, str(tmp_path))
    assert (loaded.count, list(loaded.explained)) == (count, list(model.explained))
    assert sorted(loaded.transform(unseen_df).collect()) == sorted(
        model.transform(unseen_df).collect()
    )
