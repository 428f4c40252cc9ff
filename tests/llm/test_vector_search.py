import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar.llm.jobs import nearest_embeddings
from halfstar.llm.vector_search import VectorIndex
from tests.llm.support import load_sample_table
from tests.support import to_multiset, frame, get_sample_dir

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(neighbors_df, vectors, query_ids, k):
    """Validate the neighbor lists and return recall@k, counting ties with the true k-th best score as hits."""
    neighbors_pdf = neighbors_df.toPandas().sort_values(["query_id", "rank"])
    hits = []
    assert sorted(set(neighbors_pdf.query_id)) == list(query_ids)
    for query_id, group in neighbors_pdf.groupby("query_id"):
        scores = vectors @ vectors[query_id]
        assert list(group["rank"]) == list(range(1, k + 1)) and query_id not in set(
            group.vec_id
        )
        assert list(zip(-group.score, group.vec_id)) == sorted(
            set(zip(-group.score, group.vec_id))
        )
        np.testing.assert_allclose(group.score, scores[group.vec_id], rtol=1e-12)
        hits.extend(group.score >= np.sort(np.delete(scores, query_id))[-k] - 1e-9)
    return np.mean(hits)


def test_job_meets_recall_target(spark):
    vectors = np.stack(
        load_sample_table("embeddings", "sf0.1").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        recall(
            nearest_embeddings(spark, get_sample_dir("sf0.1")),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_calibration_generalizes_to_other_queries_and_prunes_most_leaves(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16)).repeat(100, axis=0) + rng.normal(
        scale=0.3, size=(4000, 16)
    )
    vectors *= rng.uniform(0.5, 2, size=(4000, 1))
    vectors[::3] = vectors[0]
    df = frame(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    index = VectorIndex.build(
        df, sample_size=300, branching=6, leaf_size=10, shard_rows=80
    )
    result = index.search(
        df.where("vec_id % 10 = 0"), count=10, calibration_queries=100
    )
    assert index.rows.count() == len(vectors) and len(index.forest.levels) > 1
    assert (
        index.forest.shards.groupBy("subtree").count().agg(F.max("count")).first()[0]
        <= 80
    )
    assert (
        result.recall >= 0.95 and result.rows_scored < index.forest.shards.count() / 4
    )
    assert recall(result.neighbors, vectors, range(0, 4000, 10), 10) >= 0.9


def test_rows_scored_at_most_doubles_when_index_grows_tenfold(spark):
    rng, rows_scored = np.random.default_rng(2), []
    for num_clusters in (60, 600):
        vectors = rng.normal(size=(num_clusters, 32)).repeat(50, axis=0) + rng.normal(
            0, 0.3, (num_clusters * 50, 32)
        )
        df = frame(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
        result = VectorIndex.build(df, sample_size=2000, shard_rows=1000).search(
            df.where("vec_id % 50 = 0"), 10
        )
        assert recall(result.neighbors, vectors, range(0, len(vectors), 50), 10) >= 0.9
        rows_scored.append(result.rows_scored)
    assert rows_scored[1] <= 2 * rows_scored[0]


def test_indistinguishable_vectors_are_split_across_shards_without_losing_neighbors(
    spark,
):
    vectors = np.append(
        np.random.default_rng(3).normal(size=(60, 2)) * 1e-100, [[1e100, 0]], axis=0
    )
    df = frame(spark, list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
    neighbors_df = (
        VectorIndex.build(df, leaf_size=2, shard_rows=20)
        .search(df.where("vec_id = 0"), 5)
        .neighbors
    )
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == list(
        1 + np.argsort(-vectors[1:] @ vectors[0])[:5]
    )


def test_search_only_compares_vectors_of_same_dimension(spark):
    df = frame(
        spark,
        list(enumerate([[1.0], [2.0], [3.0], [1.0, 2.0], [3.0, 4.0], [1.0] * 3])),
        EMBEDDINGS_SCHEMA,
    )
    neighbors_df = VectorIndex.build(df.where("vec_id < 5")).search(df, 1).neighbors
    assert sorted(to_multiset(neighbors_df)) == [
        (0, 1, 2, 3),
        (1, 1, 2, 6),
        (2, 1, 1, 6),
        (3, 1, 4, 11),
        (4, 1, 3, 11),
    ]


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 5000,
    ]
    valid_rows = [
        (3, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (4, [-2.0, 5.0]),
        (4, [7.0, 7.0]),
    ]
    df = frame(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDINGS_SCHEMA,
    )
    df = df.withColumn("leaf", F.lit("x"))
    index = VectorIndex.build(df)
    neighbors_by_query = {
        1: [(2, 1), (3, 1), (4, -2)],
        2: [(1, 1), (3, 1), (4, -2)],
        3: [(1, 1), (2, 1), (4, -2)],
    }
    neighbors_by_query[4] = [(1, -2), (2, -2), (3, -2)]
    for k in (20, 1):
        expected = Counter(
            (query_id, rank, *pair)
            for query_id, pairs in neighbors_by_query.items()
            for rank, pair in enumerate(pairs[:k], 1)
        )
        assert to_multiset(index.search(df, k).neighbors) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbors(spark, rows):
    df = frame(spark, rows, EMBEDDINGS_SCHEMA)
    assert VectorIndex.build(df).search(df).neighbors.collect() == []
