"""Approximate nearest neighbors of every point, using an inverted file (IVF) index stored as a DataFrame.

Hierarchical k-means partitions the space until each leaf cell holds about ``CELL_SIZE`` points. A point first
searches its own cell, which gives an upper bound on the distance to its neighbors. It then probes every cell whose
centroid is farther than its own cell's by at most a fraction of that bound, the *reach*. The reach is calibrated on
a sample of the data to find enough of the true neighbors, so the target recall holds at any dataset size.

A point probes hundreds of leaf cells but is shuffled only to their parents, where one task searches all the children.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from halfstar.functions.literals import double_sql
from halfstar.functions.ranges import run_offsets
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.operators.rows import top_n_per_group, union_all
from halfstar.operators.vectors import (
    Points,
    top_k_indices_per_group,
    local_kmeans,
    to_list_array,
    to_matrix,
)
from halfstar.session import sparing_disk, choose_task_count
from halfstar.sources.scratch import materialize, stage

CELL_SIZE = 256
MAX_BRANCHES = 512
TRAINING_POINTS_PER_BRANCH = 40
CALIBRATION_POINTS = 1_000
# Added to the reach so that float32 rounding errors cannot exclude a point's own cells.
ROUNDING_SLACK = 1e-3

# A cell with more queries or targets than this is split into tiles, each sized for one task.
TILE_SEEKERS = 8_000
TILE_MEMBERS = 3_000
SEEKERS_PER_PRODUCT = 128
# In a parent of leaf cells each query is compared with only a few targets, so tile sides are scaled up by this factor.
PARENT_TILE_SCALE = 24

VECTOR = ("id", "axes", "coordinates")
PAIR = ["id", "other_id", "distance"]
# The cell a point is assigned to at each level, from the top down, and its distance to each cell's centroid.
HOME = ("homes", "gaps")


def nearest_neighbors(
    points: Points, count: int = 10, recall: float = 0.93
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbors of each point.

    The result has ``id``, ``nr``, ``other_id`` and the exact Euclidean ``distance``. Roughly a fraction ``recall``
    of the returned neighbors are true nearest neighbors.
    """
    with sparing_disk(points.frame.sparkSession):
        return stage(_search_neighbors(points, count, recall)).frame


def _search_neighbors(points: Points, count: int, recall: float) -> DataFrame:
    num_dims, (centroid_levels, assigned_df) = points.width, _build_cells(points)
    # Search for count + 1 neighbors because each point matches itself. That many copies of an identical point suffice.
    targets_df, _ = stage(
        top_n_per_group(assigned_df, ["cell", "axes", "coordinates"], ["id"], count + 1)
    )
    same_cell_pairs_df, _ = stage(
        _keep_nearest_pairs(
            _find_candidate_pairs(
                _with_infinite_radius(assigned_df),
                targets_df,
                num_dims,
                count + 1,
                ["id"],
            ),
            count + 1,
        )
    )
    bounds_df = same_cell_pairs_df.filter(f"nr = {count + 1}").selectExpr(
        "id", "distance AS bound"
    )
    queries_df, _ = stage(
        assigned_df.join(bounds_df, "id", "left").fillna(math.inf, ["bound"])
    )

    reach_sql = double_sql(
        _calibrate_search_reach(
            queries_df, targets_df, centroid_levels, num_dims, count, recall
        )
    )
    probes_df = queries_df.filter("bound > 0").withColumn("cell", F.lit(0).cast("long"))
    for depth, centroids_df in enumerate(centroid_levels[:-1]):
        radius = F.expr(f"nanvl(gaps[{depth}] + {reach_sql} * bound, bound)")
        probed_cells_df = _find_candidate_pairs(
            probes_df.withColumn("radius", radius),
            centroids_df,
            num_dims,
            MAX_BRANCHES,
            [*VECTOR, *HOME, "bound"],
        )
        probes_df, _ = stage(
            probed_cells_df.drop("distance").withColumnRenamed("other_id", "cell")
        )
    probes_df = probes_df.withColumn(
        "radius", F.expr(f"nanvl(element_at(gaps, -1) + {reach_sql} * bound, bound)")
    )
    candidates_df = (
        same_cell_pairs_df.drop("nr")
        .union(
            _search_neighboring_cells(
                probes_df, targets_df, centroid_levels[-1], num_dims, count
            )
        )
        .filter("id != other_id")
    )
    return _keep_nearest_pairs(candidates_df, count).select(
        "id", "nr", "other_id", "distance"
    )


def _with_infinite_radius(queries_df: DataFrame) -> DataFrame:
    return queries_df.withColumn("radius", F.lit(math.inf))


def _keep_nearest_pairs(pairs_df: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(pairs_df, ["id"], ["distance", "other_id"], count)


def _build_cells(points: Points) -> tuple[list[DataFrame], DataFrame]:
    """Return the centroids of each level, and the points with their ``HOME`` columns and leaf ``cell``."""
    num_cells = max(points.count / CELL_SIZE, 2)
    depth = math.ceil(math.log(num_cells, MAX_BRANCHES))
    centroid_levels = []
    empty_path_exprs = (
        "CAST(array() AS ARRAY<BIGINT>) AS homes",
        "CAST(array() AS ARRAY<DOUBLE>) AS gaps",
    )
    assigned_df = points.frame.selectExpr(*VECTOR, "0L AS cell", *empty_path_exprs)
    # Use a high fan-out at the leaf level so that each point is shuffled to only a few parents.
    leaf_fanout = max(num_cells ** (1 / depth), min(num_cells, MAX_BRANCHES / 2))
    for fanout in [
        *((num_cells / leaf_fanout) ** (1 / (depth - 1)) for _ in range(depth - 1)),
        leaf_fanout,
    ]:
        centroid_levels.append(
            materialize(
                _split_cells(assigned_df, math.ceil(fanout), points.width)
            ).frame
        )
        nearest_df = _find_candidate_pairs(
            _with_infinite_radius(assigned_df),
            centroid_levels[-1],
            points.width,
            1,
            [*VECTOR, *HOME],
        )
        next_level_exprs = (
            "other_id AS cell",
            "array_append(homes, other_id) AS homes",
            "array_append(gaps, distance) AS gaps",
        )
        assigned_df, _ = stage(nearest_df.selectExpr(*VECTOR, *next_level_exprs))
    return centroid_levels, assigned_df


def _split_cells(points_df: DataFrame, fanout: int, num_dims: int) -> DataFrame:
    """Run k-means within each cell and return the centroids as points whose ``id`` identifies the child cell."""

    def fit_centroids(key: tuple, table: pa.Table) -> pa.Table:
        centroids = local_kmeans(
            to_matrix(table.sort_by("id"), num_dims), fanout, seed=1, max_steps=10
        )
        return pa.table(
            {
                "cell": pa.repeat(key[0], len(centroids)),
                "coordinates": to_list_array(centroids),
            }
        )

    stride = F.expr(
        f"greatest(1, count(1) DIV {fanout * TRAINING_POINTS_PER_BRANCH}) AS stride"
    )
    stride_lookup = LookupTable.materialize(
        points_df.groupBy("cell").agg(stride), "cell"
    )
    training_df = (
        lookup(points_df, stride_lookup)
        .filter("pmod(xxhash64(cell, id), stride) = 0")
        .select("cell", *VECTOR)
    )
    centroids_df = training_df.groupBy("cell").applyInArrow(
        fit_centroids, "cell BIGINT, coordinates ARRAY<DOUBLE>"
    )
    return centroids_df.selectExpr(
        "*", "xxhash64(cell, coordinates) AS id", f"sequence(0, {num_dims - 1}) AS axes"
    )


def _calibrate_search_reach(
    queries_df: DataFrame,
    targets_df: DataFrame,
    centroid_levels: list[DataFrame],
    num_dims: int,
    count: int,
    recall: float,
) -> float:
    """Return the smallest reach that achieves ``recall`` on a sample, using brute-force search as ground truth."""
    sample = (
        queries_df.orderBy(F.xxhash64("id"), "id")
        .limit(CALIBRATION_POINTS)
        .toArrow()
        .sort_by("id")
    )
    ids = sample["id"].to_numpy()
    vectors = to_matrix(sample, num_dims)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, target_idx, distances = _find_nearest_pairs(
                vectors,
                np.full(len(ids), np.inf),
                to_matrix(batch, num_dims),
                count + 1,
            )
            target_columns = batch.select(["id", "homes"]).take(target_idx).columns
            yield pa.record_batch(
                [ids[query_idx], distances, *target_columns],
                ["id", "distance", "other_id", "homes"],
            )

    pairs_df = targets_df.mapInArrow(
        brute_force_search,
        "id BIGINT, distance DOUBLE, other_id BIGINT, homes ARRAY<BIGINT>",
    )
    ground_truth_df, stats = materialize(
        _keep_nearest_pairs(pairs_df.filter("id != other_id"), count)
    )
    if not stats["rows"]:
        return 0.0
    # Safe to broadcast and collect: the row count is bounded by the sample size.
    neighbor_cells_df = F.broadcast(
        ground_truth_df.selectExpr(
            "id AS seeker", "nr", "posexplode(homes) AS (depth, id)"
        )
    )
    centroids = (
        union_all(centroid_levels)
        .join(neighbor_cells_df, "id")
        .toArrow()
        .sort_by([("seeker", "ascending"), ("nr", "ascending")])
    )
    query_idx = ids.searchsorted(centroids["seeker"].to_numpy())
    own_centroid_distances = np.array(sample["gaps"].to_pylist())[
        query_idx, centroids["depth"].to_numpy()
    ]
    excess_distances = (
        np.linalg.norm(vectors[query_idx] - to_matrix(centroids, num_dims), axis=1)
        - own_centroid_distances
    )
    bounds = sample["bound"].to_numpy()[query_idx]
    # Exclude points with enough duplicates in their own cell: they need no reach and would inflate the recall estimate.
    required_reach = (
        (excess_distances[bounds > 0] / bounds[bounds > 0])
        .reshape(-1, len(centroid_levels))
        .max(axis=1, initial=0)
    )
    return (
        float(np.quantile(np.append(required_reach, 0), recall, method="higher"))
        + ROUNDING_SLACK
    )


def _find_candidate_pairs(
    queries_df: DataFrame,
    targets_df: DataFrame,
    num_dims: int,
    count: int,
    kept: Sequence[str],
) -> DataFrame:
    """Return candidate pairs that include each query's ``count`` nearest targets in its ``cell`` within its ``radius``.

    Each pair has the query columns listed in ``kept``, plus ``other_id`` and ``distance``.
    """
    combined_df = queries_df.select(*dict.fromkeys(["cell", *VECTOR, "radius", *kept]))
    combined_df = combined_df.unionByName(
        targets_df.select("cell", *VECTOR), allowMissingColumns=True
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["radius"].is_valid())
        targets = tile.filter(tile["radius"].is_null())
        radii = queries["radius"].to_numpy()
        query_idx, target_idx, distances = _find_nearest_pairs(
            to_matrix(queries, num_dims), radii, to_matrix(targets, num_dims), count
        )
        columns = [
            *queries.select(kept).take(query_idx).columns,
            targets["id"].take(target_idx),
            distances,
        ]
        return pa.table(columns, [*kept, "other_id", "distance"])

    schema = f"{combined_df.select(*kept).schema.toNullable().toDDL()}, other_id BIGINT, distance DOUBLE"
    return _group_into_tiles(combined_df).applyInArrow(search_tile, schema)


def _group_into_tiles(
    combined_df: DataFrame, scale: int = 1, replicate_condition: str = "false"
) -> GroupedData:
    """Group rows into tiles so that each query-target pair in a ``cell`` appears in exactly one group.

    Queries are the rows with a non-null ``radius``. Rows matching ``replicate_condition`` are replicated to every
    tile of their cell.
    """
    grid_shapes_df = combined_df.groupBy("cell").agg(
        F.expr(f"greatest(1, ceil(count(radius) / {scale * TILE_SEEKERS})) AS lanes"),
        F.expr(
            f"greatest(1, ceil(count_if(radius IS NULL) / {scale * TILE_MEMBERS})) AS shards"
        ),
    )
    query_tiles_sql = "sequence(pmod(hash(id), lanes) * shards, (pmod(hash(id), lanes) + 1) * shards - 1)"
    target_tiles_sql = "sequence(pmod(hash(id), shards), lanes * shards - 1, shards)"
    tiles_sql = f"if({replicate_condition}, sequence(0, lanes * shards - 1), if(radius IS NULL, {target_tiles_sql}, {query_tiles_sql}))"
    grid_lookup = LookupTable.materialize(
        grid_shapes_df, "cell", tiles="coalesce(sum(lanes * shards), 0)"
    )
    tiled_df = lookup(combined_df, grid_lookup).selectExpr(
        *combined_df.columns, f"explode({tiles_sql}) AS tile"
    )
    repartitioned_df = tiled_df.repartition(
        choose_task_count(combined_df.sparkSession, grid_lookup.stats["tiles"]),
        "cell",
        "tile",
    )
    return repartitioned_df.groupBy("cell", "tile")


def _search_neighboring_cells(
    probes_df: DataFrame,
    targets_df: DataFrame,
    centroids_df: DataFrame,
    num_dims: int,
    count: int,
) -> DataFrame:
    """Return candidate pairs that include each query's ``count`` nearest targets within ``bound`` in the probed leaves.

    A query probes the children of ``cell`` whose centroids lie within its ``radius``, excluding its own leaf cell.
    """
    leaf_sql = "element_at(homes, -1) AS leaf"
    parent_sql = "coalesce(try_element_at(homes, -2), 0L) AS cell"
    combined_df = probes_df.selectExpr("cell", *VECTOR, leaf_sql, "radius", "bound")
    for other_df in (
        targets_df.selectExpr(parent_sql, *VECTOR, leaf_sql),
        centroids_df,
    ):
        combined_df = combined_df.unionByName(other_df, allowMissingColumns=True)

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["radius"].is_valid())
        centroids = tile.filter(tile["leaf"].is_null())
        targets = tile.filter(
            pc.and_(tile["radius"].is_null(), tile["leaf"].is_valid())
        )
        targets = targets.sort_by([("leaf", "ascending"), ("id", "ascending")])
        cell_offsets = run_offsets(targets["leaf"].to_numpy())
        target_vectors = to_matrix(targets, num_dims)
        centroids = to_matrix(
            centroids.take(
                pc.index_in(targets["leaf"].take(cell_offsets[:-1]), centroids["id"])
            ),
            num_dims,
        )
        results = []
        for start in range(0, max(len(queries), 1), TILE_SEEKERS):
            batch = queries.slice(start, TILE_SEEKERS)
            query_vectors = to_matrix(batch, num_dims)
            probe_mask = _augment_targets(centroids) @ _augment_queries(
                query_vectors
            ).T <= _compute_distance_thresholds(
                query_vectors, batch["radius"].to_numpy()
            )
            probe_mask &= (
                targets["leaf"].to_numpy()[cell_offsets[:-1], None]
                != batch["leaf"].to_numpy()
            )
            query_idx, target_idx = _find_nearest_in_cells(
                query_vectors,
                batch["bound"].to_numpy(),
                probe_mask,
                target_vectors,
                cell_offsets,
                count,
            )
            distances = np.linalg.norm(
                query_vectors[query_idx] - target_vectors[target_idx], axis=1
            )
            results.append(
                pa.table(
                    [
                        batch["id"].take(query_idx),
                        targets["id"].take(target_idx),
                        distances,
                    ],
                    PAIR,
                )
            )
        return pa.concat_tables(results)

    # Use smaller tiles when there are too few probes to give every core a full-size tile.
    probes_per_core = (
        probes_df.count() / probes_df.sparkSession.sparkContext.defaultParallelism
    )
    tiles = _group_into_tiles(
        combined_df,
        min(math.ceil((probes_per_core + 1) / TILE_MEMBERS), PARENT_TILE_SCALE),
        "leaf IS NULL",
    )
    return tiles.applyInArrow(
        search_tile, "id BIGINT, other_id BIGINT, distance DOUBLE"
    )


def _find_nearest_in_cells(
    queries: np.ndarray,
    radii: np.ndarray,
    probe_mask: np.ndarray,
    targets: np.ndarray,
    cell_offsets: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and target indices for each query's ``count`` nearest targets within its radius.

    ``probe_mask[i]`` selects the queries that search ``targets[cell_offsets[i]:cell_offsets[i + 1]]``.
    """
    query_matrix = _augment_queries(queries)
    target_matrix = _augment_targets(targets)
    thresholds = _compute_distance_thresholds(queries, radii)
    pairs = [(np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for cell_query_idx, start, end in zip(
        map(np.flatnonzero, probe_mask), cell_offsets, cell_offsets[1:]
    ):
        batch_size = max(SEEKERS_PER_PRODUCT * TILE_MEMBERS // (end - start), 1)
        for query_idx in (
            cell_query_idx[offset : offset + batch_size]
            for offset in range(0, len(cell_query_idx), batch_size)
        ):
            products = query_matrix[query_idx] @ target_matrix[start:end].T
            has_match = products.min(axis=1) <= thresholds[query_idx]
            query_idx = query_idx[has_match]
            products = products[has_match]
            k = min(count, end - start)
            nearest_idx = np.argpartition(products, k - 1)[:, :k]
            products = np.take_along_axis(products, nearest_idx, axis=1)
            rows, cols = np.nonzero(products <= thresholds[query_idx, None])
            pairs.append(
                (query_idx[rows], start + nearest_idx[rows, cols], products[rows, cols])
            )
    query_idx, target_idx, products = map(np.concatenate, zip(*pairs))
    top_k_idx = top_k_indices_per_group(query_idx, -products, target_idx, count)
    return query_idx[top_k_idx], target_idx[top_k_idx]


def _augment_queries(vectors: np.ndarray) -> np.ndarray:
    """Append a column of ones, so the dot product with :func:`_augment_targets` is ``|q - t|^2 - |q|^2``."""
    return np.column_stack([vectors, np.ones(len(vectors))]).astype(np.float32)


def _augment_targets(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([-2 * vectors, np.square(vectors).sum(axis=1)]).astype(
        np.float32
    )


def _compute_distance_thresholds(queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
    return (np.square(radii) - np.square(queries).sum(axis=1)).astype(np.float32)


def _find_nearest_pairs(
    queries: np.ndarray, radii: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return query indices, target indices and distances for each query's ``count`` nearest targets within its radius.

    Pairs are selected in single precision, then their distances are computed in double precision.
    """
    query_matrix = _augment_queries(queries)
    target_matrix = _augment_targets(targets).T
    thresholds = _compute_distance_thresholds(queries, radii)
    pairs = [(np.empty(0, int), np.empty(0, int))]
    count = min(count, len(targets))
    for start in range(0, len(queries) if count else 0, SEEKERS_PER_PRODUCT):
        query_idx = slice(start, start + SEEKERS_PER_PRODUCT)
        products = query_matrix[query_idx] @ target_matrix
        nearest_idx = np.argpartition(products, count - 1)[:, :count]
        rows, cols = np.nonzero(
            np.take_along_axis(products, nearest_idx, axis=1)
            <= thresholds[query_idx, None]
        )
        pairs.append((start + rows, nearest_idx[rows, cols]))
    query_idx, target_idx = map(np.concatenate, zip(*pairs))
    return (
        query_idx,
        target_idx,
        np.linalg.norm(queries[query_idx] - targets[target_idx], axis=1),
    )
