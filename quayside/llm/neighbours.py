"""Exact top-k search by inner product, as a Voronoi join (Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce", 2012).

An extra coordinate maps all vectors onto a sphere, where the highest inner product is the smallest distance.
Vectors and queries are assigned to the cell of their nearest pivot. Per-cell statistics bound the distance
to any query's matches, so a vector is only replicated to the query groups whose top k it could be in.

Pruning effectiveness depends on the data. Comparisons between clusters are almost entirely avoided. Uniformly
distributed high-dimensional vectors can't be pruned by any bound, and are compared exhaustively, block by block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quayside.llm.tasks import batch_column, spread
from quayside.operators.joins import join_lookup
from quayside.operators.ranking import order_by_value_desc, top_k
from quayside.session import store

PIVOTS = 256
QUERIES_PER_TASK = 4096
VECTORS_PER_TASK = 16_384

# Well above the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
_MAX_SCORES_PER_BATCH = 1 << 21
_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    all_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Build a matrix with one zero-padded row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphericalIndex:
    dimensions: int
    longest: float
    pivots: np.ndarray | None = None

    def place(self, vectors: pa.Array, as_queries: bool = False) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them by a common factor and adding a coordinate.

        Queries are normalized individually, since a query's norm doesn't affect the ranking of its matches.
        """
        points = _to_padded_matrix(vectors, self.dimensions + 1).astype(float)
        if as_queries:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= self.longest
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points

    def assign(self, df: DataFrame, as_queries: bool = False) -> DataFrame:
        """Add each row's ``cell`` and its ``distance`` from that cell's pivot."""

        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            distances = _pairwise_distances(
                self.place(vectors, as_queries), self.pivots
            )
            return pa.StructArray.from_arrays(
                [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
            )

        nearest = batch_column(
            find_nearest_pivot, "cell long, distance double", "vector"
        )
        return store(
            df.withColumn("nearest", nearest).select("id", "vector", "nearest.*"),
            "cells",
        )


def _build_spherical_index(
    vectors: DataFrame, queries: DataFrame, pivots: int
) -> _SphericalIndex:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    dimensions, max_norm = (
        vectors.union(queries)
        .agg(F.max(F.size("vector")), F.sqrt(F.max(squared_norm)))
        .first()
    )
    index = _SphericalIndex(dimensions or 0, max(max_norm or 0.0, 1.0))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow()["vector"]
    return replace(index, pivots=np.unique(index.place(sample), axis=0))


def _group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, queries_per_task: int
) -> np.ndarray:
    """Assign cells to groups by greedily visiting the nearest unassigned cell, starting a new group when one is full."""
    groups = np.full(len(query_counts), -1)
    cell = 0
    group = 0
    group_size = 0
    for _ in query_counts:
        if group_size and group_size + query_counts[cell] > queries_per_task:
            group, group_size = group + 1, 0
        groups[cell], group_size = group, group_size + query_counts[cell]
        cell = np.where(groups < 0, pivot_distances[cell], np.inf).argmin()
    return groups


def select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, drop rows with a null id, vector or component, and deduplicate by id."""
    df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_vectors = df.filter(F.forall("vector", F.isnotnull))
    return store(
        top_k(valid_vectors, ["id"], [F.asc("vector")], 1).drop("position"), "vectors"
    )


class Routing(NamedTuple):
    """Queries and vectors tagged with a ``group`` and its number of query ``blocks``.

    Each query appears once, while vectors are replicated to every group that needs them.
    """

    queries: DataFrame
    vectors: DataFrame
    dimensions: int


def build_routing(
    queries: DataFrame, vectors: DataFrame, k: int, pivots: int, queries_per_task: int
) -> Routing:
    """Group the queries and route each vector to the groups it must be compared with.

    Both inputs come from ``select_valid_vectors``. At most k + 2 rows of statistics per pivot are
    collected to the driver.
    """
    spark = vectors.sparkSession
    index = _build_spherical_index(vectors, queries, pivots)
    queries = index.assign(queries, as_queries=True)
    vectors = index.assign(vectors)
    # Take k + 1, since self-matches are excluded.
    nearest = (
        top_k(vectors, ["cell"], [F.asc("distance")], k + 1)
        .select("cell", "distance")
        .toArrow()
    )
    query_stats = (
        queries.groupBy("cell")
        .agg(F.count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cells, query_counts, radii = (column.to_numpy() for column in query_stats.columns)
    pivot_distances = _pairwise_distances(index.pivots[cells], index.pivots)

    # By the triangle inequality, every query in a cell has k matches within ``search_radii``. A vector can
    # only be that close to one of those queries if it is at least ``min_distances`` from its own pivot.
    upper_bounds = np.sort(
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy(),
        axis=1,
    )
    search_radii = radii + (upper_bounds[:, k] if len(nearest) > k else np.inf)
    groups = _group_cells(pivot_distances[:, cells], query_counts, queries_per_task)
    min_distances = np.full((groups.max() + 1, len(index.pivots)), np.inf)
    np.minimum.at(
        min_distances,
        groups,
        pivot_distances - (radii + search_radii + _DISTANCE_TOLERANCE)[:, None],
    )

    block_counts = np.ceil(np.bincount(groups, query_counts) / queries_per_task).astype(
        np.int64
    )
    group, cell = np.indices(min_distances.shape).reshape(2, -1)
    vector_routes = pa.table(
        {
            "cell": cell,
            "group": group,
            "blocks": block_counts[group],
            "beyond": min_distances.ravel(),
        }
    )
    query_routes = pa.table(
        {"cell": cells, "group": groups, "blocks": block_counts[groups]}
    )
    return Routing(
        queries.join(F.broadcast(spark.createDataFrame(query_routes)), "cell"),
        vectors.join(F.broadcast(spark.createDataFrame(vector_routes)), "cell").filter(
            "distance >= beyond"
        ),
        index.dimensions,
    )


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles when every sum is representable and Python integers otherwise."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ vectors.astype(object).T, -(2**63), 2**63 - 1
    ).astype(np.int64)


def _compute_task_top_k(
    queries: pa.Table, vectors: pa.Table, k: int, dimensions: int
) -> pa.Table:
    vectors = vectors.sort_by("id")
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["vector"], dimensions)
    vector_matrix = _to_padded_matrix(vectors["vector"], dimensions)
    matches = [np.empty((3, 0), np.int64)]
    n_candidates = min(k + 1, len(vectors))
    batch_size = _MAX_SCORES_PER_BATCH // (len(vectors) + 1) + 1
    for start in range(0, len(queries) if n_candidates else 0, batch_size):
        scores = _products(query_matrix[start : start + batch_size], vector_matrix)
        cutoff = np.partition(scores, -n_candidates, axis=1)[:, [-n_candidates]]
        above_cutoff = scores > cutoff
        tied = scores == cutoff
        remaining_slots = n_candidates - above_cutoff.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            above_cutoff
            | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
        )
        matches.append(
            np.stack([query_ids[start + rows], vec_ids[columns], scores[rows, columns]])
        )
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def _find_candidate_matches(
    routing: Routing, k: int, vectors_per_task: int
) -> DataFrame:
    """Compare each query block with every vector slice in its group, keeping up to k + 1 matches per query and slice."""
    slice_counts = routing.vectors.groupBy("group").agg(
        F.ceil(F.count("*") / vectors_per_task).alias("slices")
    )
    slice_counts, task_keys = store(slice_counts, "group-sizes"), (
        "group",
        "block",
        "slice",
    )

    def group_by_task(df: DataFrame, hashed_key: str, exploded_key: str) -> GroupedData:
        key_columns = {
            hashed_key: F.pmod(F.xxhash64("id"), f"{hashed_key}s"),
            exploded_key: F.explode(
                F.sequence(F.lit(0), F.col(f"{exploded_key}s") - 1)
            ),
        }
        df = join_lookup(
            df, slice_counts, "group", "inner", check_unique=False
        ).withColumns(key_columns)
        return spread(df.select(*task_keys, "id", "vector"), *task_keys).groupBy(
            *task_keys
        )

    dimensions = routing.dimensions
    cogrouped = group_by_task(routing.queries, "block", "slice").cogroup(
        group_by_task(routing.vectors, "slice", "block")
    )
    return cogrouped.applyInArrow(
        lambda queries, vectors: _compute_task_top_k(queries, vectors, k, dimensions),
        _MATCH_SCHEMA,
    )


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    pivots: int = PIVOTS,
    queries_per_task: int = QUERIES_PER_TASK,
    vectors_per_task: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's ``k`` highest inner products.

    ``queries`` needs ``query_id``, ``vectors`` needs ``vec_id``, and both need an integer ``vector``. A query
    never matches the vector with its own id, and ties go to the smaller id. A group too large for one task,
    such as that of a heavily duplicated vector, is split on both sides. Sizing parameters don't affect results.

    Rows with a null id, vector or component are dropped. For duplicate ids, the vector that sorts first is
    used. Shorter vectors are zero-padded, and scores are clamped to the int64 range. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    queries = select_valid_vectors(queries, "query_id")
    vectors = select_valid_vectors(vectors, "vec_id")
    if queries.isEmpty() or vectors.isEmpty():
        matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    else:
        matches = _find_candidate_matches(
            build_routing(queries, vectors, k, pivots, queries_per_task),
            k,
            vectors_per_task,
        )
    top_matches = top_k(
        matches.filter("query_id != vec_id"),
        ["query_id"],
        order_by_value_desc("score", "vec_id"),
        k,
    )
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )
