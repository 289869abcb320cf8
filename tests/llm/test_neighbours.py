"""Tests for top-k search, checked against brute-force scoring of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import neighbours
from tests.compare import collect_sorted_rows


def make_query_and_vector_dfs(spark, rows, query_stride):
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, vector array<long>"
    ).withColumn("cell", F.lit("x"))
    return (
        vectors_df.filter(F.col("vec_id") % query_stride == 0).withColumnRenamed(
            "vec_id", "query_id"
        ),
        vectors_df,
    )


def top_k_by_brute_force(rows, query_stride, k):
    for query_id, query in rows:
        if query_id % query_stride == 0:
            scores = [
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            ]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
            )


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return (
        np.eye(8, dtype=int)[rng.integers(0, 8, count)] * 1000
        + rng.integers(-9, 10, (count, 8))
    ).tolist()


def test_routing_prunes_clusters_without_losing_matches(spark):
    rows = list(enumerate(make_clustered_vectors(1600)))
    queries_df, vectors_df = make_query_and_vector_dfs(spark, rows, 10)
    matches_df = neighbours.find_top_matches(
        queries_df, vectors_df, k=5, pivots=48, queries_per_task=25
    )
    assert collect_sorted_rows(matches_df) == list(top_k_by_brute_force(rows, 10, 5))

    valid_dfs = neighbours.select_valid_vectors(
        queries_df, "query_id"
    ), neighbours.select_valid_vectors(vectors_df, "vec_id")
    routing = neighbours.build_routing(*valid_dfs, k=5, pivots=48, queries_per_task=25)
    assert (
        routing.vectors.count()
        < 0.4 * len(rows) * routing.queries.select("group").distinct().count()
    )


def test_handles_ties_duplicates_zeros_and_unequal_lengths_across_split_groups(spark):
    rng = np.random.default_rng(1)
    random_vectors = (
        rng.integers(-2, 3, (300, 4)) * rng.integers(1, 4, (300, 1))
    ).tolist()
    rows = list(
        enumerate(
            [
                [0, 0, 0, 0],
                [],
                [5],
                [2**31 + 1, 1],
                [2**31 + 1, 2],
                *[[3, 3, 3, 3]] * 150,
                *random_vectors,
            ]
        )
    )
    matches_df = neighbours.find_top_matches(
        *make_query_and_vector_dfs(spark, rows, 3),
        pivots=16,
        queries_per_task=20,
        vectors_per_task=100
    )
    assert collect_sorted_rows(matches_df) == list(top_k_by_brute_force(rows, 3, 10))


def test_returns_fewer_than_k_after_dropping_invalid_and_duplicate_rows(spark):
    rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, None),
        (3, [1, None]),
        (None, [9, 9]),
    ]
    assert collect_sorted_rows(
        neighbours.find_top_matches(*make_query_and_vector_dfs(spark, rows, 2))
    ) == [(0, 1, 1, 2)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.0001], [math.nan], [-math.inf], [None], None]
    embeddings_df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    quantized = [
        row[0]
        for row in embeddings_df.select(
            neighbours.quantize(F.col("embedding"), 1024)
        ).collect()
    ]
    assert quantized == [[512, -1], None, None, None, None]


def test_empty_input(spark):
    assert (
        neighbours.find_top_matches(*make_query_and_vector_dfs(spark, [], 1)).collect()
        == []
    )
