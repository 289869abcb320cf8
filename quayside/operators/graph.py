"""Reachability and connected components over an edge list, in a logarithmic number of iterations.

Each iteration runs a few joins and aggregations, then is checkpointed to the shared scratch directory.
A node's adjacency list is never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quayside.operators.joins import aggregate_for_skew_join
from quayside.sources.files import ScratchDirectory


class _IterationCheckpointer:
    """Checkpoints the latest iteration's result to the shared scratch directory."""

    def __init__(self) -> None:
        self._folder: ScratchDirectory | None = None

    def settle(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Replace the previous checkpoint with ``df``, and return the reloaded data and its convergence metric."""
        spark = df.sparkSession
        observation = Observation()
        previous_dir = self._folder
        self._folder = ScratchDirectory(spark, "graph-pass")
        df.observe(observation, metric.alias("measure")).write.parquet(
            self._folder.path
        )
        if previous_dir is not None:
            previous_dir.remove()
        return (
            spark.read.schema(df.schema).parquet(self._folder.path),
            observation.get["measure"] or 0,
        )


def shortest_hops(edges: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` from each node to every reachable destination.

    ``edges`` has ``source`` and ``target``; ``destinations`` has distinct ``node`` values. A path ends
    at the first destination it reaches. Each iteration joins incomplete paths to the paths that start
    where they end, doubling their length. A shortest path can exceed the current length only if
    another has exactly that length, so the loop terminates even on cyclic graphs.
    """
    destination_flags = destinations.select(
        F.col("node").alias("target"), F.lit(True).alias("arrived")
    )
    paths = (
        edges.join(destinations, F.col("source") == F.col("node"), "left_anti")
        .filter(F.col("source") != F.col("target"))
        .distinct()
        .join(destination_flags, "target", "left")
        .select(
            "source",
            "target",
            F.col("arrived").isNotNull().alias("arrived"),
            F.lit(1).alias("hops"),
        )
    )
    max_hops_metric = F.max(F.when(F.col("arrived"), F.col("hops")))
    checkpointer = _IterationCheckpointer()
    path_length = 1
    paths, max_hops = checkpointer.settle(paths, max_hops_metric)
    while max_hops == path_length:
        incomplete_paths = paths.filter(~F.col("arrived")).select(
            "source", F.col("target").alias("via")
        )
        extended_paths = incomplete_paths.join(
            paths.withColumnRenamed("source", "via"), "via"
        ).select(
            "source", "target", "arrived", (F.col("hops") + path_length).alias("hops")
        )
        grouped_paths = extended_paths.union(paths.filter("arrived")).groupBy(
            "source", "target", "arrived"
        )
        paths, max_hops = checkpointer.settle(
            grouped_paths.agg(F.min("hops").alias("hops")), max_hops_metric
        )
        path_length *= 2
    return paths.filter("arrived").drop("arrived")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = aggregate_for_skew_join(
        edges, "node", F.least(F.min("neighbour"), F.col("node")).alias("least")
    )
    return edges.join(min_neighbours, "node")


def _edge_struct(node: str, neighbour: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(neighbour).alias("neighbour"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` connected to another, with the smallest node in its component as ``root``.

    ``input_edges`` has ``source`` and ``target`` and is treated as undirected. This alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), neither of which adds edges. Edges point from the larger node to the smaller.
    The loop converges when no edge is redirected: every component is then a star around its root.
    """
    edges = (
        input_edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("neighbour"),
        )
        .distinct()
    )
    checkpointer = _IterationCheckpointer()
    redirected_count = 1
    while redirected_count:
        symmetric_edges = edges.select(
            F.inline(
                F.array(
                    _edge_struct("node", "neighbour"), _edge_struct("neighbour", "node")
                )
            )
        )
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .filter(F.col("neighbour") > F.col("node"))
            .select(
                F.col("neighbour").alias("node"),
                F.col("least").alias("neighbour"),
                (F.col("least") != F.col("node")).alias("moved"),
            )
        )
        small_star = _with_min_neighbour(large_star).select(
            F.inline(
                F.array(
                    _edge_struct("node", "least"), _edge_struct("neighbour", "least")
                )
            ),
            (F.col("moved") | (F.col("neighbour") != F.col("least"))).alias("moved"),
        )
        grouped_edges = small_star.filter(F.col("node") != F.col("neighbour")).groupBy(
            "node", "neighbour"
        )
        edges, redirected_count = checkpointer.settle(
            grouped_edges.agg(F.bool_or("moved").alias("moved")), F.count_if("moved")
        )
    components = edges.select(
        F.explode(F.array("node", "neighbour")).alias("node"),
        F.col("neighbour").alias("root"),
    )
    return components.distinct()
