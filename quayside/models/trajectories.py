"""Clustering of products by their yearly import trajectories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.money import sum_or_zero
from quayside.session import materialize

MAX_ITERATIONS = 20
# K-means converges once no centroid moves further than this; trajectories lie within the unit simplex.
CENTROID_TOLERANCE = 0.005


def compute_product_trajectories(
    records: DataFrame, years: Sequence[int], min_years: int
) -> DataFrame:
    """Return each product's trajectory as ``shape``, an array of each year's share of its total imports."""
    year_cols = [f"year_{i}" for i in range(len(years))]
    year_sums = (
        sum_or_zero(F.col("value_usd"), F.col("year") == year) for year in years
    )
    pivoted = (
        records.dropna(subset="ncm_code")
        .filter(F.col("year").isin(list(years)))
        .groupBy("ncm_code")
        .agg(*map(Column.alias, year_sums, year_cols))
    )
    total = sum(F.col(name) for name in year_cols)
    return pivoted.select(
        "ncm_code",
        sum((F.col(name) > 0).cast("int") for name in year_cols).alias("year_count"),
        F.array(*(F.col(name) / total for name in year_cols)).alias("shape"),
    ).filter(F.col("year_count") >= min_years)


def cluster_trajectories(
    records: DataFrame,
    years: Sequence[int],
    num_clusters: int = 8,
    min_years: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster product trajectories with k-means and add each product's ``distance`` from its centroid.

    Clusters are numbered by their share-weighted mean year, so 0 holds declining markets and the last growing ones.
    """
    trajectories = materialize(compute_product_trajectories(records, years, min_years))
    if trajectories.isEmpty():
        return trajectories.select(
            "ncm_code",
            "year_count",
            F.lit(0).alias("cluster"),
            F.lit(0.0).alias("distance"),
        )

    vectors = trajectories.withColumn("features", array_to_vector(F.col("shape")))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTROID_TOLERANCE
    ).fit(vectors)
    predictions = model.transform(vectors)

    year_indices = range(len(years))
    mean_trajectory = F.array(*(F.avg(F.col("shape")[i]) for i in year_indices))
    centroids = dict(predictions.groupBy("prediction").agg(mean_trajectory).collect())
    sorted_labels = sorted(
        centroids,
        key=lambda label: sum(i * share for i, share in enumerate(centroids[label])),
    )
    cluster = (
        F.array_position(F.lit(sorted_labels), F.col("prediction")).cast("int") - 1
    )
    centroid = F.lit([centroids[label] for label in sorted_labels])[F.col("cluster")]
    distance = F.sqrt(
        sum(F.pow(F.col("shape")[i] - F.col("mean")[i], 2) for i in year_indices)
    )
    return (
        predictions.withColumn("cluster", cluster)
        .withColumn("mean", centroid)
        .select("ncm_code", "year_count", "cluster", distance.alias("distance"))
    )
