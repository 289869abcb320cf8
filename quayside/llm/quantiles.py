"""A mergeable quantile sketch based on bucket counts (DDSketch: Masson, Rim and Lee, 2019).

Values are binned into logarithmically spaced buckets, and a sketch is stored as ``bucket`` and ``count`` rows.
Sketches merge by adding counts, so tasks, sources and whole runs can be combined in any order and
always give the same quantiles.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
SMALLEST_VALUE = 1e-4

_BUCKET_RATIO = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch of ``value`` for each combination of ``keys``. Values must be non-null and non-negative."""
    bucket = F.ceil(
        F.ln(F.greatest(value, F.lit(SMALLEST_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return each sketch's total ``count`` and one column per named quantile. A sketch has only a few hundred rows."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.pow(F.lit(_BUCKET_RATIO), "bucket") * (2 / (1 + _BUCKET_RATIO))
    estimates = [
        F.min(F.when(F.col("reached") >= p, bucket_value)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
