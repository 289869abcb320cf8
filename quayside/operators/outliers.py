"""Outlier detection within peer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.gold import PRODUCT_KEY

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 0.6745

OUTLIER_SCORE = 3.5


def find_outliers(
    totals: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    min_peers: int,
    threshold: float,
) -> DataFrame:
    """Return rows whose positive ``value`` is an outlier in its group, with their ``score`` and the ``typical`` value.

    The score is the modified z-score of Iglewicz and Hoaglin (1993) on the log scale. Unlike mean and
    variance, the median and median absolute deviation are robust to outliers. Computing them exactly
    requires each group to fit in one task, so pass monthly or per-lane aggregates, never individual records.
    """
    group_window = Window.partitionBy(*group_cols)
    deviation = F.col("log_value") - F.col("centre")
    return (
        totals.withColumns(
            {"log_value": F.ln(value), "peer_count": F.count("*").over(group_window)}
        )
        .filter(F.col("peer_count") >= min_peers)
        .withColumn("centre", F.median("log_value").over(group_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(group_window))
        .withColumn("score", F.try_divide(MAD_TO_SIGMA * deviation, F.col("spread")))
        .filter(F.abs("score") > threshold)
        .select(*totals.columns, F.exp("centre").alias("typical"), "score")
    )


def find_price_outliers(
    shipments: DataFrame, min_lanes: int = 8, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Return the trade lanes (state-country pairs) whose price per kilogram is an outlier for the product and year.

    ``gap_usd`` is the declared value minus the value of the same weight at the typical price. It can be negative.
    """
    lanes = (
        shipments.filter((F.col("kg_liquido") > 0) & F.col("ncm_code").isNotNull())
        .groupBy(*PRODUCT_KEY, "country_code")
        .agg(
            F.sum("value_usd").alias("value_usd"),
            F.sum("kg_liquido").alias("weight_kg"),
        )
        .withColumn("usd_per_kg", F.col("value_usd") / F.col("weight_kg"))
    )
    outliers = find_outliers(
        lanes, ["ncm_code", "year"], F.col("usd_per_kg"), min_lanes, threshold
    )
    gap = F.col("value_usd") - F.col("weight_kg") * F.col("typical")
    return outliers.withColumn("gap_usd", gap).withColumnRenamed(
        "typical", "typical_usd_per_kg"
    )
