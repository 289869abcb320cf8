"""Monthly time series reports on imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import monthly
from quayside.operators.outliers import OUTLIER_SCORE
from quayside.plans.common import read_records


def monthly_rolling_totals(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build a gap-filled monthly series per product, with rolling 12-month totals to make partial years comparable."""
    return monthly.compute_rolling_totals(read_records(spark, data_dir, lake_dir))


def seasonal_profile(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute each month's average share of a product's annual imports, to help interpret partial years."""
    return monthly.compute_seasonal_shares(read_records(spark, data_dir, lake_dir))


def monthly_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = OUTLIER_SCORE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Flag outlier months in each state's imports of each product."""
    return monthly.find_monthly_outliers(
        read_records(spark, data_dir, lake_dir), threshold=threshold
    )


def level_shifts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find the month of the strongest level shift (change point) in each state's imports of each product."""
    return monthly.find_level_shifts(read_records(spark, data_dir, lake_dir))
