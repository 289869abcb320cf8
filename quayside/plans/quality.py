"""Data quality jobs to run before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import estimates, gold, outliers, quality, screening, silver
from quayside.operators.gold import DEFAULT_STATE
from quayside.plans.common import (
    read_loaded_publications,
    read_raw,
    read_records,
    read_shipments,
)
from quayside.plans.layers import build_pending_gold, open_lake
from quayside.sources.lake import Lake


def validate_layers(
    lake: Lake, raw_df: DataFrame, state: str = DEFAULT_STATE
) -> DataFrame:
    """Reconcile ``raw_df`` with stored Silver and Gold, write the report, and raise if any year has a mismatch."""
    reconciliation_df = quality.reconcile(
        raw_df, lake.silver.read(), lake.gold(state).read(), state
    )
    report_df = lake.store("reports/reconciliation", reconciliation_df)
    if unbalanced_years := gold.collect_years(report_df.filter(~F.col("balanced"))):
        raise ValueError(
            f"rows or dollars don't add up across the layers in {unbalanced_years}"
        )
    return report_df.drop("balanced")


def layer_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Reconcile raw row counts and USD totals with stored Silver and Gold by year, and raise on a mismatch.

    Each year is compared with the source it was loaded from: the original publication, a revision or a file.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    build_pending_gold(lake, state)
    return validate_layers(lake, read_loaded_publications(lake, data_dir), state)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, malformed and distinct values per year and source column to detect changes in the feed."""
    return quality.profile_columns(read_raw(spark, data_dir))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate records and the USD value they add, since the load does not deduplicate."""
    return quality.find_duplicates(read_raw(spark, data_dir))


def month_coverage(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find partial years and missing months per state, which would distort year-over-year comparisons."""
    return quality.find_month_gaps(read_records(spark, data_dir, lake_dir))


def unit_price_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lanes: int = 8,
    threshold: float = outliers.OUTLIER_SCORE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Flag state and origin pairs whose price per kilogram is an outlier for the product and year.

    An outlier suggests a data entry error, a wrong code or false invoicing, any of which can affect rankings.
    """
    return outliers.find_price_outliers(
        read_shipments(spark, data_dir, lake_dir), min_lanes, threshold
    )


def feed_drift(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Measure year-over-year distribution drift to detect changes in how records are coded."""
    return screening.compute_drift(read_shipments(spark, data_dir, lake_dir))


def first_digit_screen(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Test each customs office's declared values against Benford's law to flag possible estimation or fabrication."""
    return screening.screen_first_digits(
        read_shipments(spark, data_dir, lake_dir), ["year", "co_urf"]
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a sample for manual review, stratified by state and year, with sampling weights.

    Records are identified by source file and row index, so the same files produce the same sample.
    """
    source_cols = {
        "source_file": F.col("_metadata.file_name"),
        "source_row": F.col("_metadata.row_index"),
    }
    records_df = silver.clean_records(
        read_raw(spark, data_dir).withColumns(source_cols), keep=list(source_cols)
    )
    return estimates.stratified_sample(
        records_df, ["year", *source_cols], size, seed
    ).select(
        "year",
        "state",
        "draw",
        "month",
        "country_code",
        "ncm_code",
        "value_usd",
        "stratum_rows",
        "weight",
    )
