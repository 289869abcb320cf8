"""Reports on year-over-year import growth and its drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.money import MILLION, scale_units
from quayside.operators import gold, growth, indices
from quayside.operators.gold import PRODUCT_KEY
from quayside.plans.common import (
    LAST_COMPLETE_YEAR,
    read_products,
    read_records,
    read_shipments,
    read_totals,
)


def year_over_year_growth(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute annual totals in USD millions and year-over-year growth by state and product."""
    previous_usd = scale_units(F.col("previous_usd"), MILLION).alias("previous_usd")
    growth_df = growth.with_growth(read_totals(spark, data_dir, lake_dir))
    return growth_df.select(
        *PRODUCT_KEY, gold.in_millions(), previous_usd, "growth_pct"
    )


def year_to_date_ranking(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rank each state's products by year-to-date value and compare with the same period of the previous year."""
    ranked_df = growth.rank_year_to_date(read_records(spark, data_dir, lake_dir))
    return gold.describe(ranked_df, read_products(spark, data_dir, lake_dir)).select(
        "year",
        "through_month",
        "state",
        "ncm_code",
        "ncm_description",
        "value_usd",
        "previous_usd",
        "product_rank",
        "previous_rank",
        "growth_pct",
    )


def growth_contributors(
    spark: SparkSession, data_dir: str, *, count: int = 5, lake_dir: str | None = None
) -> DataFrame:
    """Find the products with the largest year-over-year USD gains and losses in each state."""
    return growth.find_growth_contributors(
        read_totals(spark, data_dir, lake_dir), count
    )


def product_turnover(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Count new, retained, returning and dropped products by state and year."""
    return growth.count_turnover(
        read_totals(spark, data_dir, lake_dir).dropna(subset="ncm_code")
    )


def growth_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    min_rises: int = 3,
    lake_dir: str | None = None,
) -> DataFrame:
    """Find consecutive years of growth by state and product, to separate sustained growth from one-off spikes."""
    return growth.find_growth_streaks(read_totals(spark, data_dir, lake_dir), min_rises)


def price_volume_split(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Decompose annual growth into price and volume (net weight) factors by state and product."""
    return growth.decompose_price_volume(read_shipments(spark, data_dir, lake_dir))


def import_price_index(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build a chained import price index for each state, to separate real growth from price increases."""
    return indices.chain_price_index(read_shipments(spark, data_dir, lake_dir))


def growth_shift_share(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Decompose each state's growth into national, product mix and local factors (shift-share analysis)."""
    return indices.decompose_shift_share(read_totals(spark, data_dir, lake_dir))


def origin_mix_shifts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Measure the year-over-year shift in each product's origin mix and find the country that gained the most share."""
    return growth.compute_mix_shifts(
        read_records(spark, data_dir, lake_dir), "country_code"
    )


def transport_mix_shifts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Measure the year-over-year shift in each product's transport mode mix.

    A shift from sea to air suggests that a code now covers different, more expensive goods.
    """
    return growth.compute_mix_shifts(
        read_shipments(spark, data_dir, lake_dir), "co_via"
    )


def exponential_growth_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    last_year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Fit an exponential trend to annual imports by state and product, and forecast one year ahead."""
    return growth.fit_exponential_trends(
        read_totals(spark, data_dir, lake_dir), last_year
    )
