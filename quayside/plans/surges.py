"""Jobs that detect and analyze surges in product imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import gold, surges
from quayside.operators.gold import PRODUCT_KEY
from quayside.operators.surges import MAX_RANK, MIN_GROWTH_PCT
from quayside.plans.common import (
    LAST_COMPLETE_YEAR,
    read_products,
    read_records,
    read_totals,
)
from quayside.session import materialize


def surging_products(
    spark: SparkSession,
    data_dir: str,
    *,
    min_growth_pct: float = MIN_GROWTH_PCT,
    max_rank: int = MAX_RANK,
    lake_dir: str | None = None,
) -> DataFrame:
    """Identify emerging markets: products with high year-over-year growth that now rank near the top in a state."""
    surges_df = surges.find_surges(
        read_totals(spark, data_dir, lake_dir), min_growth_pct, max_rank
    )
    return gold.describe(surges_df, read_products(spark, data_dir, lake_dir)).select(
        *PRODUCT_KEY,
        "ncm_description",
        gold.in_millions(),
        "product_rank",
        "growth_pct",
        "rank_gain",
    )


def get_surge_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    min_growth_pct: float = MIN_GROWTH_PCT,
    max_rank: int = MAX_RANK,
    lake_dir: str | None = None,
) -> DataFrame:
    """Break down each surge by origin country, with its share of the increase and its first month of imports."""
    surges_df = materialize(
        surges.find_surges_without_rank_change(
            read_totals(spark, data_dir, lake_dir), min_growth_pct, max_rank
        )
    )
    return surges.attribute_surges_to_origins(
        read_records(spark, data_dir, lake_dir), surges_df
    )


def get_surge_breadth(
    spark: SparkSession,
    data_dir: str,
    *,
    min_growth_pct: float = MIN_GROWTH_PCT,
    max_rank: int = MAX_RANK,
    lake_dir: str | None = None,
) -> DataFrame:
    """Check whether each surge holds without its largest record, to separate new markets from one-off shipments."""
    return surges.compute_surge_breadth(
        read_records(spark, data_dir, lake_dir), min_growth_pct, max_rank
    )


def early_surge_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    min_growth_pct: float = MIN_GROWTH_PCT,
    last_year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Backtest each month's year-to-date growth against full-year growth, to show when a partial year is reliable."""
    complete_years_df = read_records(spark, data_dir, lake_dir).filter(
        F.col("year") <= last_year
    )
    return surges.backtest_early_signals(
        gold.sum_by_month(complete_years_df, *PRODUCT_KEY), min_growth_pct
    )
