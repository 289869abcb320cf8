"""Decomposition of each state's yearly growth into price, national trend and product mix effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.gold import SERIES_COLUMNS, STATE_YEAR_KEY
from quayside.operators.growth import (
    align_with_previous_year,
    compute_unit_prices,
    previous_year_value,
)


def chain_price_index(shipments: DataFrame) -> DataFrame:
    """Compute each state's chained Tornqvist index of prices per kilogram, and its USD value at constant prices.

    Each year-over-year link uses only products with a unit price in both years, weighted by their
    mean share of the matched value. A year with no matched products starts a new chain at 100.
    """
    price_changes = compute_unit_prices(
        shipments.dropna(subset="ncm_code")
    ).withColumns(
        {
            "previous": previous_year_value("value"),
            "log_change": F.ln(F.col("price") / previous_year_value("price")),
        }
    )

    def weighted_mean_change(weight: Column) -> Column:
        return F.sum(weight * F.col("log_change")) / F.sum(
            F.when(F.col("log_change").isNotNull(), weight)
        )

    links = price_changes.groupBy(*STATE_YEAR_KEY).agg(
        F.sum("value").alias("weighed_usd"),
        F.count("log_change").alias("matched_products"),
        (
            (
                weighted_mean_change(F.col("value"))
                + weighted_mean_change(F.col("previous"))
            )
            / 2
        ).alias("log_link"),
    )
    chain_start_year = F.when(F.col("matched_products") == 0, F.col("year"))
    chains = links.withColumn(
        "base_year",
        F.max(chain_start_year).over(Window.partitionBy("state").orderBy("year")),
    )
    log_level = F.sum("log_link").over(
        Window.partitionBy("state", "base_year").orderBy("year")
    )
    return chains.withColumn("level", F.exp(F.coalesce(log_level, F.lit(0.0)))).select(
        *STATE_YEAR_KEY,
        "base_year",
        "matched_products",
        (F.col("level") * 100).alias("price_index"),
        "weighed_usd",
        (F.col("weighed_usd") / F.col("level")).alias("constant_usd"),
    )


def _group_growth_factor(*keys: str) -> Column:
    group_window = Window.partitionBy(*keys)
    return F.try_divide(
        F.sum("value_usd").over(group_window), F.sum("previous_usd").over(group_window)
    )


def decompose_shift_share(totals: DataFrame) -> DataFrame:
    """Decompose each state's growth into multiplicative national, product mix and local factors.

    The mix factor is the state's growth relative to the country's if each product had grown at its national
    rate. The local factor is the residual. Both windows have one row per state in each partition.
    """
    state_totals = (
        align_with_previous_year(totals, SERIES_COLUMNS)
        .withColumn(
            "expected_usd",
            F.col("previous_usd") * _group_growth_factor("ncm_code", "year"),
        )
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("value_usd", "previous_usd", "expected_usd")
            )
        )
        .withColumn("national_factor", _group_growth_factor("year"))
    )
    return state_totals.filter(
        (F.col("previous_usd") > 0) & (F.col("national_factor") > 0)
    ).select(
        *STATE_YEAR_KEY,
        "value_usd",
        "previous_usd",
        "national_factor",
        (
            F.col("expected_usd") / F.col("previous_usd") / F.col("national_factor")
        ).alias("mix_factor"),
        F.try_divide("value_usd", "expected_usd").alias("local_factor"),
    )
