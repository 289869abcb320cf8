"""Year-ahead forecasts and partial-year nowcasts of each product's annual imports.

Both models are trained on the log scale, using all prior years of all products. Totals based on few
records are noisy, so the features also include the product's longer history and its record counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import sum_or_zero
from quayside.models.regression import fit_linear
from quayside.operators import gold
from quayside.operators.growth import previous_year_value
from quayside.session import materialize

_PRODUCT_KEY = ["ncm_code"]


def _aggregate_by_product_year(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        records.dropna(subset=_PRODUCT_KEY)
        .groupBy("ncm_code", "year")
        .agg(
            F.sum("value_usd").alias("value_usd"),
            F.count("*").alias("record_count"),
            F.sum(F.ln("value_usd")).alias("log_sum"),
            *extra_aggs,
        )
    )


def forecast_next_year(
    records: DataFrame, last_year: int, min_history: int = 3
) -> DataFrame:
    """Forecast ``last_year + 1`` for products imported in ``last_year`` with at least ``min_history`` years of data.

    Later records are only used for ``actual_usd``. The model is trained on the log change between all
    pairs of consecutive years. If there are none, it falls back to carrying the last total forward.
    """
    history_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("year")
    recent_window = history_window.rangeBetween(-2, 0)
    log_usd = F.ln("value_usd")
    log_count = F.ln("record_count")
    gap_to_mean = F.avg(log_usd).over(history_window) - log_usd
    # Next year's offset from the product's historical mean under its linear trend, weighted by R-squared below.
    trend = F.regr_slope(log_usd, "year").over(history_window) * (
        F.col("year") + 1 - F.avg("year").over(history_window)
    )
    features = {
        "usual_gap": gap_to_mean,
        "trend": F.coalesce(
            trend * F.regr_r2(log_usd, "year").over(history_window), F.lit(0.0)
        ),
        "recent_gap": F.avg(log_usd).over(recent_window) - log_usd,
        "typical_record_gap": F.sum("log_sum").over(history_window)
        / F.sum("record_count").over(history_window)
        + log_count
        - log_usd,
        "count_gap": F.avg(log_count).over(recent_window) - log_count,
        "log_count": log_count,
        "usual_gap_by_count": gap_to_mean * log_count,
    }
    next_usd = F.when(
        F.lead("year").over(history_window) == F.col("year") + 1,
        F.lead("value_usd").over(history_window),
    )
    panel = materialize(
        _aggregate_by_product_year(
            records.filter(F.col("year") <= last_year + 1)
        ).withColumns(
            {
                **features,
                "history": F.count("*").over(history_window),
                "actual_usd": next_usd,
            }
        )
    )
    train_df = panel.filter(
        (F.col("year") < last_year) & F.col("actual_usd").isNotNull()
    )
    train_df = train_df.withColumn(
        "change", F.ln(F.col("actual_usd") / F.col("value_usd"))
    )
    log_change = fit_linear(train_df, list(features), "change", baseline=F.lit(0.0))
    return gold.filter_year(
        panel.filter(F.col("history") >= min_history), last_year
    ).select(
        "ncm_code",
        F.col("value_usd").alias("last_usd"),
        "actual_usd",
        (F.col("value_usd") * F.exp(log_change)).alias("forecast_usd"),
    )


def nowcast_years(
    records: DataFrame, years: Sequence[int], through_month: int = 3
) -> DataFrame:
    """Estimate each given year's full total from its first months, as ``estimate_usd``.

    A separate model is trained for each year on the preceding years. It predicts the ratio of the
    full-year total to the year-to-date total. Without training data, the months are annualized pro rata.
    """
    is_early_month = F.col("month") <= through_month
    yearly_totals = _aggregate_by_product_year(
        gold.filter_valid_months(records).filter(F.col("year") <= max(years)),
        sum_or_zero(F.col("value_usd"), is_early_month).alias("early_usd"),
        F.count_if(is_early_month).alias("early_count"),
        sum_or_zero(F.ln("value_usd"), is_early_month).alias("early_log_sum"),
    ).withColumn("rest_usd", F.col("value_usd") - F.col("early_usd"))

    product_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("year")
    history_window = product_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = product_window.rangeBetween(-3, -1)
    observed_count = F.coalesce(
        F.sum("record_count").over(history_window), F.lit(0)
    ) + F.col("early_count")
    observed_log_sum = F.coalesce(
        F.sum("log_sum").over(history_window), F.lit(0)
    ) + F.col("early_log_sum")
    geometric_mean_usd = F.exp(F.try_divide(observed_log_sum, observed_count))
    recent_count = F.coalesce(F.sum("record_count").over(recent_window), F.lit(0)) / 3
    remainder_estimates = {
        "by_last_year": previous_year_value("rest_usd", _PRODUCT_KEY),
        "by_recent_years": F.exp(
            F.avg(F.ln(F.nullif("rest_usd", F.lit(0)))).over(recent_window)
        ),
        "by_recent_records": geometric_mean_usd * recent_count,
        "by_early_records": geometric_mean_usd * F.col("early_count"),
    }
    ratios = {
        name: F.coalesce(F.try_divide(remainder, "early_usd"), F.lit(0))
        for name, remainder in remainder_estimates.items()
    }
    features = {
        **{name: F.log1p(ratio) for name, ratio in ratios.items()},
        "log_early_count": F.log1p("early_count"),
        "log_recent_count": F.log1p(recent_count),
    }
    panel = materialize(
        yearly_totals.withColumns(features).filter(F.col("early_usd") > 0)
    )
    labelled = panel.withColumn(
        "log_factor", F.ln(F.col("value_usd") / F.col("early_usd"))
    )

    def nowcast_year(year: int) -> DataFrame:
        pro_rata = F.ln(F.lit(12 / through_month))
        log_factor = fit_linear(
            labelled.filter(F.col("year") < year),
            list(features),
            "log_factor",
            pro_rata,
        )
        estimate_usd = (
            F.col("early_usd") * F.exp(F.greatest(log_factor, F.lit(0.0)))
        ).alias("estimate_usd")
        return gold.filter_year(panel, year).select(
            "year", "ncm_code", "early_usd", "value_usd", estimate_usd
        )

    return reduce(DataFrame.union, map(nowcast_year, years))
