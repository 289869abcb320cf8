"""Monthly time series. Each has at most twelve rows per year, regardless of the input record count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import growth_pct
from quayside.functions.periods import month_index, month_from_index, year_from_index
from quayside.operators import gold
from quayside.operators.gold import MONTH_COLUMNS, SERIES_COLUMNS, SERIES_KEY
from quayside.operators.outliers import OUTLIER_SCORE, find_outliers
from quayside.session import materialize

# Split scores within this tolerance differ only by floating-point rounding and count as a tie.
TIE_TOLERANCE = 1e-11


def monthly_totals(records: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    return gold.sum_dollars(
        gold.filter_valid_months(records), *series_keys, "year", "month"
    )


def compute_rolling_totals(records: DataFrame) -> DataFrame:
    """Compute year-to-date and rolling 12-month totals per product, filling gaps between months with zero."""
    product_window = Window.partitionBy("ncm_code").orderBy("at")
    totals = monthly_totals(records, ["ncm_code"]).withColumn(
        "at", month_index(F.col("year"), F.col("month"))
    )
    fill_range = F.sequence(
        "at", F.coalesce(F.lead("at").over(product_window) - 1, "at")
    )
    gap_filled = (
        totals.withColumn("covered", fill_range)
        .select("ncm_code", "value_usd", F.posexplode("covered").alias("offset", "at"))
        .withColumn(
            "value_usd", F.when(F.col("offset") == 0, F.col("value_usd")).otherwise(0)
        )
        .withColumns(
            {
                "year": year_from_index(F.col("at")),
                "month": month_from_index(F.col("at")),
            }
        )
    )
    rolling_totals = gap_filled.withColumn(
        "rolling_usd", F.sum("value_usd").over(product_window.rowsBetween(-11, 0))
    )
    return rolling_totals.select(
        "ncm_code",
        "year",
        "month",
        "value_usd",
        F.sum("value_usd")
        .over(Window.partitionBy("ncm_code", "year").orderBy("at"))
        .alias("year_to_date_usd"),
        "rolling_usd",
        growth_pct(
            F.col("rolling_usd"), F.lag("rolling_usd", 12).over(product_window)
        ).alias("rolling_growth_pct"),
    )


def compute_seasonal_shares(records: DataFrame) -> DataFrame:
    """Compute each month's mean share of a product's yearly imports, over years where the dataset has all 12 months."""
    pivoted = materialize(gold.sum_by_month(records, "year", "ncm_code"))
    complete_years = (
        pivoted.groupBy("year")
        .agg(*(F.max(month).alias(month) for month in MONTH_COLUMNS))
        .dropna()
        .select("year")
    )
    complete_year_totals = pivoted.join(complete_years, "year", "left_semi").fillna(
        0, MONTH_COLUMNS
    )
    profiles = (
        complete_year_totals.withColumn(
            "value_usd", sum(F.col(month) for month in MONTH_COLUMNS)
        )
        .groupBy("ncm_code")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.array(
                *(F.avg(F.col(month) / F.col("value_usd")) for month in MONTH_COLUMNS)
            ).alias("shares"),
        )
    )
    month = F.col("pos") + 1
    cumulative_share = F.aggregate(
        F.slice("shares", 1, month), F.lit(0.0), lambda acc, share: acc + share
    )
    return profiles.select("*", F.posexplode("shares")).select(
        "ncm_code",
        month.alias("month"),
        "year_count",
        F.col("col").alias("mean_share"),
        cumulative_share.alias("cumulative_share"),
    )


def find_monthly_outliers(
    records: DataFrame, min_months: int = 12, threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Find outlier months in each state and product series."""
    outliers = find_outliers(
        monthly_totals(records, SERIES_KEY),
        SERIES_COLUMNS,
        F.col("value_usd"),
        min_months,
        threshold,
    )
    return outliers.withColumnRenamed("typical", "typical_usd")


def find_level_shifts(
    records: DataFrame, min_months: int = 24, min_segment_months: int = 6
) -> DataFrame:
    """Find the best single change point in each series, and the ratio of the levels after and before it.

    The best split explains the most variance on the log scale. Running sums score all splits of a
    series in one pass. Constant series are excluded.
    """
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("year", "month")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_before = F.col("earlier")
    count_after = F.col("month_count") - F.col("earlier")
    totals = monthly_totals(records, SERIES_KEY).withColumns(
        {
            "month_count": F.count("*").over(unbounded_window).cast("int"),
            "log_usd": F.ln("value_usd"),
        }
    )
    running_sums = totals.filter(F.col("month_count") >= min_months).withColumns(
        {
            "earlier": F.row_number().over(series_window) - 1,
            "earlier_sum": F.sum("log_usd").over(
                series_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "whole_sum": F.sum("log_usd").over(unbounded_window),
            "varies": F.min("value_usd").over(unbounded_window)
            < F.max("value_usd").over(unbounded_window),
        }
    )
    splits = (
        running_sums.filter(
            F.col("varies") & (F.least(count_before, count_after) >= min_segment_months)
        )
        .withColumn(
            "shift",
            (F.col("whole_sum") - F.col("earlier_sum")) / count_after
            - F.col("earlier_sum") / count_before,
        )
        .withColumn("score", F.pow("shift", 2) * count_before * count_after)
        .withColumn("best", F.max("score").over(unbounded_window))
    )
    best_splits = splits.filter(
        F.col("score")
        >= F.col("best") - TIE_TOLERANCE * F.greatest("best", F.lit(TIE_TOLERANCE))
    )
    split = F.struct(
        F.col("year").alias("shift_year"), F.col("month").alias("shift_month"), "shift"
    )
    earliest_splits = best_splits.groupBy(*SERIES_KEY, "month_count").agg(
        F.min(split).alias("split")
    )
    return earliest_splits.select(
        *SERIES_KEY,
        "month_count",
        "split.shift_year",
        "split.shift_month",
        F.exp("split.shift").alias("factor"),
    )
