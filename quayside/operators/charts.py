"""Datasets for the two charts: a bar chart race of the top states and a single product's time series.

Unpartitioned windows are only used once the data is reduced to one row per state or a few per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.labels import currency_label, period_label
from quayside.functions.money import BILLION, MILLION
from quayside.operators import gold
from quayside.operators.joins import join_on_keys
from quayside.operators.ranking import order_by_value_desc, top_k

RACE_SIZE = 10


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct()


def category_index(df: DataFrame, column: str = "state") -> DataFrame:
    """Build the chart legend, with a zero-based index and a fractional palette position per distinct value.

    Building it from all years keeps a state's colour consistent across frames. Nulls sort last.
    """
    ordered_window = Window.orderBy(F.asc_nulls_last(column))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    legend = distinct_values(df, column).select(
        column,
        (F.row_number().over(ordered_window) - 1).alias("category_index"),
        F.count("*").over(full_window).alias("category_count"),
    )
    return legend.withColumn(
        "palette_position", F.col("category_index") / F.col("category_count")
    )


def attach_category_index(
    frames: DataFrame, legend: DataFrame, column: str = "state"
) -> DataFrame:
    return join_on_keys(frames, legend.drop("category_count"), [column])


def top_k_per_year(state_totals: DataFrame, k: int = RACE_SIZE) -> DataFrame:
    return top_k(state_totals, ["year"], order_by_value_desc("value_usd", "state"), k)


def reverse_top_k(ranked: DataFrame) -> DataFrame:
    """Add ``bar_index``, counted from the bottom, since horizontal bars are drawn upward."""
    bar_count = F.count("*").over(Window.partitionBy("year"))
    return ranked.withColumn("bar_index", (bar_count - F.col("position")).cast("int"))


def result_period_label(separator: str) -> Column:
    """Return a column that labels every row with the first and last year of the result."""
    full_window = Window.partitionBy()
    return period_label(
        F.min("year").over(full_window), F.max("year").over(full_window), separator
    )


def build_race_frames(totals: DataFrame, k: int = RACE_SIZE) -> DataFrame:
    """Build one frame per year with its top ``k`` states, in billions of dollars.

    Pass materialized ``totals`` per year and state, since both the bars and the legend read them.
    """
    frames = attach_category_index(
        reverse_top_k(top_k_per_year(totals, k)), category_index(totals)
    )
    return frames.select(
        "year",
        "state",
        gold.in_billions(),
        "position",
        "bar_index",
        "category_index",
        "palette_position",
        currency_label(F.col("value_usd"), BILLION).alias("label"),
        result_period_label(" à ").alias("period"),
    )


def build_series_points(
    gold_df: DataFrame,
    code: str = gold.DEFAULT_PRODUCT,
    state: str = gold.DEFAULT_STATE,
) -> DataFrame:
    """Build one point per year in which ``state`` imported the product, in millions of dollars."""
    points = gold.sum_by_year(
        gold.filter_product(gold.filter_state(gold_df, state), code)
    )
    return points.select(
        "year",
        "total_usd_millions",
        currency_label(F.col("value_usd"), MILLION).alias("label"),
        result_period_label("-").alias("period"),
    )


def build_monthly_race_frames(
    monthly_totals: DataFrame, k: int = RACE_SIZE
) -> DataFrame:
    """Build monthly race frames ranked by year-to-date total, from monthly sums per year and state.

    A month has a frame if any state imported in it; the other states' totals are carried forward.
    """
    months = F.arrays_zip(
        F.array(*gold.MONTH_COLUMNS).alias("own"),
        gold.year_to_date_totals().alias("to_date"),
    )
    state_months = monthly_totals.select(
        *gold.STATE_YEAR_KEY, F.posexplode(months)
    ).select(
        *gold.STATE_YEAR_KEY,
        (F.col("pos") + 1).alias("month"),
        F.col("col.to_date").alias("value_usd"),
        "col.own",
    )
    has_frame = F.count("own").over(Window.partitionBy("year", "month")) > 0
    candidates = state_months.withColumn("has_frame", has_frame).filter(
        F.col("has_frame") & (F.col("value_usd") > 0)
    )
    top_states = top_k(
        candidates, ["year", "month"], order_by_value_desc("value_usd", "state"), k
    )
    return top_states.select("year", "month", "position", "state", gold.in_billions())
