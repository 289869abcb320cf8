"""Filters, aggregations and rankings over the Silver layer."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import BILLION, MILLION, scale_units
from quayside.functions.periods import MONTHS, is_calendar_month
from quayside.operators.ranking import order_by_value_desc, rank_by_value

DEFAULT_STATE = "SP"
DEFAULT_PRODUCT = "30043929"

STATE_YEAR_KEY = ["year", "state"]
PRODUCT_KEY = ["year", "state", "ncm_code"]
SERIES_KEY = ["state", "ncm_code"]

# SERIES_KEY reordered for window partitioning: sorting is fastest with the highest-cardinality column first.
SERIES_COLUMNS = ["ncm_code", "state"]

MONTH_COLUMNS = [f"month_{month}_usd" for month in MONTHS]


def filter_year(df: DataFrame, year: int) -> DataFrame:
    return df.filter(F.col("year") == year)


def filter_state(df: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    return df.filter(F.col("state") == state)


def filter_product(df: DataFrame, code: str = DEFAULT_PRODUCT) -> DataFrame:
    return df.filter(F.col("ncm_code") == code)


def filter_valid_months(records: DataFrame) -> DataFrame:
    """The records with a real month. The others count in yearly totals but not in monthly ones."""
    return records.filter(is_calendar_month(F.col("month")))


def collect_years(df: DataFrame) -> list[int]:
    """Return the sorted distinct years in ``df``. Each is a lake partition, so there are few to collect."""
    return sorted(row.year for row in df.select("year").dropna().distinct().collect())


def sum_dollars(df: DataFrame, *keys: str | Column) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("value_usd").alias("value_usd"))


def sum_and_count(records: DataFrame, *keys: str | Column) -> DataFrame:
    return records.groupBy(*keys).agg(
        F.count("*").alias("record_count"), F.sum("value_usd").alias("value_usd")
    )


def sum_by_month(records: DataFrame, *keys: str) -> DataFrame:
    """Pivot monthly USD totals into ``MONTH_COLUMNS``, one row per key. Months without data are null."""
    monthly_sums = (
        F.sum(F.when(F.col("month") == month, F.col("value_usd"))) for month in MONTHS
    )
    return (
        filter_valid_months(records)
        .groupBy(*keys)
        .agg(*map(Column.alias, monthly_sums, MONTH_COLUMNS))
    )


def year_to_date_totals() -> Column:
    """Return an array of the twelve year-to-date totals for a ``sum_by_month`` row."""
    return F.array(
        *accumulate(F.coalesce(column, F.lit(0)) for column in MONTH_COLUMNS)
    )


def in_millions(name: str = "total_usd") -> Column:
    return scale_units(F.col("value_usd"), MILLION).alias(name)


def in_billions(name: str = "total_usd") -> Column:
    return scale_units(F.col("value_usd"), BILLION).alias(name)


def describe(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``ncm_description`` to totals. Aggregating first keeps the join small and avoids key skew."""
    return totals.join(products, "ncm_code", "left")


def product_totals(silver: DataFrame) -> DataFrame:
    """Sum USD value by year, state and product, keeping the lexicographically greatest description.

    Spark can't use hash aggregation for ``max`` on a string and would sort every record instead.
    To avoid that, the records are pre-aggregated with the description in the grouping key.
    """
    totals_by_description = sum_dollars(silver, *PRODUCT_KEY, "ncm_description")
    return totals_by_description.groupBy(*PRODUCT_KEY).agg(
        F.max("ncm_description").alias("ncm_description"),
        F.sum("value_usd").alias("value_usd"),
    )


def build_product_ranking(totals: DataFrame) -> DataFrame:
    """Add the Gold columns to product totals: ``total_usd`` in millions and ``position`` within year and state."""
    return rank_by_value(
        totals, STATE_YEAR_KEY, "position", ties=["ncm_code"]
    ).withColumn("total_usd", in_millions())


def rank_products(totals: DataFrame) -> DataFrame:
    """Add ``product_rank`` within each state and year. Equal totals share a rank."""
    return rank_by_value(totals, STATE_YEAR_KEY, "product_rank")


def rank_states(records: DataFrame) -> DataFrame:
    """Sum USD value by state and year, and add each state's rank within the year as ``position``."""
    year_window = Window.partitionBy("year").orderBy(
        *order_by_value_desc("value_usd", "state")
    )
    return sum_dollars(records, *STATE_YEAR_KEY).withColumn(
        "position", F.row_number().over(year_window)
    )


def sum_by_year(gold: DataFrame) -> DataFrame:
    """Sum USD value by year and add ``total_usd_millions``. Missing years are not filled in."""
    return sum_dollars(gold, "year").withColumn("total_usd_millions", in_millions())
