"""Detect and evaluate surges: products with high year-over-year growth that rank near the top in a state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import MILLION, to_decimal, growth_pct
from quayside.functions.periods import is_calendar_month
from quayside.operators.gold import (
    PRODUCT_KEY,
    SERIES_KEY,
    STATE_YEAR_KEY,
    year_to_date_totals,
)
from quayside.operators.growth import (
    sum_current_and_previous,
    with_growth,
    with_rank_history,
    previous_year_value,
)
from quayside.operators.joins import join_lookup

MIN_GROWTH_PCT = 100
MAX_RANK = 10


def _meets_growth_threshold(
    current: Column, previous: Column, min_growth_pct: float
) -> Column:
    """Check growth using decimal arithmetic, so rounding can't exclude a total exactly at the threshold."""
    return to_decimal(current - previous) * 100 >= to_decimal(previous) * F.lit(
        min_growth_pct
    ).cast("decimal(16,6)")


def _is_surge(min_growth_pct: float, max_rank: int) -> Column:
    return _meets_growth_threshold(
        F.col("value_usd"), F.col("previous_usd"), min_growth_pct
    ) & (F.col("product_rank") <= max_rank)


def find_surges(
    totals: DataFrame, min_growth_pct: float = MIN_GROWTH_PCT, max_rank: int = MAX_RANK
) -> DataFrame:
    """Return products that meet the growth and rank thresholds in their state, with their ``rank_gain``."""
    surges = with_rank_history(totals).filter(_is_surge(min_growth_pct, max_rank))
    return surges.withColumn(
        "rank_gain", F.col("previous_rank") - F.col("product_rank")
    )


def find_surges_without_rank_change(
    totals: DataFrame, min_growth_pct: float = MIN_GROWTH_PCT, max_rank: int = MAX_RANK
) -> DataFrame:
    """Return surges without computing ``rank_gain``, so only each task's top rows are shuffled for ranking."""
    rank = F.rank().over(
        Window.partitionBy(*STATE_YEAR_KEY).orderBy(F.desc("value_usd"))
    )
    return (
        with_growth(totals)
        .withColumn("product_rank", rank)
        .filter(_is_surge(min_growth_pct, max_rank))
    )


def attribute_surges_to_origins(records: DataFrame, surges: DataFrame) -> DataFrame:
    """Break down each surge's increase by partner country, with each country's first shipment month that year.

    Records are filtered to the surges before any shuffle. ``surges`` is read twice, so materialize it first.
    """
    surge_lookup = surges.select(
        *SERIES_KEY,
        F.explode(F.array(F.col("year") - 1, F.col("year"))).alias("year"),
        F.col("year").alias("surge_year"),
        (F.col("value_usd") - F.col("previous_usd")).alias("increase_usd"),
    )
    surge_records = join_lookup(
        records,
        surge_lookup,
        PRODUCT_KEY,
        how="inner",
        check_unique=False,
        null_keys_match=True,
    )
    is_surge_year_month = ~F.col("is_previous") & is_calendar_month(F.col("month"))
    country_totals = (
        surge_records.withColumn("is_previous", F.col("year") < F.col("surge_year"))
        .groupBy(
            F.col("surge_year").alias("year"),
            *SERIES_KEY,
            "country_code",
            "increase_usd",
        )
        .agg(
            *sum_current_and_previous(),
            F.min(F.when(is_surge_year_month, F.col("month"))).alias("first_month"),
        )
    )
    share = (F.col("value_usd") - F.col("previous_usd")) / F.nullif(
        "increase_usd", F.lit(0)
    )
    return country_totals.select(
        *PRODUCT_KEY,
        "country_code",
        "value_usd",
        "previous_usd",
        share.alias("share_of_increase"),
        "first_month",
    )


def compute_surge_breadth(
    records: DataFrame, min_growth_pct: float = MIN_GROWTH_PCT, max_rank: int = MAX_RANK
) -> DataFrame:
    """Return each surge with its record count, distinct month count and growth excluding its largest record."""
    month_bit = F.when(
        is_calendar_month(F.col("month")), F.expr("shiftleft(1, month)")
    ).otherwise(0)
    totals = records.groupBy(*PRODUCT_KEY).agg(
        F.sum("value_usd").alias("value_usd"),
        F.count("*").alias("record_count"),
        F.bit_count(F.bit_or(month_bit)).alias("month_count"),
        F.max("value_usd").alias("largest_usd"),
    )
    remaining_usd = F.col("value_usd") - F.col("largest_usd")
    previous_usd = F.col("previous_usd")
    return find_surges_without_rank_change(totals, min_growth_pct, max_rank).select(
        *totals.columns,
        "growth_pct",
        growth_pct(remaining_usd, previous_usd).alias("growth_without_largest_pct"),
        _meets_growth_threshold(remaining_usd, previous_usd, min_growth_pct).alias(
            "holds_without_largest"
        ),
    )


def find_surge_alerts(
    monthly: DataFrame, min_usd: int = MILLION, multiple: int = 2
) -> DataFrame:
    """Find the first month in which a product's year-to-date total reached ``multiple`` times its prior full-year total.

    ``monthly`` is the output of ``gold.sum_by_month`` per year, state and product. Totals below ``min_usd``
    don't trigger an alert.
    """
    ytd_totals = monthly.select(*PRODUCT_KEY, year_to_date_totals().alias("to_date"))
    yearly_growth = with_growth(
        ytd_totals.withColumn("value_usd", F.array_max("to_date"))
    )
    threshold = F.greatest(to_decimal(F.col("previous_usd")) * multiple, F.lit(min_usd))
    qualifying_totals = F.filter("to_date", lambda total: total >= threshold)
    return yearly_growth.filter(
        F.col("previous_usd").isNotNull() & (F.col("value_usd") >= threshold)
    ).select(
        *PRODUCT_KEY,
        (F.size("to_date") - F.size(qualifying_totals) + 1).alias("alert_month"),
        F.array_min(qualifying_totals).alias("year_to_date_usd"),
        "previous_usd",
    )


def backtest_early_signals(
    monthly: DataFrame, min_growth_pct: float = MIN_GROWTH_PCT, min_usd: int = MILLION
) -> DataFrame:
    """Compute monthly precision and recall of year-to-date growth as a predictor of full-year growth.

    ``monthly`` must contain complete years. A product signals in a month if its year-to-date total is at
    least ``min_usd`` and is up at least ``min_growth_pct`` year over year. December's signal is the ground truth.
    """
    ytd_totals = monthly.select(*PRODUCT_KEY, year_to_date_totals().alias("to_date"))
    signals = F.zip_with(
        "to_date",
        "previous",
        lambda current, previous: (current >= min_usd)
        & _meets_growth_threshold(current, previous, min_growth_pct),
    )
    monthly_signals = (
        ytd_totals.withColumn("previous", previous_year_value("to_date"))
        .dropna(subset="previous")
        .withColumn("signals", signals)
        .select(
            "year",
            F.posexplode("signals").alias("place", "signal"),
            F.element_at("signals", -1).alias("outcome"),
        )
    )
    counts = monthly_signals.groupBy(
        "year", (F.col("place") + 1).alias("through_month")
    ).agg(
        F.count_if("signal").alias("signalled"),
        F.count_if("outcome").alias("grown"),
        F.count_if(F.col("signal") & F.col("outcome")).alias("confirmed"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("confirmed", "signalled"),
            "recall": F.try_divide("confirmed", "grown"),
        }
    )
