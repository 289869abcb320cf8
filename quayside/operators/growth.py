"""Comparing yearly totals with the year before.

"The year before" is always the previous calendar year. A series with a gap has no previous value
after the gap, rather than an older one. A series has one row per year, so its window is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import growth_pct, sum_or_zero
from quayside.operators import gold
from quayside.operators.gold import (
    PRODUCT_KEY,
    SERIES_COLUMNS,
    SERIES_KEY,
    STATE_YEAR_KEY,
)
from quayside.operators.joins import join_on_keys
from quayside.operators.ranking import order_by_value_desc, top_k


def previous_year_value(
    column: str, series_keys: Sequence[str] = SERIES_COLUMNS
) -> Column:
    """Return the value of ``column`` in the same series exactly one year earlier, or null."""
    series_window = Window.partitionBy(*series_keys).orderBy("year")
    return F.when(
        F.lag("year").over(series_window) == F.col("year") - 1,
        F.lag(column).over(series_window),
    )


def with_growth(totals: DataFrame) -> DataFrame:
    """Add ``previous_usd`` in dollars and ``growth_pct``."""
    with_previous = totals.withColumn("previous_usd", previous_year_value("value_usd"))
    return with_previous.withColumn(
        "growth_pct", growth_pct(F.col("value_usd"), F.col("previous_usd"))
    )


def with_rank_history(totals: DataFrame) -> DataFrame:
    """Add growth, ``product_rank`` and ``previous_rank``, ranking across all products in the state."""
    return with_growth(gold.rank_products(totals)).withColumn(
        "previous_rank", previous_year_value("product_rank")
    )


def _duplicate_into_next_year(df: DataFrame) -> DataFrame:
    """Emit each row twice: once in its own year, and once in the next year with ``is_previous`` set."""
    duplicated = df.withColumn(
        "is_previous", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    return duplicated.withColumn(
        "year", F.col("year") + F.col("is_previous").cast("int")
    )


def sum_current_and_previous(
    value_col: str = "value_usd", previous_col: str = "previous_usd"
) -> list[Column]:
    """Return the current-year and previous-year sums of ``value_col``, split by ``is_previous``."""
    return [
        sum_or_zero(F.col(value_col), ~F.col("is_previous")).alias(value_col),
        sum_or_zero(F.col(value_col), F.col("is_previous")).alias(previous_col),
    ]


def align_with_previous_year(
    totals: DataFrame,
    keys: Sequence[str],
    value_col: str = "value_usd",
    previous_col: str = "previous_usd",
) -> DataFrame:
    """Sum ``value_col`` by year and key, with the previous year's sum. A key missing from one year gets 0 there."""
    return (
        _duplicate_into_next_year(totals)
        .groupBy("year", *keys)
        .agg(*sum_current_and_previous(value_col, previous_col))
    )


def find_growth_contributors(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by USD gain and the top ``k`` by USD loss for each state and year."""
    state_totals = (
        align_with_previous_year(totals, ["state"])
        .filter((F.col("value_usd") > 0) & (F.col("previous_usd") > 0))
        .select(*STATE_YEAR_KEY, F.col("previous_usd").alias("state_previous_usd"))
    )
    change = F.col("change_usd")
    changes = (
        align_with_previous_year(totals, SERIES_KEY)
        .withColumn("change_usd", F.col("value_usd") - F.col("previous_usd"))
        .filter(change != 0)
        .withColumns(
            {
                "direction": F.when(change > 0, "gain").otherwise("loss"),
                "size": F.abs(change),
            }
        )
    )
    top_changes = top_k(
        changes,
        [*STATE_YEAR_KEY, "direction"],
        order_by_value_desc("size", "ncm_code"),
        k,
    )
    return join_on_keys(top_changes, state_totals, STATE_YEAR_KEY).select(
        *STATE_YEAR_KEY,
        "direction",
        "position",
        "ncm_code",
        "change_usd",
        (change * 100.0 / F.col("state_previous_usd")).alias("contribution_pct"),
    )


def count_turnover(totals: DataFrame) -> DataFrame:
    """Count new, kept, returning and dropped products for each state and year."""
    series_window = Window.partitionBy(*SERIES_COLUMNS).orderBy("year")
    last_seen = F.lag("year").over(series_window)
    next_seen = F.lead("year").over(series_window)
    entry_status = (
        F.when(last_seen.isNull(), "new")
        .when(last_seen == F.col("year") - 1, "kept")
        .otherwise("returning")
    )
    exit_status = F.when(~next_seen.eqNullSafe(F.col("year") + 1), "dropped")
    transitions = _duplicate_into_next_year(
        totals.withColumns({"arrival": entry_status, "departure": exit_status})
    )

    status = F.when(F.col("is_previous"), F.col("departure")).otherwise(
        F.col("arrival")
    )
    turnover = transitions.groupBy(*STATE_YEAR_KEY).agg(
        *(
            F.count_if(status == label).alias(f"{label}_products")
            for label in ("new", "kept", "returning", "dropped")
        ),
        *(
            sum_or_zero(F.col("value_usd"), status == label).alias(f"{label}_usd")
            for label in ("new", "dropped")
        ),
    )
    return turnover.filter(
        F.greatest("new_products", "kept_products", "returning_products") > 0
    )


def find_growth_streaks(totals: DataFrame, min_increases: int = 3) -> DataFrame:
    """Find every maximal streak of at least ``min_increases`` consecutive yearly increases in a series."""
    is_increase = F.coalesce(
        F.col("value_usd") > previous_year_value("value_usd"), F.lit(False)
    )
    streak_id = F.count_if(~F.col("rose")).over(
        Window.partitionBy(*SERIES_COLUMNS).orderBy("year")
    )
    streaks = (
        totals.withColumn("rose", is_increase)
        .withColumn("run", streak_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("year").alias("base_year"),
            F.max("year").alias("last_year"),
            F.count_if("rose").cast("int").alias("rises"),
            F.min("value_usd").alias("base_usd"),
            F.max("value_usd").alias("last_usd"),
        )
    )
    yearly_factor = F.pow(F.col("last_usd") / F.col("base_usd"), 1 / F.col("rises"))
    return (
        streaks.filter(F.col("rises") >= min_increases)
        .withColumn("yearly_factor", yearly_factor)
        .drop("run")
    )


def compute_unit_prices(shipments: DataFrame) -> DataFrame:
    """Compute ``value`` (USD), ``volume`` (kg) and ``price`` per ``PRODUCT_KEY`` from records with positive weight."""
    return (
        shipments.filter(F.col("kg_liquido") > 0)
        .groupBy(*PRODUCT_KEY)
        .agg(F.sum("value_usd").alias("value"), F.sum("kg_liquido").alias("volume"))
        .withColumn("price", F.col("value") / F.col("volume"))
    )


def decompose_price_volume(shipments: DataFrame) -> DataFrame:
    """Decompose each total's year-over-year growth into a volume factor times a price factor."""
    unit_prices = compute_unit_prices(shipments)
    factors = (
        (F.col(name) / previous_year_value(name)).alias(f"{name}_factor")
        for name in ("value", "volume", "price")
    )
    return unit_prices.select(
        *PRODUCT_KEY, F.col("price").alias("usd_per_kg"), *factors
    ).dropna(subset="value_factor")


def compute_mix_shifts(records: DataFrame, dimension: str) -> DataFrame:
    """Measure the year-over-year shift in each product's USD distribution across the ``dimension`` column.

    ``moved_share`` is 0 for identical distributions and 1 for disjoint ones. Share gains and losses
    cancel out, so summing the gains is enough. ``gainer`` is the dimension value that gained the most share.
    """
    product_year_window = Window.partitionBy("ncm_code", "year")
    previous_year_window = (
        Window.partitionBy("ncm_code").orderBy("year").rangeBetween(-1, -1)
    )
    shares = (
        gold.sum_dollars(records, "ncm_code", "year", dimension)
        .repartition("ncm_code")
        .withColumn(
            "share", F.col("value_usd") / F.sum("value_usd").over(product_year_window)
        )
        .withColumn("previous_usd", F.sum("value_usd").over(previous_year_window))
        .withColumn(
            "previous_share",
            F.coalesce(
                previous_year_value("share", ["ncm_code", dimension]), F.lit(0.0)
            ),
        )
    )
    gain = F.col("share") - F.col("previous_share")
    gain_sort_key = F.struct(
        -gain,
        F.col(dimension).isNull(),
        F.col(dimension).alias("part"),
        "share",
        "previous_share",
    )
    grouped_shares = shares.dropna(subset="previous_usd").groupBy(
        "year", "ncm_code", "previous_usd"
    )
    return grouped_shares.agg(
        F.sum("value_usd").alias("value_usd"),
        F.sum(F.greatest(gain, F.lit(0.0))).alias("moved_share"),
        F.min(gain_sort_key).alias("best"),
    ).select(
        "year",
        "ncm_code",
        "value_usd",
        "previous_usd",
        "moved_share",
        F.col("best.part").alias("gainer"),
        F.col("best.share").alias("gainer_share"),
        F.col("best.previous_share").alias("gainer_previous_share"),
    )


def fit_exponential_trends(
    totals: DataFrame, last_year: int, min_years: int = 4
) -> DataFrame:
    """Fit a log-linear least-squares trend to each series and extrapolate to the year after ``last_year``."""
    log_usd = F.ln("value_usd")
    year_offset = F.col("year") - (last_year + 1.0)
    trends = (
        totals.filter(F.col("year") <= last_year)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.exp(F.regr_slope(log_usd, year_offset)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_usd, year_offset)).alias(
                f"trend_{last_year + 1}_usd"
            ),
        )
    )
    return trends.filter(F.col("year_count") >= min_years)


def rank_year_to_date(records: DataFrame) -> DataFrame:
    """Rank the latest year's products by year-to-date value and compare with the same months a year earlier.

    The latest month is looked up first, so that the main scan can skip all other years.
    """
    valid_records = gold.filter_valid_months(records)
    latest_period = (
        valid_records.groupBy("year")
        .agg(F.max("month"))
        .orderBy(F.desc("year"))
        .first()
    )
    year, through_month = latest_period or (0, 0)
    ytd_records = valid_records.filter(
        F.col("year").between(year - 1, year) & (F.col("month") <= through_month)
    )
    ranked = with_rank_history(gold.sum_dollars(ytd_records, *PRODUCT_KEY))
    return gold.filter_year(ranked, year).withColumn(
        "through_month", F.lit(through_month)
    )
