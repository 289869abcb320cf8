"""Kaplan-Meier estimates of how long a state keeps importing a product from a country.

A spell is a run of consecutive years with imports. Averaging only completed spells would
underestimate duration, since the long ones are still ongoing (right-censored). Each spell is
therefore only counted as at risk in years where it is known whether it continued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.gold import SERIES_COLUMNS

_LANE_KEY = [*SERIES_COLUMNS, "country_code"]


def compute_survival_curves(
    records: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the spells at risk, spells ended and survival probability per state and ``age`` in years.

    Both boundary years must be complete. Spells active in ``first_year`` have an unknown age and are excluded.
    """
    year = F.col("year")
    lane_window = Window.partitionBy(*_LANE_KEY).orderBy("year")
    valid_records = records.dropna(subset=["ncm_code", "country_code"]).filter(
        year.between(first_year, last_year)
    )
    spell_years = (
        valid_records.select(*_LANE_KEY, "year")
        .distinct()
        .withColumns(
            {
                "starts": ~F.lag("year").over(lane_window).eqNullSafe(year - 1),
                "ends": ~F.lead("year").over(lane_window).eqNullSafe(year + 1),
            }
        )
        .withColumn(
            "start_year", F.max(F.when(F.col("starts"), year)).over(lane_window)
        )
    )
    risk_table = (
        spell_years.filter((F.col("start_year") > first_year) & (year < last_year))
        .groupBy("state", (year - F.col("start_year") + 1).alias("age"))
        .agg(
            F.count("*").alias("spells_at_risk"),
            F.count_if("ends").alias("spells_ended"),
        )
    )
    conditional_survival = 1 - F.col("spells_ended") / F.col("spells_at_risk")
    return risk_table.withColumn(
        "survival",
        F.product(conditional_survival).over(
            Window.partitionBy("state").orderBy("age")
        ),
    )
