"""Statistical checks for feeds whose records are individually valid but anomalous in aggregate."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import extract_chapter
from quayside.operators.growth import align_with_previous_year
from quayside.operators.joins import join_on_keys

# Benford's law: the expected first-digit distribution of amounts that span several orders of magnitude.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Flag a group only if it fails the chi-square test at the 1% level and exceeds the effect size threshold,
# since even trivial deviations are significant in very large groups. Groups too small to test get a null flag.
MIN_SCREENED_RECORDS = 110
CHI_SQUARE_LIMIT = 20.09
MEAN_DEVIATION_LIMIT = 0.015


def screen_first_digits(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Test each group's first digits against Benford's law and compute its share of values divisible by 1,000."""
    first_digit = F.substring(F.col("value_usd").cast("string"), 1, 1)
    shares = records.groupBy(*group_cols).agg(
        F.count("*").alias("record_count"),
        (F.count_if(F.col("value_usd") % 1000 == 0) / F.count("*")).alias(
            "whole_thousands_share"
        ),
        F.array(
            *(
                F.count_if(first_digit == str(digit)) / F.count("*")
                for digit in BENFORD_PROBABILITIES
            )
        ).alias("seen"),
    )
    residuals = [
        (F.col("seen")[digit - 1] - expected, expected)
        for digit, expected in BENFORD_PROBABILITIES.items()
    ]
    test_stats = shares.withColumns(
        {
            "chi_square": F.col("record_count")
            * sum(residual * residual / expected for residual, expected in residuals),
            "mean_deviation": sum(F.abs(residual) for residual, _ in residuals)
            / len(residuals),
        }
    )
    is_anomalous = (F.col("chi_square") > CHI_SQUARE_LIMIT) & (
        F.col("mean_deviation") > MEAN_DEVIATION_LIMIT
    )
    return test_stats.withColumn(
        "departs", F.when(F.col("record_count") >= MIN_SCREENED_RECORDS, is_anomalous)
    ).drop("seen")


def _drift_features() -> dict[str, Column]:
    return {
        "state": F.col("state"),
        "country": F.col("country_code"),
        "transport": F.col("co_via"),
        "office": F.col("co_urf"),
        "chapter": extract_chapter(F.col("ncm_code")),
        "value_digits": F.length(F.col("value_usd").cast("string")).cast("string"),
    }


def compute_drift(shipments: DataFrame) -> DataFrame:
    """Compute year-over-year distribution drift for state, country of origin and other features.

    ``divergence`` is the Jensen-Shannon divergence in bits: 0 for identical distributions, and 1 if the two
    years have no value in common. ``mover`` is the value whose share of the records changed most.
    """
    features = (
        F.struct(F.lit(name).alias("trait"), value.alias("value"))
        for name, value in _drift_features().items()
    )
    counts = (
        shipments.select("year", F.inline(F.array(*features)))
        .groupBy("year", "trait", "value")
        .count()
    )
    aligned_counts = align_with_previous_year(
        counts, ["trait", "value"], "count", "previous_count"
    )
    yearly_totals = (
        aligned_counts.groupBy("year", "trait")
        .agg(
            F.sum("count").alias("year_count"),
            F.sum("previous_count").alias("previous_year_count"),
        )
        .filter(F.least("year_count", "previous_year_count") > 0)
    )
    current = F.col("count") / F.col("year_count")
    previous = F.col("previous_count") / F.col("previous_year_count")
    kl_terms = (
        F.coalesce(share * F.log2(2 * share / (current + previous)), F.lit(0.0))
        for share in (current, previous)
    )
    mover_sort_key = F.struct(
        -F.abs(current - previous),
        F.col("value").isNull(),
        "value",
        (current - previous).alias("change"),
    )
    return (
        join_on_keys(aligned_counts, yearly_totals, ["year", "trait"])
        .groupBy("year", "trait")
        .agg(
            F.sum(sum(kl_terms) / 2).alias("divergence"),
            F.count_if(F.col("previous_count") == 0).alias("new_values"),
            F.count_if(F.col("count") == 0).alias("vanished_values"),
            F.min(mover_sort_key)["value"].alias("mover"),
            F.min(mover_sort_key)["change"].alias("mover_share_change"),
        )
    )
