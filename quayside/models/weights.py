"""Imputation of missing weights from the reference price of similar goods.

A product's reference price per kilogram is the geometric mean over its records with a weight, which
is robust to a few data entry errors. A product with too few such records falls back to the most
specific parent level that has enough: its subheading, heading or chapter, or all goods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import LEVEL_DIGITS, code_prefixes, is_product_code
from quayside.functions.money import sum_or_zero
from quayside.operators.gold import PRODUCT_KEY
from quayside.operators.joins import join_on_keys
from quayside.session import materialize

MIN_RECORDS_WITH_WEIGHT = 5


def compute_reference_prices(
    totals: DataFrame, min_records: int = MIN_RECORDS_WITH_WEIGHT
) -> DataFrame:
    """Return ``usd_per_kg`` for each code in ``totals``, with the prefix length of the level used as ``basis_digits``."""
    sums = [F.sum(name).alias(name) for name in ("weighed_records", "log_price_sum")]
    valid_code = F.when(
        is_product_code(F.col("ncm_code")), F.col("ncm_code")
    ).otherwise("")
    levels = F.explode(code_prefixes(valid_code, [0, *LEVEL_DIGITS]))
    code_levels = totals.groupBy("ncm_code").agg(*sums).withColumn("level", levels)
    price = F.struct(
        F.length("level").alias("basis_digits"),
        F.exp(F.col("log_price_sum") / F.col("weighed_records")).alias("usd_per_kg"),
    )
    eligible_levels = (
        code_levels.groupBy("level")
        .agg(*sums)
        .filter(F.col("weighed_records") >= min_records)
    )
    candidates = code_levels.select("ncm_code", "level").join(eligible_levels, "level")
    return (
        candidates.groupBy("ncm_code")
        .agg(F.max(price).alias("narrowest"))
        .select("ncm_code", "narrowest.*")
    )


def estimate_weights(
    shipments: DataFrame, min_records: int = MIN_RECORDS_WITH_WEIGHT
) -> DataFrame:
    """Return the declared and estimated kilograms for each total that includes records without a weight."""
    has_weight = F.coalesce(F.col("kg_liquido") > 0, F.lit(False))
    totals = materialize(
        shipments.groupBy(*PRODUCT_KEY).agg(
            F.count_if(has_weight).alias("weighed_records"),
            F.sum(
                F.when(has_weight, F.ln(F.col("value_usd") / F.col("kg_liquido")))
            ).alias("log_price_sum"),
            sum_or_zero(F.col("kg_liquido"), has_weight).alias("declared_kg"),
            F.count_if(~has_weight).alias("unweighed_records"),
            sum_or_zero(F.col("value_usd"), ~has_weight).alias("unweighed_usd"),
        )
    )
    incomplete = totals.filter(F.col("unweighed_records") > 0)
    return join_on_keys(
        incomplete, compute_reference_prices(totals, min_records), ["ncm_code"], "left"
    ).select(
        *PRODUCT_KEY,
        "declared_kg",
        "unweighed_records",
        "unweighed_usd",
        (F.col("unweighed_usd") / F.col("usd_per_kg")).alias("estimated_kg"),
        "basis_digits",
    )
