"""Bounded-size summaries and samples for queries that don't need every record."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators import gold
from quayside.operators.gold import STATE_YEAR_KEY
from quayside.operators.joins import join_lookup
from quayside.operators.ranking import top_k
from quayside.session import materialize

# 2^14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_LOG_REGISTERS = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# Oversampling factor: the expected number of candidates that reach the sort, as a multiple of the sample size.
TICKET_MARGIN = 8


def sketch_lanes(records: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the product-country pairs for each state and year."""
    valid_records = records.dropna(subset=["ncm_code", "country_code"])
    sketch = F.hll_sketch_agg(
        F.xxhash64("ncm_code", "country_code"), SKETCH_LOG_REGISTERS
    )
    return valid_records.groupBy(*STATE_YEAR_KEY).agg(sketch.alias("sketch"))


def estimate_distinct_lanes(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct pairs. Sketches are merged because distinct counts aren't additive."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("state").orderBy("year")
    )
    return sketches.select(
        "state",
        "year",
        F.hll_sketch_estimate("sketch").alias("lanes"),
        F.hll_sketch_estimate(cumulative_sketch).alias("lanes_to_date"),
    )


def estimate_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of record values per state and year, using mergeable summaries."""
    summaries = records.groupBy(*STATE_YEAR_KEY).agg(
        F.count("*").alias("record_count"),
        F.max("value_usd").alias("max_usd"),
        F.percentile_approx(
            "value_usd", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = {
        f"p{percent}_usd": F.col("quantiles")[i]
        for i, percent in enumerate(percentiles)
    }
    return summaries.withColumns(quantile_cols).drop("quantiles")


def find_heavy_hitter_lanes(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the lanes (state, product and country) with at least ``min_share`` of a year's import value.

    At most ``1 / min_share`` lanes can meet the threshold, so only that many per year are compared with
    the yearly total. Their sums are exact.
    """
    lane_totals = gold.sum_dollars(records, *gold.PRODUCT_KEY, "country_code")
    yearly_totals = lane_totals.groupBy("year").agg(
        F.sum("value_usd").alias("year_usd")
    )
    candidates = top_k(
        lane_totals, ["year"], [F.desc("value_usd")], math.ceil(1 / min_share)
    )
    threshold_usd = F.col("year_usd") * F.lit(min_share).cast("decimal(13,12)")
    heavy_hitters = candidates.join(yearly_totals, "year").filter(
        F.col("value_usd") >= threshold_usd
    )
    return heavy_hitters.select(
        *gold.PRODUCT_KEY,
        "country_code",
        F.col("value_usd").alias("estimated_usd"),
        "year_usd",
    )


def stratified_sample(
    records: DataFrame, id_cols: Sequence[Column | str], size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` records per state and year, uniformly without replacement, and add sampling weights.

    Each record's sort key is a hash of the seed and ``id_cols``, which must distinguish duplicate records.
    Unlike a random number, the hash is independent of partitioning and task retries. The records with
    the lowest hashes are selected. Only those below a threshold are sorted, and if that leaves a
    stratum with too few rows, sampling is retried with a higher threshold.
    """
    strata = materialize(
        records.groupBy(*STATE_YEAR_KEY).agg(F.count("*").alias("stratum_rows"))
    )
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 11) / float(
        1 << 53
    )
    hashed = join_lookup(
        records.withColumn("ticket", sort_key),
        strata,
        STATE_YEAR_KEY,
        check_unique=False,
        null_keys_match=True,
    )

    stratum_sample_size = F.least("stratum_rows", F.lit(size))
    target_count = strata.agg(F.sum(stratum_sample_size)).first()[0] or 0
    expected_candidates = float(size)
    while True:
        expected_candidates *= TICKET_MARGIN
        candidates = hashed.filter(
            F.col("ticket") * F.col("stratum_rows") < expected_candidates
        )
        sample = materialize(top_k(candidates, STATE_YEAR_KEY, [F.asc("ticket")], size))
        if sample.count() == target_count:
            weighted = sample.withColumn(
                "weight", F.col("stratum_rows") / stratum_sample_size
            )
            return weighted.withColumnRenamed("position", "draw").drop("ticket")
