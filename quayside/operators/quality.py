"""Data quality checks for raw records and downstream layers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import is_product_code
from quayside.functions.money import MILLION, scale_units, sum_or_zero
from quayside.functions.periods import is_calendar_month
from quayside.functions.text import is_full_match
from quayside.operators import gold

# A task needs about 400 bytes for each distinct record that it counts.
RECORDS_PER_TASK = 1_000_000
_SAMPLES_PER_TASK = 100


def _column_format_checks() -> dict[str, Column]:
    return {
        "co_mes": is_calendar_month(F.col("co_mes")),
        "co_ncm": is_product_code(F.col("co_ncm")),
        "co_pais": is_full_match(F.col("co_pais"), "[0-9]{3}"),
        "sg_uf_ncm": is_full_match(F.col("sg_uf_ncm"), "[A-Z]{2}"),
        "vl_fob": F.col("vl_fob") > 0,
    }


def profile_columns(raw: DataFrame) -> DataFrame:
    """Count null, distinct and invalid values per year and column.

    All columns are counted in a single pass, and each format check runs once per distinct value.
    """
    checks = _column_format_checks()
    column_name = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in checks))
    value_counts = raw.groupingSets(
        [["co_ano", name] for name in checks], "co_ano", *checks
    ).agg(column_name.alias("column_name"), F.count("*").alias("rows"))
    is_valid = F.coalesce(*checks.values())
    return value_counts.groupBy(F.col("co_ano").alias("year"), "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.col("rows"), is_valid.isNull()).alias("null_count"),
        F.count(is_valid).alias("distinct_count"),
        sum_or_zero(F.col("rows"), ~is_valid).alias("invalid_count"),
    )


def _find_hot_keys(df: DataFrame, key: Column, rows_per_task: int) -> list:
    """Return keys estimated, by sampling, to exceed half of ``rows_per_task``: at most about two keys per task."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts = df.sample(fraction, seed=0).groupBy(key).count()
    return [
        row[0]
        for row in sample_counts.filter(
            F.col("count") > fraction * rows_per_task / 2
        ).collect()
    ]


def _count_occurrences(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def find_duplicates(
    raw: DataFrame, records_per_task: int = RECORDS_PER_TASK
) -> DataFrame:
    """Return duplicated records and the USD value their extra copies add to Silver.

    Most records are unique, so map-side aggregation would hold a task's entire input in memory.
    Records are therefore repartitioned first, with the partition count scaled to the row count. Only hot keys,
    which would skew a partition, are aggregated map-side. Both paths give exact counts over all columns.
    """
    num_partitions = max(
        raw.sparkSession.sparkContext.defaultParallelism,
        math.ceil(raw.count() / records_per_task),
    )
    row_hash = F.xxhash64(*raw.columns)
    is_hot_key = row_hash.isin(_find_hot_keys(raw, row_hash, records_per_task))
    repartitioned = raw.filter(~is_hot_key).repartition(num_partitions, *raw.columns)
    duplicates = (
        _count_occurrences(repartitioned)
        .union(_count_occurrences(raw.filter(is_hot_key)))
        .filter(F.col("copies") > 1)
    )
    return duplicates.withColumn(
        "surplus_usd", (F.col("copies") - 1) * F.greatest("vl_fob", F.lit(0))
    )


def find_month_gaps(records: DataFrame) -> DataFrame:
    """List the missing months per year and state, up to the year's last month with data.

    A state with no records for an entire year must still be reported, so each state is expanded
    against a calendar array with one element per year.
    """
    observed_months = (
        gold.filter_valid_months(records)
        .groupBy(*gold.STATE_YEAR_KEY)
        .agg(F.collect_set("month").alias("months"))
    )
    years = observed_months.groupBy("year").agg(
        F.max(F.array_max("months")).alias("last_month")
    )
    calendar = years.agg(F.collect_list(F.struct("year", "last_month"))).scalar()
    months_by_year = F.map_from_entries(F.collect_list(F.struct("year", "months")))
    states = observed_months.groupBy("state").agg(months_by_year.alias("by_year"))

    months = F.coalesce(
        F.try_element_at("by_year", F.col("year")), F.array().cast("array<int>")
    )
    return states.select("state", "by_year", F.inline(calendar)).select(
        *gold.STATE_YEAR_KEY,
        "last_month",
        (F.col("last_month") < 12).alias("partial_year"),
        F.size(months).alias("months_present"),
        F.array_join(
            F.array_except(F.sequence(F.lit(1), "last_month"), months), ","
        ).alias("missing_months"),
    )


def compare_totals(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count missing, surplus and stale (different value or description) products in ``actual`` per year and state.

    Actual rows are weighted +1 and expected rows -1, so versions of a total present on both sides cancel out.
    """
    version_cols = [*gold.PRODUCT_KEY, "ncm_description", "value_usd"]
    weighted = actual.select(*version_cols, F.lit(1).alias("excess")).union(
        expected.select(*version_cols, F.lit(-1))
    )
    versions = weighted.groupBy(*version_cols).agg(F.sum("excess").alias("excess"))
    products = versions.groupBy(*gold.PRODUCT_KEY).agg(
        F.sum("excess").alias("excess"), F.count("*").alias("versions")
    )
    excess = F.col("excess")
    mismatch_checks = {
        "missing_products": excess < 0,
        "surplus_products": excess > 0,
        "stale_products": (excess == 0) & (F.col("versions") > 1),
    }
    counts = products.groupBy(*gold.STATE_YEAR_KEY).agg(
        *(F.count_if(check).alias(name) for name, check in mismatch_checks.items())
    )
    return counts.withColumn("differs", F.greatest(*mismatch_checks) > 0)


def reconcile(
    raw: DataFrame,
    silver: DataFrame,
    gold_df: DataFrame,
    state: str = gold.DEFAULT_STATE,
) -> DataFrame:
    """Reconcile yearly row counts and USD totals across Bronze, Silver and Gold, flagging matches as ``balanced``."""
    value = F.col("vl_fob")
    bronze_stats = raw.groupBy(F.col("co_ano").alias("year")).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(value.isNull()).alias("null_value_rows"),
        F.count_if(value <= 0).alias("nonpositive_rows"),
        sum_or_zero(value, value > 0).alias("bronze_usd"),
    )
    silver_stats = silver.groupBy("year").agg(
        F.count("*").alias("silver_rows"),
        F.sum("value_usd").alias("silver_usd"),
        F.count_if(F.col("ncm_description").isNull()).alias("undescribed_rows"),
        sum_or_zero(F.col("value_usd"), ~F.col("state").eqNullSafe(state)).alias(
            "other_states_usd"
        ),
    )
    gold_stats = gold_df.groupBy("year").agg(
        F.count("*").alias("gold_rows"), F.sum("value_usd").alias("gold_usd")
    )
    layer_stats = (
        bronze_stats.join(silver_stats, "year", "full")
        .join(gold_stats, "year", "full")
        .fillna(0)
    )

    row_counts_match = F.col("null_value_rows") + F.col("nonpositive_rows") + F.col(
        "silver_rows"
    ) == F.col("bronze_rows")
    usd_totals_match = (F.col("silver_usd") == F.col("bronze_usd")) & (
        F.col("gold_usd") + F.col("other_states_usd") == F.col("silver_usd")
    )
    return layer_stats.select(
        "year",
        "bronze_rows",
        "null_value_rows",
        "nonpositive_rows",
        "silver_rows",
        "silver_usd",
        "undescribed_rows",
        "gold_rows",
        scale_units(F.col("gold_usd"), MILLION).alias("gold_usd_millions"),
        "other_states_usd",
        (row_counts_match & usd_totals_match).alias("balanced"),
    )
