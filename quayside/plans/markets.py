"""Reports on imports by state, product and country of origin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import magnitude_label
from quayside.operators import estimates, gold, markets
from quayside.plans.common import read_records, read_totals
from quayside.plans.layers import open_lake
from quayside.sources.lake import Lake


def state_totals(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rank states by import value per year, with totals in billions of USD and a short label."""
    return gold.rank_states(read_records(spark, data_dir, lake_dir)).select(
        "year",
        "state",
        gold.in_billions(),
        "position",
        magnitude_label(F.col("value_usd")).alias("label"),
    )


def top_products_with_rest(
    spark: SparkSession, data_dir: str, *, k: int = 10, lake_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` products per state and year, plus one row for the remainder so that shares sum to 1."""
    return markets.top_with_rest(read_totals(spark, data_dir, lake_dir), k)


def product_value_classes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Assign ABC classes to products per state and year: the top 80% of import value, the next 15% and the tail."""
    return markets.classify_abc(read_totals(spark, data_dir, lake_dir))


def partner_country_race(
    spark: SparkSession, data_dir: str, *, k: int = 10, lake_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` partner countries per state and year, with their shares and previous-year ranks."""
    return markets.rank_top_partners(read_records(spark, data_dir, lake_dir), k)


def origin_concentration(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Measure how concentrated each product's yearly imports are by country of origin."""
    return markets.compute_concentration(read_records(spark, data_dir, lake_dir))


def state_specialisation(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute location quotients: each product heading's share of a state's imports relative to its national share."""
    return markets.compute_location_quotients(read_records(spark, data_dir, lake_dir))


def import_cube(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store a cube of totals by year, state, country and chapter, including all subtotals, for dashboards.

    ``rolled_up`` is a bitmask of the aggregated dimensions (8, 4, 2 and 1, in that order), which
    distinguishes a subtotal from a null key.
    """
    return Lake(spark, lake_dir).store(
        "gold/import_cube", markets.build_cube(read_records(spark, data_dir, lake_dir))
    )


def expected_totals_fit(
    spark: SparkSession, data_dir: str, *, passes: int = 10, lake_dir: str | None = None
) -> DataFrame:
    """Compare each (year, state, product) total with its expected value from iterative proportional fitting.

    A high ``lift`` indicates a spike specific to that state, rather than nationwide growth in the product.
    """
    return markets.fit_to_margins(read_totals(spark, data_dir, lake_dir), passes)


def heavy_lanes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.002,
    lake_dir: str | None = None,
) -> DataFrame:
    """Find heavy-hitter lanes: (state, product, country) combinations with a large share of a year's import value."""
    return estimates.find_heavy_hitter_lanes(
        read_records(spark, data_dir, lake_dir), min_share
    )


def approx_distinct_lanes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate each state's distinct count of (product, country) pairs, per year and cumulatively.

    One small sketch is stored per state and year, and a year is only rescanned when its Silver partition changes.
    """
    sketches = open_lake(spark, data_dir, lake_dir).summary(
        "gold/lane_sketches", estimates.sketch_lanes
    )
    return estimates.estimate_distinct_lanes(sketches)


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the median and upper quantiles of record values per state and year, as a shipment size benchmark."""
    return estimates.estimate_quantiles(read_records(spark, data_dir, lake_dir))
