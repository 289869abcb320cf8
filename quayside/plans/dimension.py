"""Jobs that keep the product dimension and Silver descriptions in sync with the nomenclature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import gold, nomenclature
from quayside.operators.gold import DEFAULT_STATE
from quayside.plans.common import read_products, read_records
from quayside.plans.layers import open_lake, refresh_gold
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ncm_snapshots")


def _read_latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return nomenclature.get_latest_products(_read_snapshots(spark, data_dir))


def upsert_dimension(lake: Lake, snapshot_df: DataFrame) -> DataFrame:
    """Upsert a snapshot into the product dimension and return each code with the action applied to it."""
    merged_df = lake.store(
        "reports/product_upsert",
        nomenclature.upsert_products(lake.products.read(), snapshot_df),
    )
    lake.products.replace(merged_df)
    return merged_df


def _upsert_latest_snapshot(lake: Lake, data_dir: str) -> DataFrame:
    if not lake.products.exists():
        lake.products.replace(read_products(lake.spark, data_dir))
    return upsert_dimension(lake, _read_latest_products(lake.spark, data_dir))


def update_descriptions(lake: Lake, products: DataFrame) -> DataFrame:
    """Rewrite the Silver year partitions whose descriptions differ from ``products`` and return the updates.

    Gold is refreshed first. A rerun detects pending work from Silver, so Silver must be written last.
    """
    outdated_df = nomenclature.find_outdated_descriptions(lake.silver.read(), products)
    updates_table = lake.partitioned_table(
        "reports/description_updates", outdated_df.schema
    )
    if years := updates_table.write(outdated_df.hint("rebalance", "year")):
        refreshed_df = nomenclature.refresh_descriptions(
            lake.silver.read(years), products
        )
        refresh_gold(lake, years, silver_rows=refreshed_df)
        lake.silver.replace(years, refreshed_df)
    return updates_table.read(years)


def product_dimension_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the latest nomenclature snapshot as a dimension with one row per eight-digit code.

    Duplicate codes would cause join fan-out, so they are merged and flagged, and the written table
    is checked for uniqueness.
    """
    column_mapping = {"ncm_code": "co_ncm", "ncm_description": "no_ncm_por"}
    snapshot_df = _read_latest_products(spark, data_dir).withColumnsRenamed(
        column_mapping
    )
    dimension_df = Lake(spark, lake_dir).store("nomenclature/newest_fetch", snapshot_df)
    if (
        duplicate := dimension_df.groupBy("co_ncm")
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"code {duplicate.co_ncm} is stored {duplicate['count']} times"
        )
    return dimension_df


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot into the dimension, retaining retired codes so old records keep their descriptions.

    If the lake has no dimension yet, it is initialized from the current nomenclature edition.
    """
    return _upsert_latest_snapshot(Lake(spark, lake_dir), data_dir)


def product_dimension_history(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write each product's description history across snapshots, with validity periods (SCD Type 2)."""
    history_df = nomenclature.build_description_history(
        _read_snapshots(spark, data_dir)
    )
    return Lake(spark, lake_dir).store("nomenclature/history", history_df)


def silver_redescribe(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Update Silver descriptions from the latest snapshot without reloading raw data.

    The snapshot is upserted into the dimension first, so later loads use the same descriptions.
    Returns the row count and USD value of the updated records by year and code.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    _upsert_latest_snapshot(lake, data_dir)
    return update_descriptions(lake, lake.products.read())


def descriptions_as_of(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Join monthly imports to point-in-time descriptions, preserving each code's historical meaning."""
    return nomenclature.join_descriptions_as_of(
        read_records(spark, data_dir, lake_dir), _read_snapshots(spark, data_dir)
    )


def repeated_code_inflation(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Measure how much joining to the latest snapshot without deduplication would inflate a state's Gold totals."""
    records_df = gold.filter_state(read_records(spark, data_dir, lake_dir), state)
    return nomenclature.compute_join_fanout(
        records_df, _read_latest_products(spark, data_dir)
    )
