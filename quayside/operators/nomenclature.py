"""Build the product dimension from a nomenclature edition or from stored snapshots.

An edition has ``codigo_ncm`` and ``descricao_ncm`` at every hierarchy level. ``snapshots`` has one JSON
``payload`` per entry and snapshot. ``products`` has ``ncm_code`` and ``ncm_description``, unique by code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.codes import normalize_code, is_product_code
from quayside.functions.documents import extract_json, is_json_object
from quayside.functions.periods import month_index, utc_date
from quayside.operators import gold
from quayside.operators.joins import join_lookup


def filter_leaf_codes(edition: DataFrame) -> DataFrame:
    """Keep only product-level entries. Shorter codes are headings, so they are never padded."""
    return edition.filter(is_product_code(F.col("codigo_ncm")))


def load_product_dimension(edition: DataFrame) -> DataFrame:
    return filter_leaf_codes(edition).select(
        F.col("codigo_ncm").alias("ncm_code"),
        F.col("descricao_ncm").alias("ncm_description"),
    )


def newest_fetch(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(
        F.col("fetched_at") == snapshots.agg(F.max("fetched_at")).scalar()
    )


def parse_snapshot_products(snapshots: DataFrame) -> DataFrame:
    """Parse the payloads and deduplicate to one row per snapshot and product code.

    The lexicographically greatest description is kept, and ``conflicting`` flags duplicates with
    different descriptions. Malformed payloads and headings are skipped.
    """
    entries = snapshots.filter(is_json_object(F.col("payload"))).select(
        "fetched_at",
        F.inline(F.array(extract_json(F.col("payload"), schemas.NCM_CODES))),
    )
    product_entries = filter_leaf_codes(
        entries.withColumn("codigo_ncm", normalize_code(F.col("codigo_ncm")))
    )
    return product_entries.groupBy(
        "fetched_at", F.col("codigo_ncm").alias("ncm_code")
    ).agg(
        F.max("descricao_ncm").alias("ncm_description"),
        F.count("*").alias("entry_count"),
        F.coalesce(
            F.min("descricao_ncm") != F.max("descricao_ncm"), F.lit(False)
        ).alias("conflicting"),
    )


def get_latest_products(snapshots: DataFrame) -> DataFrame:
    return parse_snapshot_products(newest_fetch(snapshots)).drop("fetched_at")


def upsert_products(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the product dimension, recording the ``action`` applied to each code.

    Codes missing from ``updates`` are retained, and a null description never overwrites an existing one.
    """
    old = existing.select("ncm_code", F.struct("ncm_description").alias("old"))
    new = updates.select("ncm_code", F.struct("ncm_description").alias("new"))
    description = F.coalesce("new.ncm_description", "old.ncm_description")
    return old.join(new, "ncm_code", "full").select(
        "ncm_code",
        description.alias("ncm_description"),
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "retained")
        .when(description.eqNullSafe(F.col("old.ncm_description")), "unchanged")
        .otherwise("updated")
        .alias("action"),
    )


def build_description_history(snapshots: DataFrame) -> DataFrame:
    """Build each code's SCD Type 2 history: one version per run of consecutive snapshots with the same description."""
    fetch_times = snapshots.select("fetched_at").distinct()
    fetch_times = fetch_times.withColumn(
        "next_fetch", F.lead("fetched_at").over(Window.orderBy("fetched_at"))
    )
    product_window = Window.partitionBy("ncm_code").orderBy("fetched_at")
    is_same_version = F.lag("next_fetch").over(product_window).eqNullSafe(
        F.col("fetched_at")
    ) & (
        F.lag("ncm_description")
        .over(product_window)
        .eqNullSafe(F.col("ncm_description"))
    )
    return (
        parse_snapshot_products(snapshots)
        .join(fetch_times, "fetched_at")
        .withColumn("starts", ~is_same_version)
        .withColumn("version", F.count_if("starts").over(product_window).cast("int"))
        .groupBy("ncm_code", "version", "ncm_description")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max_by("next_fetch", "fetched_at").alias("valid_to"),
        )
    )


def join_descriptions_as_of(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return monthly totals per product with the latest description fetched as of month end.

    Totals and snapshots are unioned and forward-filled per code, so each total matches at most one snapshot.
    """
    totals = gold.sum_dollars(
        gold.filter_valid_months(records), "year", "month", "ncm_code"
    ).withColumn("at", month_index(F.col("year"), F.col("month")))
    fetch_date = utc_date(F.col("fetched_at"))
    descriptions = parse_snapshot_products(snapshots).select(
        "ncm_code",
        month_index(F.year(fetch_date), F.month(fetch_date)).alias("at"),
        F.struct(F.col("fetched_at").alias("described_at"), "ncm_description").alias(
            "wording"
        ),
    )
    product_window = Window.partitionBy("ncm_code").orderBy(
        "at", F.asc_nulls_last("wording.described_at")
    )
    latest_description = F.last("wording", ignorenulls=True).over(
        product_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        totals.unionByName(descriptions, allowMissingColumns=True)
        .withColumn("known", latest_description)
        .filter(F.col("value_usd").isNotNull())
        .select("year", "month", "ncm_code", "value_usd", "known.*")
    )


def _select_new_descriptions(products: DataFrame) -> DataFrame:
    return products.select(
        "ncm_code", F.col("ncm_description").alias("new_description")
    ).dropna()


def find_outdated_descriptions(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Count Silver rows whose description differs from the one in ``products``, by year and code."""
    return (
        gold.sum_and_count(
            silver,
            "year",
            "ncm_code",
            F.col("ncm_description").alias("old_description"),
        )
        .join(_select_new_descriptions(products), "ncm_code")
        .filter(~F.col("new_description").eqNullSafe(F.col("old_description")))
        .withColumnRenamed("record_count", "row_count")
        .select(
            "year",
            "ncm_code",
            "old_description",
            "new_description",
            "row_count",
            "value_usd",
        )
    )


def refresh_descriptions(silver: DataFrame, products: DataFrame) -> DataFrame:
    """Update Silver descriptions from ``products``, keeping the existing value where it has none."""
    joined = join_lookup(silver, _select_new_descriptions(products), "ncm_code")
    return joined.withColumn(
        "ncm_description", F.coalesce("new_description", "ncm_description")
    ).select(silver.columns)


def compute_join_fanout(records: DataFrame, snapshot_products: DataFrame) -> DataFrame:
    """Compare true yearly product totals with those inflated by joining to a snapshot with duplicate codes.

    The join would count a record once per entry, so totals are multiplied by the entry count instead.
    """
    totals = (
        gold.sum_dollars(records, "year", "ncm_code")
        .join(snapshot_products, "ncm_code", "left")
        .fillna(0, "entry_count")
    )
    return totals.select(
        "year",
        "ncm_code",
        "entry_count",
        "ncm_description",
        (gold.in_millions() * F.greatest("entry_count", F.lit(1))).alias("total_usd"),
        gold.in_millions("true_total_usd"),
    )
