"""Input table readers shared by most jobs."""

from __future__ import annotations

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import gold, nomenclature, revisions, roster, silver
from quayside.operators.deliveries import select_valid_records
from quayside.sources.delimited import union_years
from quayside.sources.inputs import read_input
from quayside.sources.lake import Lake
from quayside.sources.year_log import FILE, PLAIN_FILE, RECORDS, REVISION, YearLogEntry

log = logging.getLogger(__name__)

# The first published year, and the last one for which all twelve months are published.
FIRST_YEAR = 2015
LAST_COMPLETE_YEAR = 2025


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "import_records")


def read_records(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read import records with a positive value, using the Silver column names.

    Reads the Silver table if it has data, so reports reflect the files and revisions loaded into
    it. Otherwise falls back to the original publications in ``data_dir``.
    """
    if lake_dir is not None:
        silver_table = Lake(spark, lake_dir).silver
        if silver_table.years():
            return silver_table.read().select(*silver.SILVER_COLUMN_MAPPING.values())
        log.warning(
            "%s has no Silver; reading the import records of %s", lake_dir, data_dir
        )
    return silver.clean_records(read_raw(spark, data_dir))


def read_shipments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read import records with the columns Silver drops: transport mode, customs office and net weight.

    Uses the original publications, except for years with a revision loaded into the lake. The lake
    does not store these columns for years loaded from a file.
    """
    raw_df = read_raw(spark, data_dir)
    if lake_dir is not None and (
        loaded_revisions := Lake(spark, lake_dir).year_log.versions(REVISION)
    ):
        raw_df = revisions.apply_revisions(
            raw_df, read_revisions(spark, data_dir), loaded_revisions
        )
    return silver.clean_records(raw_df, keep=["co_via", "co_urf", "kg_liquido"])


def read_loaded_publications(lake: Lake, data_dir: str) -> DataFrame:
    """Read the raw records of the publication currently loaded into Silver for each year."""
    versions_by_source = defaultdict(dict)
    for year, entry in (
        dict.fromkeys(lake.silver.years(), YearLogEntry(RECORDS)) | lake.year_log.read()
    ).items():
        versions_by_source[entry.source][year] = entry.version
    source_dfs = [
        select_valid_records(
            lake.parsed_deliveries.read(versions_by_source[FILE].values())
        ),
        select_valid_records(
            lake.parsed_plain_files.read(versions_by_source[PLAIN_FILE].values())
        ),
    ]
    if versions_by_source[RECORDS]:
        source_dfs.append(
            read_raw(lake.spark, data_dir).filter(
                F.col("co_ano").isin(list(versions_by_source[RECORDS]))
            )
        )
    if versions_by_source[REVISION]:
        source_dfs.append(
            revisions.select_revisions(
                read_revisions(lake.spark, data_dir), versions_by_source[REVISION]
            )
        )
    return union_years(*(df.select(*schemas.BRONZE.names) for df in source_dfs))


def read_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the total import value in USD by year, state and product."""
    return gold.sum_dollars(read_records(spark, data_dir, lake_dir), *gold.PRODUCT_KEY)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "import_revisions")


def read_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ncm_codes")


def read_products(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read the product dimension from the lake, falling back to the current nomenclature edition."""
    if (
        lake_dir is not None
        and (products_table := Lake(spark, lake_dir).products).exists()
    ):
        return products_table.read()
    return nomenclature.load_product_dimension(read_edition(spark, data_dir))


def read_products_for_lake(lake: Lake, data_dir: str) -> DataFrame:
    """Read the product dimension used to enrich records loaded into ``lake``."""
    return read_products(lake.spark, data_dir, lake.root)


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the deliveries and their raw lines."""
    return read_input(spark, data_dir, "deliveries"), read_input(
        spark, data_dir, "delivery_lines"
    )


def read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, parse and validate the saved roster responses."""
    return roster.parse_rosters(read_input(spark, data_dir, "roster_responses"))
