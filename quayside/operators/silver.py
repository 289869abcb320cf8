"""Transform raw import records to Silver: filter to positive values, rename columns and add product descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators.joins import join_lookup

SILVER_COLUMN_MAPPING = {
    "co_ano": "year",
    "co_mes": "month",
    "sg_uf_ncm": "state",
    "co_pais": "country_code",
    "vl_fob": "value_usd",
    "co_ncm": "ncm_code",
}


def filter_positive_value(raw: DataFrame) -> DataFrame:
    """Drop zero, negative and null values. This is the only cleaning step: duplicates and invalid codes are kept."""
    return raw.filter(F.col("vl_fob") > 0)


def project_rename(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and rename the six columns used by Silver, passing through any columns in ``keep``."""
    return raw.select(
        *(
            F.col(source).alias(target)
            for source, target in SILVER_COLUMN_MAPPING.items()
        ),
        *keep,
    )


def clean_records(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return project_rename(filter_positive_value(raw), keep)


def tag_flow(records: DataFrame, flow: str = "IMPORT") -> DataFrame:
    return records.withColumn("flow_type", F.lit(flow))


def enrich_products(
    records: DataFrame, products: DataFrame, check_unique: bool = True
) -> DataFrame:
    """Add ``ncm_description``. Records with unmatched codes are kept with a null description."""
    return join_lookup(records, products, "ncm_code", check_unique=check_unique)


def to_silver(
    raw: DataFrame, products: DataFrame, check_unique: bool = True
) -> DataFrame:
    """Transform raw records to Silver in a single pass, without a shuffle."""
    return enrich_products(tag_flow(clean_records(raw)), products, check_unique).select(
        *schemas.SILVER.names
    )
