"""Reports on NCM product code quality, hierarchy and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import codes, gold
from quayside.operators.gold import DEFAULT_STATE
from quayside.plans.common import read_edition, read_records, read_totals
from quayside.sources.inputs import read_input


def unmatched_codes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """List imported codes missing from the nomenclature, with their USD totals and the nearest heading as a hint."""
    return codes.find_unmatched(
        read_records(spark, data_dir, lake_dir), read_edition(spark, data_dir)
    )


def ncm_code_repair(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Normalize each code variant to plain and dotted formats, and report the USD value that would gain a description."""
    return codes.repair_code_formats(
        read_records(spark, data_dir, lake_dir), read_edition(spark, data_dir)
    )


def mistyped_codes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Suggest valid product codes that differ from an unknown code by one digit substitution or transposition."""
    return codes.suggest_corrections(
        read_records(spark, data_dir, lake_dir), read_edition(spark, data_dir)
    )


def nomenclature_rollup(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Roll up each state's yearly imports from product to subheading, heading and chapter."""
    return codes.roll_up(
        read_totals(spark, data_dir, lake_dir), read_edition(spark, data_dir)
    )


def generic_product_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return the path of parent headings for a state's ranked products that are described only as "others"."""
    ranked = gold.rank_products(
        gold.filter_state(read_totals(spark, data_dir, lake_dir), state)
    )
    with_paths = ranked.join(
        codes.resolve_generic_product_paths(read_edition(spark, data_dir)), "ncm_code"
    )
    return with_paths.select(
        "year", "ncm_code", gold.in_millions(), "product_rank", "context_code", "path"
    )


def keyword_product_series(
    spark: SparkSession,
    data_dir: str,
    *,
    word: str = "óleo",
    lake_dir: str | None = None,
) -> DataFrame:
    """Sum each state's yearly imports of products matching a keyword. Useful when the codes are unknown."""
    return codes.sum_by_keyword(
        read_totals(spark, data_dir, lake_dir), read_edition(spark, data_dir), word
    )


def current_codes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Resolve each retired code in the records to its current replacements by following renumberings."""
    records = read_records(spark, data_dir, lake_dir)
    successions = read_input(spark, data_dir, "ncm_successions")
    return codes.resolve_current_codes(
        records, read_edition(spark, data_dir), successions
    )


def product_family_series(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Sum each state's yearly imports by family of linked codes, so that renumbering doesn't break a time series."""
    return codes.sum_by_family(
        read_totals(spark, data_dir, lake_dir),
        read_input(spark, data_dir, "ncm_successions"),
    )
