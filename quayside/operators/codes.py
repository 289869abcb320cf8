"""Product code resolution: format repair, heading lookups and successor mapping.

``edition`` is the nomenclature at every level, and ``successions`` holds its renumberings from
``old_code`` to ``new_code``. Records are aggregated by code before any lookup.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.codes import (
    HEADING_DIGITS,
    LEVEL_DIGITS,
    PRODUCT_DIGITS,
    code_prefixes,
    format_dotted_code,
    is_heading_code,
    is_product_code,
    repair_code,
    typo_match_keys,
)
from quayside.functions.text import clean_description, contains_word, is_generic
from quayside.operators import gold, graph
from quayside.operators.gold import PRODUCT_KEY, STATE_YEAR_KEY
from quayside.operators.nomenclature import load_product_dimension
from quayside.operators.ranking import order_by_value_desc
from quayside.session import materialize


def _explode_prefixes(df: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Return one row per prefix of ``ncm_code``, as ``codigo_ncm``, the join key of an edition."""
    return df.withColumn(
        "codigo_ncm", F.explode(code_prefixes(F.col("ncm_code"), lengths))
    )


def _filter_headings(edition: DataFrame) -> DataFrame:
    return edition.filter(is_heading_code(F.col("codigo_ncm")))


def find_unmatched(records: DataFrame, edition: DataFrame) -> DataFrame:
    """Return imported codes missing from the product dimension, each with its heading by longest prefix match."""
    code_stats = records.groupBy("ncm_code").agg(
        F.count("*").alias("record_count"),
        F.sum("value_usd").alias("value_usd"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    unmatched = code_stats.join(
        load_product_dimension(edition), "ncm_code", "left_anti"
    )
    heading = F.struct(
        F.col("codigo_ncm").alias("heading_code"),
        F.col("descricao_ncm").alias("heading_description"),
    )
    return (
        _explode_prefixes(unmatched, HEADING_DIGITS)
        .join(
            _filter_headings(edition).select("codigo_ncm", heading.alias("heading")),
            "codigo_ncm",
            "left",
        )
        .groupBy(*code_stats.columns)
        .agg(F.max("heading").alias("nearest"))
        .select(*code_stats.columns, "nearest.*")
    )


def repair_code_formats(records: DataFrame, edition: DataFrame) -> DataFrame:
    """Return each distinct raw code with its repaired form and its match status against the edition."""
    raw_codes = gold.sum_and_count(
        records.dropna(subset="ncm_code"), F.col("ncm_code").alias("co_ncm")
    )
    repaired = F.col("repaired_code")
    return (
        raw_codes.withColumn("repaired_code", repair_code(F.col("co_ncm")))
        .join(edition, repaired == F.col("codigo_ncm"), "left")
        .select(
            "co_ncm",
            repaired,
            format_dotted_code(repaired).alias("display_code"),
            F.when(repaired.isNull(), "malformed")
            .when(F.col("codigo_ncm").isNull(), "unknown")
            .when(repaired == F.col("co_ncm"), "matched")
            .otherwise("recovered")
            .alias("status"),
            "record_count",
            "value_usd",
        )
    )


def suggest_corrections(records: DataFrame, edition: DataFrame) -> DataFrame:
    """Suggest listed products one typo away from each unlisted eight-digit code, most frequently imported first.

    Codes are joined on ``typo_match_keys``. At most ten codes share a key, which bounds the join fan-out.
    """
    code_totals = materialize(gold.sum_and_count(records, "ncm_code"))
    products = load_product_dimension(edition)
    unmatched = code_totals.filter(is_product_code(F.col("ncm_code"))).join(
        products, "ncm_code", "left_anti"
    )
    join_key = F.explode(typo_match_keys(F.col("ncm_code"))).alias("key")
    suggestions = products.join(code_totals, "ncm_code", "left").select(
        join_key,
        F.col("ncm_code").alias("suggested_code"),
        F.col("ncm_description").alias("suggested_description"),
        F.coalesce("record_count", F.lit(0)).alias("suggested_records"),
    )
    rank_window = Window.partitionBy("ncm_code").orderBy(
        *order_by_value_desc("suggested_records", "suggested_code")
    )
    matches = unmatched.select("*", join_key).join(suggestions, "key").drop("key")
    return matches.withColumn("position", F.row_number().over(rank_window))


def roll_up(totals: DataFrame, edition: DataFrame) -> DataFrame:
    """Roll up totals to chapter, heading, subheading and product level, each with its share of the parent total.

    Each level adds two digits, so a window partition has at most a hundred rows.
    """
    level_totals = (
        _explode_prefixes(
            totals.filter(is_product_code(F.col("ncm_code"))), LEVEL_DIGITS
        )
        .groupBy(*STATE_YEAR_KEY, "codigo_ncm")
        .agg(F.sum("value_usd").alias("value_usd"), F.count("*").alias("product_count"))
        .withColumn("digits", F.length("codigo_ncm"))
    )
    parent_window = Window.partitionBy(
        *STATE_YEAR_KEY, F.left("codigo_ncm", F.col("digits") - 2)
    )
    return (
        level_totals.withColumn(
            "share_of_parent",
            F.col("value_usd") / F.sum("value_usd").over(parent_window),
        )
        .join(edition, "codigo_ncm", "left")
        .select(
            *STATE_YEAR_KEY,
            F.col("codigo_ncm").alias("code"),
            "digits",
            F.col("descricao_ncm").alias("description"),
            "value_usd",
            "product_count",
            "share_of_parent",
        )
    )


def resolve_generic_product_paths(edition: DataFrame) -> DataFrame:
    """Return each generic ("others") product's ``path`` of non-generic ancestor headings and the deepest one's code."""
    generic_products = (
        load_product_dimension(edition)
        .filter(is_generic(F.col("ncm_description")))
        .select("ncm_code")
    )
    description = clean_description(F.col("descricao_ncm"))
    specific_headings = _filter_headings(edition).filter(
        (description != "") & ~is_generic(F.col("descricao_ncm"))
    )
    path_segments = specific_headings.select(
        "codigo_ncm", F.struct("codigo_ncm", description.alias("wording")).alias("step")
    )
    return (
        _explode_prefixes(generic_products, HEADING_DIGITS)
        .join(path_segments, "codigo_ncm", "left")
        .groupBy("ncm_code")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select(
            "ncm_code",
            F.array_max("steps.codigo_ncm").alias("context_code"),
            F.nullif(F.array_join("steps.wording", " > "), F.lit("")).alias("path"),
        )
    )


def sum_by_keyword(totals: DataFrame, edition: DataFrame, keyword: str) -> DataFrame:
    """Return yearly totals per state for products with ``keyword`` in their own or an ancestor heading's description."""
    matching_codes = edition.filter(contains_word(F.col("descricao_ncm"), keyword))
    matching_totals = (
        _explode_prefixes(
            totals.filter(is_product_code(F.col("ncm_code"))),
            [*HEADING_DIGITS, PRODUCT_DIGITS],
        )
        .join(matching_codes, "codigo_ncm", "left_semi")
        .select(*PRODUCT_KEY, "value_usd")
        .distinct()
    )
    state_totals = gold.sum_and_count(
        matching_totals, *STATE_YEAR_KEY
    ).withColumnRenamed("record_count", "product_count")
    return state_totals.select(
        *STATE_YEAR_KEY, "product_count", gold.in_millions("total_usd_millions")
    )


def _renumbering_edges(successions: DataFrame) -> DataFrame:
    """Return renumberings as graph edges. Rows with a null endpoint only mark new or retired codes and are dropped."""
    return successions.select(
        F.col("old_code").alias("source"), F.col("new_code").alias("target")
    ).dropna()


def resolve_current_codes(
    records: DataFrame, edition: DataFrame, successions: DataFrame
) -> DataFrame:
    """Map each retired code in the records to its current successors, following renumberings transitively."""
    current_codes = load_product_dimension(edition).select(
        F.col("ncm_code").alias("node")
    )
    code_mapping = graph.shortest_hops(
        _renumbering_edges(successions), current_codes
    ).select(
        F.col("source").alias("ncm_code"), F.col("target").alias("current_code"), "hops"
    )
    successor_counts = code_mapping.groupBy("ncm_code").agg(
        F.count("*").cast("int").alias("successor_count")
    )
    return code_mapping.join(
        successor_counts.join(gold.sum_dollars(records, "ncm_code"), "ncm_code"),
        "ncm_code",
    )


def sum_by_family(totals: DataFrame, successions: DataFrame) -> DataFrame:
    """Return yearly totals per state and family: a connected component of renumberings, keyed by its smallest code."""
    components = graph.connected_components(_renumbering_edges(successions))
    component_sizes = components.groupBy("root").agg(
        F.count("*").cast("int").alias("size")
    )
    families = components.join(component_sizes, "root").withColumnRenamed(
        "node", "ncm_code"
    )
    family_totals = gold.sum_and_count(
        totals.dropna(subset="ncm_code").join(families, "ncm_code", "left"),
        "state",
        F.coalesce("root", "ncm_code").alias("family_code"),
        "year",
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )
    return family_totals.select(
        "state",
        "family_code",
        "year",
        "family_size",
        F.col("record_count").cast("int").alias("codes_used"),
        gold.in_millions("total_usd_millions"),
    )
