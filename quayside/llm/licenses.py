"""Detect licences by hashing their normalized text, based on the SPDX matching guidelines.

The normalized text must match exactly, so a licence with an added or modified clause never matches
the original. A licence file matches on its full text. In other documents a notice occupies its own
paragraph or line, so each whole paragraph and line is looked up as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.license_catalogue import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LICENSES,
    built_in_catalogue,
)
from quayside.operators.joins import join_lookup
from quayside.session import store

# Spellings treated as equivalent in a licence. Applied after spaces and hyphens have been removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

_RIGHTS_RESERVED = "allrightsreserved"
_NON_ALPHANUMERIC = r"[^\p{L}\p{N}\n]"
# A copyright line, up to "all rights reserved". "copyright" alone isn't enough, as a wrapped line may start with it.
_COPYRIGHT_NOTICE = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<])|\(c\)\h*+\d{4}|©)[^\n]*?(?=all rights reserved|$)"
# The number or letter of a list item.
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED_LINE_START = (
    rf"(?md)^{_NON_ALPHANUMERIC}*?(?:{_COPYRIGHT_NOTICE}|{_LIST_MARKER})"
)

# A first line of up to 80 characters followed by a blank line is treated as an optional title.
_TITLE = r"\A\s*[^\n]{1,80}\n\s*\n"


def normalize_license_text(text: Column) -> Column:
    """Lowercase the text, remove copyright lines and list markers, and keep only letters, digits and newlines."""
    stripped_text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), _IGNORED_LINE_START, ""
    )
    return F.regexp_replace(
        F.replace(stripped_text, F.lit(" & "), F.lit("and")),
        f"{_NON_ALPHANUMERIC}+",
        "",
    )


def digest(normalized_text: Column) -> Column:
    """Return the SHA-256 of normalized text, ignoring line wrapping and spelling variants."""
    unwrapped = F.replace(normalized_text, F.lit("\n"))
    # Alone, "all rights reserved" is a notice. Next to a licence it is part of the copyright line, so remove it.
    stripped_text = F.when(unwrapped == _RIGHTS_RESERVED, unwrapped).otherwise(
        F.replace(unwrapped, F.lit(_RIGHTS_RESERVED))
    )
    replacements = EQUIVALENT_SPELLINGS.items()
    return F.sha2(
        reduce(
            lambda text, pair: F.replace(text, *map(F.lit, pair)),
            replacements,
            stripped_text,
        ),
        256,
    )


def build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table from ``digest`` to ``license_id``. Licences with the same digest map to the smallest id."""
    texts_df = catalogue.dropna().select(
        "license_id", F.explode(F.array("text", F.regexp_replace("text", _TITLE, "")))
    )
    normalized_df = texts_df.select(
        "license_id", normalize_license_text(F.col("col")).alias("lines")
    )
    return (
        normalized_df.filter(F.col("lines").rlike(r"[^\n]"))
        .groupBy(digest(F.col("lines")).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )


def _strictest_category(licenses_col: str) -> Column:
    ranks = [CATEGORIES.index(category) for category, *_ in LICENSES.values()]
    rank_by_license = F.map_from_arrays(F.lit(list(LICENSES)), F.lit(ranks))
    default_rank = CATEGORIES.index("unclassified")
    max_rank = F.array_max(
        F.transform(
            licenses_col,
            lambda license_id: F.coalesce(
                rank_by_license[license_id], F.lit(default_rank)
            ),
        )
    )
    return F.get(F.lit(list(CATEGORIES)), max_rank)


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each ``doc_id`` with its sorted ``licenses``, their most restrictive ``category``, and
    ``is_license_text``, which is true if the entire document matches a licence.

    ``catalogue`` has ``license_id`` and ``text`` columns and defaults to the built-in one. Its digest lookup
    is size-checked and then broadcast, so only one row per document is shuffled. Unmatched texts, including
    null and empty ones, get no licences and a null category. Rows with the same id, including null, are
    aggregated into one document with the union of their matches. Other columns are ignored.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lines = F.col("lines")
    passages = F.array_distinct(
        F.concat(F.array(lines), F.split(lines, r"\n\n+"), F.split(lines, "\n"))
    )
    digests_df = (
        docs.select("doc_id", normalize_license_text(F.col("text")).alias("lines"))
        .select("doc_id", F.posexplode_outer(passages))
        .select(
            "doc_id",
            (F.col("pos") == 0).alias("entire"),
            digest(F.col("col")).alias("digest"),
        )
    )
    lookup_df = store(
        build_digest_lookup(catalogue.select("license_id", "text")), "license-digests"
    )
    matches_df = join_lookup(digests_df, lookup_df, "digest", check_unique=False)

    matched_ids = F.array_sort(F.collect_set("license_id"))
    # Drop "all rights reserved" when another licence matches, since that licence grants the rights anyway.
    licenses = F.when(
        F.size(matched_ids) > 1, F.array_remove(matched_ids, ALL_RIGHTS_RESERVED)
    ).otherwise(matched_ids)
    is_license_text = F.bool_or(F.col("license_id").isNotNull() & F.col("entire"))
    licenses_df = matches_df.groupBy("doc_id").agg(
        licenses.alias("licenses"), is_license_text.alias("is_license_text")
    )
    return licenses_df.select(
        "doc_id",
        "licenses",
        _strictest_category("licenses").alias("category"),
        "is_license_text",
    )
