"""Column expressions for Mercosur nomenclature (NCM) product codes.

An eight-digit code identifies a product. A code of two to seven digits is a heading that groups
all codes with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match

PRODUCT_DIGITS = 8
HEADING_DIGITS = range(2, PRODUCT_DIGITS)

# Hierarchy levels common to every product: chapter, heading, subheading and the product itself.
LEVEL_DIGITS = (2, 4, 6, PRODUCT_DIGITS)


def is_product_code(code: Column) -> Column:
    return is_full_match(code, "[0-9]{8}")


def is_heading_code(code: Column) -> Column:
    return is_full_match(code, "[0-9]{2,7}")


def extract_chapter(code: Column) -> Column:
    """Return the first two digits of a product code, or null for any other value."""
    return F.when(is_product_code(code), code.substr(1, 2))


def normalize_code(code: Column) -> Column:
    """Cast a code to string and remove its dots: ``3004.39.29`` becomes ``30043929``."""
    return F.translate(code.cast("string"), ".", "")


def repair_code(code: Column) -> Column:
    """Convert a record's raw code to an eight-digit product code, or null if it can't be repaired.

    Removes dots and spaces, and pads seven-digit codes to restore the leading zero lost in a numeric column.
    Do not use on nomenclature codes, where seven digits denote a heading.
    """
    cleaned = F.translate(code, ". ", "")
    return F.when(
        is_full_match(cleaned, "[0-9]{7,8}"), F.lpad(cleaned, PRODUCT_DIGITS, "0")
    )


def format_dotted_code(code: Column) -> Column:
    """Format a product code for display: ``30043929`` becomes ``3004.39.29``."""
    return F.concat(
        code.substr(1, 4), F.lit("."), code.substr(5, 2), F.lit("."), code.substr(7, 2)
    )


def code_prefixes(code: Column, lengths: Iterable[int]) -> Column:
    """Return the distinct prefixes of ``code`` with the given lengths, i.e. its candidate headings."""
    return F.array_distinct(F.array(*(code.substr(1, length) for length in lengths)))


def typo_match_keys(code: Column) -> Column:
    """Build join keys such that two product codes share one if and only if they are at most one typo apart.

    A typo is a single-digit substitution or a transposition of adjacent digits. Each key therefore either
    masks one digit, or marks an adjacent pair and sorts it.
    """

    def build_key(pos: int, width: int, *replacement: Column) -> Column:
        return F.concat(
            code.substr(1, pos),
            F.lit("_"),
            *replacement,
            code.substr(pos + width + 1, PRODUCT_DIGITS),
        )

    digits = [code.substr(pos + 1, 1) for pos in range(PRODUCT_DIGITS)]
    substitution_keys = (build_key(pos, 1) for pos in range(PRODUCT_DIGITS))
    swap_keys = (
        build_key(pos, 2, F.least(*pair), F.greatest(*pair))
        for pos, pair in enumerate(pairwise(digits))
    )
    return F.array(*substitution_keys, *swap_keys)
