"""Chart label formatting.

Amounts are whole dollars and are rounded as decimals, so ties always round half up. Formatting a
scaled double could round a tie either way, depending on its binary representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.money import BILLION, MILLION, to_decimal

SUFFIXES = {MILLION: "M", BILLION: "B"}


def _format_amount(dollars: Column, unit: int, decimals: int) -> Column:
    rounded = F.round(to_decimal(dollars) / unit, decimals)
    return F.concat(rounded.cast("string"), F.lit(SUFFIXES[unit]))


def magnitude_label(dollars: Column) -> Column:
    """Format an amount as ``20.9B`` if at least a billion, ``12M`` if smaller, or ``0`` if zero or negative."""
    return (
        F.when(dollars >= BILLION, _format_amount(dollars, BILLION, 1))
        .when(dollars > 0, _format_amount(dollars, MILLION, 0))
        .when(dollars.isNotNull(), "0")
    )


def currency_label(dollars: Column, unit: int) -> Column:
    """Format an amount as ``US$ 8.0M`` or ``US$ 20.9B``, with one decimal place and no thousands separator."""
    return F.concat(F.lit("US$ "), _format_amount(dollars, unit, 1))


def period_label(first_year: Column, last_year: Column, separator: str) -> Column:
    """Format a year range for a chart title."""
    return F.concat(
        first_year.cast("string"), F.lit(separator), last_year.cast("string")
    )
