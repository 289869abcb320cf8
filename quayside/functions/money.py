"""Column expressions for dollar amounts, which are summed as integers and scaled once at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 10**6
BILLION = 10**9


def scale_units(dollars: Column, unit: int) -> Column:
    """Scale ``dollars`` to ``unit`` (such as ``MILLION``) without rounding."""
    return dollars / float(unit)


def to_decimal(dollars: Column) -> Column:
    """Cast ``dollars`` to decimal so that multiplication and division avoid overflow and keep rounding ties exact."""
    return dollars.cast("decimal(20,0)")


def sum_or_zero(amount: Column, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional ``condition``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )


def growth_pct(value: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide((value - previous) * 100.0, previous)
