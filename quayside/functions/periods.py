"""Year and month expressions. Timestamps are interpreted in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import is_full_match

MONTHS = range(1, 13)
SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def resolve_year(interval_start: Column, target_year: Column) -> Column:
    """Return the year a run should process: ``target_year`` if set, otherwise the year of ``interval_start``.

    A target that isn't four digits returns null, since falling back to the schedule would silently
    build the wrong year.
    """
    scheduled_year = F.when(target_year.isNull(), F.year(utc_date(interval_start)))
    return scheduled_year.when(
        is_full_match(target_year, "[0-9]{4}"), target_year.try_cast("int")
    )


def is_calendar_month(month: Column) -> Column:
    return month.between(MONTHS[0], MONTHS[-1])


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so that December and the next January differ by one."""
    return year.cast("long") * 12 + month - 1


def year_from_index(index: Column) -> Column:
    return F.floor(index / 12).cast("int")


def month_from_index(index: Column) -> Column:
    return (F.pmod(index, 12) + 1).cast("int")
