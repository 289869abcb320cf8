"""Ranking, cumulative sums and top-k selection within groups.

A plain window would sort an entire group in one task. Instead, each group is split into narrow value
bands that are processed independently, and each band's result is offset by the total of all higher
bands. Only the band totals, at most about a thousand, are processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 16


def order_by_value_desc(value: str, tiebreaker: str) -> list[Column]:
    """Return the sort order for all rankings: ``value`` descending, then ``tiebreaker`` ascending with nulls last."""
    return [F.desc(value), F.asc_nulls_last(tiebreaker)]


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered in ``position``. Ties beyond ``k`` are dropped.

    Spark applies the group limit in each task before the shuffle, so large groups cost no extra.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def _with_banded_window(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    value: str,
    ties: Sequence[str],
    window_expr: Column,
    offset_agg: Column,
) -> DataFrame:
    """Add ``output_col`` as ``window_expr`` within each band plus the sum of ``offset_agg`` over all higher bands.

    Group and band form one struct key. Null fields compare equal, so the join and the window share a shuffle.
    """
    level = F.floor(F.log2(value) * BANDS_PER_DOUBLING).alias("level")
    banded = df.withColumn(
        "_band", F.struct(F.struct(*group_cols).alias("group"), level)
    )
    offset_window = Window.partitionBy("_band.group").orderBy(F.desc("_band.level"))
    offsets = (
        banded.groupBy("_band")
        .agg(offset_agg.alias("_held"))
        .select(
            "_band",
            (F.sum("_held").over(offset_window) - F.col("_held")).alias("_above"),
        )
    )
    band_window = Window.partitionBy("_band").orderBy(
        F.desc(value), *map(F.asc_nulls_last, ties)
    )
    return (
        banded.join(offsets, "_band")
        .withColumn(output_col, window_expr.over(band_window) + F.col("_above"))
        .drop("_band", "_above")
    )


def rank_by_value(
    df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    ties: Sequence[str] = (),
    value: str = "value_usd",
) -> DataFrame:
    """Add ``output_col`` with each row's rank within its group, by descending ``value``.

    Equal values share a rank and leave a gap, unless tiebreaker columns are given in ``ties``.
    """
    ranked = _with_banded_window(
        df,
        group_cols,
        output_col,
        value,
        ties,
        F.row_number() if ties else F.rank(),
        F.count("*"),
    )
    return ranked.withColumn(output_col, F.col(output_col).cast("int"))


def with_cumulative_sum(
    totals: DataFrame, group_cols: Sequence[str], output_col: str, tiebreaker: str
) -> DataFrame:
    """Add ``output_col`` with the cumulative ``value_usd`` per group, in rank order. Values must be positive."""
    return _with_banded_window(
        totals,
        group_cols,
        output_col,
        "value_usd",
        [tiebreaker],
        F.sum("value_usd"),
        F.sum("value_usd"),
    )
