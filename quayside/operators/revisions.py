"""Apply and compare revisions of published yearly data.

Each revision is a full snapshot of its year, and the highest ``revision_id`` takes precedence regardless
of arrival order. It is selected before any filtering, so a revision with no valid values empties its year.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import sum_or_zero
from quayside.operators import gold
from quayside.operators.joins import join_on_keys
from quayside.operators.silver import SILVER_COLUMN_MAPPING, project_rename
from quayside.session import materialize


def get_latest_revision_ids(revisions: DataFrame) -> dict[int, int]:
    """Return the highest revision ID for each revised year. Only one row per year is collected to the driver."""
    return dict(revisions.groupBy("co_ano").agg(F.max("revision_id")).collect())


def select_revisions(
    revisions: DataFrame, revision_ids: Mapping[int, int]
) -> DataFrame:
    """Return the rows of each year's selected revision, using predicates that allow file and row group skipping."""
    revision_keys = [
        F.struct(F.lit(year).cast("int"), F.lit(revision).cast("long"))
        for year, revision in revision_ids.items()
    ]
    candidates = revisions.filter(
        F.col("co_ano").isin(list(revision_ids))
        & F.col("revision_id").isin(list(revision_ids.values()))
    )
    return candidates.filter(F.struct("co_ano", "revision_id").isin(revision_keys))


def apply_revisions(
    raw: DataFrame, revisions: DataFrame, revision_ids: Mapping[int, int]
) -> DataFrame:
    """Return the first publications in ``raw``, with each year in ``revision_ids`` replaced by its revision."""
    unrevised = raw.filter(~F.col("co_ano").isin(list(revision_ids)))
    return unrevised.union(
        select_revisions(revisions, revision_ids).select(*raw.columns)
    )


def _sum_before_and_after(
    before: DataFrame, after: DataFrame, measure: str, keys: Sequence[str]
) -> DataFrame:
    """Sum ``measure`` per key into ``before`` and ``after`` columns, with null where a side lacks the key.

    A single aggregation over the union replaces a null-safe full outer join.
    """
    combined = before.select(*keys, F.col(measure).alias("before")).unionByName(
        after.select(*keys, F.col(measure).alias("after")), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.sum("before").alias("before"), F.sum("after").alias("after")
    )


def diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between the ``old`` and ``new`` product totals."""
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        _sum_before_and_after(old, new, "value_usd", gold.PRODUCT_KEY)
        .filter(~before.eqNullSafe(after))
        .select(
            *gold.PRODUCT_KEY,
            change_type.alias("change"),
            before.alias("old_usd"),
            after.alias("new_usd"),
        )
    )


def compare_surges(original: DataFrame, revised: DataFrame) -> DataFrame:
    """Return the surges detected before or after revision, with their ``status`` and both growth rates."""
    before, after = F.col("before"), F.col("after")
    status = (
        F.when(before.isNull(), "emerged")
        .when(after.isNull(), "withdrawn")
        .otherwise("confirmed")
    )
    return _sum_before_and_after(
        original, revised, "growth_pct", gold.PRODUCT_KEY
    ).select(
        *gold.PRODUCT_KEY,
        status.alias("status"),
        before.alias("first_growth_pct"),
        after.alias("revised_growth_pct"),
    )


def diff_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return raw records whose occurrence count changed. Counts are compared because records have no primary key."""
    keys = ["year", "month", "state", "country_code", "ncm_code", "value_usd"]
    snapshots = (
        project_rename(df).withColumn("copies", F.lit(1)) for df in (before, after)
    )
    return (
        _sum_before_and_after(*snapshots, "copies", keys)
        .fillna(0, ["before", "after"])
        .filter(F.col("before") != F.col("after"))
        .withColumnsRenamed({"before": "copies_before", "after": "copies_after"})
    )


def sum_by_cause(changes: DataFrame) -> DataFrame:
    """Aggregate the record and USD changes from ``diff_records`` by year, state and ``cause``.

    Records that differ only in value are grouped together. A group with both removals and additions
    is classified as ``corrected``; otherwise it is ``withdrawn`` or ``reported_late``.
    """
    count_delta = F.col("copies_after") - F.col("copies_before")
    measures = {
        "removed_records": F.greatest(-count_delta, F.lit(0)),
        "added_records": F.greatest(count_delta, F.lit(0)),
        "change_usd": count_delta * F.greatest("value_usd", F.lit(0)),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    grouped_changes = (
        changes.withColumns(measures)
        .groupBy(*gold.PRODUCT_KEY, "month", "country_code")
        .agg(*sum_exprs)
    )
    cause = (
        F.when(F.col("added_records") == 0, "withdrawn")
        .when(F.col("removed_records") == 0, "reported_late")
        .otherwise("corrected")
    )
    return grouped_changes.groupBy(*gold.STATE_YEAR_KEY, cause.alias("cause")).agg(
        *sum_exprs
    )


def compare_state_revisions(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare each revision's state totals with those of the previous publication.

    A year's first publication, in ``raw``, is treated as a revision with a null ID.
    """
    publication_key = ["year", "revision_id"]
    publications = revisions.unionByName(
        raw, allowMissingColumns=True
    ).withColumnsRenamed(SILVER_COLUMN_MAPPING)
    positive_usd = sum_or_zero(F.col("value_usd"), F.col("value_usd") > 0)
    totals = materialize(
        publications.groupBy(*publication_key, "state").agg(
            positive_usd.alias("value_usd")
        )
    )
    next_revision_id = F.lead("revision_id").over(
        Window.partitionBy("year").orderBy(F.asc_nulls_first("revision_id"))
    )
    successors = (
        totals.select(*publication_key)
        .distinct()
        .withColumn("successor", next_revision_id)
    )
    previous_totals = join_on_keys(totals, successors, publication_key).withColumn(
        "revision_id", F.col("successor")
    )

    comparison = (
        _sum_before_and_after(
            previous_totals, totals, "value_usd", [*publication_key, "state"]
        )
        .fillna(0, ["before", "after"])
        .filter(F.col("revision_id").isNotNull() & (F.greatest("before", "after") > 0))
    )
    rank = F.rank().over(Window.partitionBy(*publication_key).orderBy(F.desc("after")))
    return comparison.select(
        *publication_key,
        "state",
        F.col("after").alias("value_usd"),
        F.col("before").alias("previous_usd"),
        (F.col("after") - F.col("before")).alias("change_usd"),
        F.when(F.col("after") > 0, rank).alias("state_rank"),
    )
