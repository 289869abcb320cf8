"""Jobs that ingest revisions of past years and report the resulting changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import gold, revisions, silver
from quayside.operators.surges import (
    MAX_RANK,
    MIN_GROWTH_PCT,
    find_surges_without_rank_change,
)
from quayside.plans.common import (
    read_products_for_lake,
    read_raw,
    read_revisions,
    read_totals,
)
from quayside.plans.layers import (
    build_silver,
    load_first_publications,
    open_lake,
    run_gold,
)
from quayside.plans.reports import Chart, RaceChart, SeriesChart, read_chart
from quayside.session import materialize
from quayside.sources.lake import Lake
from quayside.sources.tables import PartitionedTable
from quayside.sources.year_log import REVISION, YearLogEntry


def reload_years(
    lake: Lake,
    revisions_df: DataFrame,
    products: DataFrame,
    state: str | None = None,
    also: Sequence[Chart] = (),
) -> list[int]:
    """Overwrite each Silver year that is not at its latest revision in ``revisions_df``, and return those years.

    Revisions are logged only after Gold is rebuilt, so a reload that fails at any step is retried on the next run.
    """
    latest_ids = revisions.get_latest_revision_ids(revisions_df)
    with lake.year_log.replacing(
        {
            year: YearLogEntry(REVISION, revision_id)
            for year, revision_id in latest_ids.items()
        }
    ) as pending:
        build_silver(
            lake, revisions.select_revisions(revisions_df, pending), products, pending
        )
        run_gold(lake, pending, state, also)
    return sorted(pending)


def merge_revisions(
    totals: PartitionedTable, changes: PartitionedTable, revisions_df: DataFrame
) -> list[int]:
    """Merge the latest revisions into the ``totals`` table and return the years that changed.

    Changes are written before they are applied, so every applied change is published. The ``changes``
    table retains the latest change set for each year.
    """
    latest_ids = revisions.get_latest_revision_ids(revisions_df)
    revised_df = gold.sum_dollars(
        silver.clean_records(revisions.select_revisions(revisions_df, latest_ids)),
        *gold.PRODUCT_KEY,
    )
    changed_years = changes.write(
        revisions.diff_totals(totals.read(latest_ids), revised_df).hint(
            "rebalance", "year"
        )
    )
    changes_df = changes.read(changed_years).withColumnRenamed("new_usd", "value_usd")
    totals.merge(
        changed_years, changes_df, gold.PRODUCT_KEY, deleted=F.col("change") == "delete"
    )
    return changed_years


def reload_revised_years(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite revised Silver year partitions with their latest revision, leaving other years unchanged.

    Returns Silver row counts and USD totals per year, month and state, with each year's loaded revision ID.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    reload_years(
        lake, read_revisions(spark, data_dir), read_products_for_lake(lake, data_dir)
    )
    revision_log_df = lake.year_log.table.read().filter(F.col("source") == REVISION)
    return (
        gold.sum_and_count(lake.silver.read(), "year", "month", "state")
        .join(
            revision_log_df.withColumnRenamed("version", "revision_id"), "year", "left"
        )
        .select(
            "year",
            "month",
            "state",
            "revision_id",
            F.col("record_count").alias("row_count"),
            "value_usd",
        )
    )


def gold_run_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = gold.DEFAULT_STATE,
    code: str = gold.DEFAULT_PRODUCT,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load the original publications, then each revised year, and snapshot both charts after every Gold run.

    Run 0 is the initial load. ``total_usd`` is in billions for the ``race`` and in millions for the ``series``.
    """
    lake = Lake(spark, lake_dir)
    revisions_df = read_revisions(spark, data_dir)
    products_df = read_products_for_lake(lake, data_dir)
    race = RaceChart()
    series = SeriesChart(state, code)

    def snapshot_charts(run_number: int) -> DataFrame:
        series_df = read_chart(lake, series).withColumns(
            {"state": F.lit(state), "total_usd": F.col("total_usd_millions")}
        )
        chart_dfs = (
            df.select(
                F.lit(run_number).alias("run_number"),
                F.lit(report_name).alias("report"),
                F.row_number().over(Window.orderBy(*chart.order)).alias("chart_order"),
                *("year", "state", "total_usd", "label", "period"),
            )
            for report_name, chart, df in (
                ("race", race, read_chart(lake, race)),
                ("series", series, series_df),
            )
        )
        return materialize(reduce(DataFrame.union, chart_dfs))

    run_gold(
        lake,
        load_first_publications(lake, read_raw(spark, data_dir), products_df),
        state,
        [race, series],
    )
    snapshots = [snapshot_charts(0)]
    for run_number, year in enumerate(
        sorted(revisions.get_latest_revision_ids(revisions_df)), 1
    ):
        reload_years(
            lake,
            revisions_df.filter(F.col("co_ano") == year),
            products_df,
            state,
            [race, series],
        )
        snapshots.append(snapshot_charts(run_number))
    return reduce(DataFrame.union, snapshots).orderBy(
        "run_number", "report", "chart_order"
    )


def gold_revision_merge(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge revised years into the stored product totals for all states, and publish a change feed.

    The inserts, updates and deletes let downstream consumers sync without reloading whole years.
    Years missing from the table are first backfilled from their original publications.
    """
    lake = Lake(spark, lake_dir)
    totals = lake.partitioned_table("gold/product_totals", schemas.PRODUCT_TOTALS)
    changes = lake.partitioned_table(
        "gold/product_total_changes", schemas.TOTAL_CHANGES
    )
    totals.write(
        read_totals(spark, data_dir)
        .filter(~F.col("year").isin(totals.years()))
        .hint("rebalance", "year")
    )
    merge_revisions(totals, changes, read_revisions(spark, data_dir))
    return changes.read()


def revision_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw records removed or added by each year's latest revision.

    Records have no primary key, so a corrected value appears as one removal and one addition.
    """
    revisions_df = read_revisions(spark, data_dir)
    latest_ids = revisions.get_latest_revision_ids(revisions_df)
    original_df = read_raw(spark, data_dir).filter(
        F.col("co_ano").isin(list(latest_ids))
    )
    return revisions.diff_records(
        original_df, revisions.select_revisions(revisions_df, latest_ids)
    )


def revision_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the latest revisions' changes to state totals into withdrawals, corrections and late reports."""
    return revisions.sum_by_cause(revision_record_diff(spark, data_dir))


def state_totals_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state totals and ranks for each revision, with the USD change from that year's previous version."""
    revisions_df = read_revisions(spark, data_dir)
    original_df = read_raw(spark, data_dir).filter(
        F.col("co_ano").isin(list(revisions.get_latest_revision_ids(revisions_df)))
    )
    return revisions.compare_state_revisions(original_df, revisions_df)


def surges_after_revision(
    spark: SparkSession,
    data_dir: str,
    *,
    min_growth_pct: float = MIN_GROWTH_PCT,
    max_rank: int = MAX_RANK,
) -> DataFrame:
    """Compare surges in the original and latest revised data, labeling each as confirmed, withdrawn or emerged.

    A single data entry error can cause a surge, so findings should be rechecked once their years are revised.
    """
    revisions_df = read_revisions(spark, data_dir)
    latest_ids = revisions.get_latest_revision_ids(revisions_df)
    original_df = materialize(read_totals(spark, data_dir))
    revised_df = gold.sum_dollars(
        silver.clean_records(revisions.select_revisions(revisions_df, latest_ids)),
        *gold.PRODUCT_KEY,
    )
    current_df = original_df.filter(~F.col("year").isin(list(latest_ids))).unionByName(
        revised_df
    )
    before_df, after_df = (
        find_surges_without_rank_change(df, min_growth_pct, max_rank)
        for df in (original_df, current_df)
    )
    return revisions.compare_surges(before_df, after_df)
