"""Idempotent, resumable backfills of historical years.

``backfill`` and ``catch_up`` are the main jobs. ``backfill_years`` and ``backfill_resume`` simulate a retry
and an interruption, which is useful for validating a new cluster or file system.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.operators import gold, silver
from quayside.operators.gold import DEFAULT_STATE
from quayside.plans.common import (
    FIRST_YEAR,
    LAST_COMPLETE_YEAR,
    read_products_for_lake,
    read_raw,
)
from quayside.plans.layers import load_first_publications, run_gold
from quayside.sources.lake import Lake
from quayside.sources.tables import create_local_df

# Number of years built per batch. An interruption loses at most one batch of work.
YEARS_PER_STEP = 8


def _gold_event(state: str) -> str:
    return f"gold {state}"


def build_pending_years(
    lake: Lake,
    raw: DataFrame,
    products: DataFrame,
    state: str = DEFAULT_STATE,
    years_per_step: int = YEARS_PER_STEP,
    stop_after_silver_of: int | None = None,
) -> None:
    """Build the layers not yet marked complete in the backfill log, in ascending year order.

    A layer is logged for a year only after its write has committed, so a partially written year is
    rebuilt. ``stop_after_silver_of`` stops the run between that year's Silver and Gold writes.
    """
    log_entries = lake.backfill_log.collect()
    run_id = 1 + max((entry.run for entry in log_entries), default=0)
    completed = {(entry.event, entry.year) for entry in log_entries}

    def log_event(event: str, years: Sequence[int | None]) -> None:
        lake.backfill_log.append(
            create_local_df(
                lake.spark,
                [(run_id, event, year) for year in years],
                schemas.BACKFILL_LOG,
            )
        )

    def write_silver(years: Sequence[int]) -> None:
        if missing_years := [
            year for year in years if ("silver", year) not in completed
        ]:
            load_first_publications(lake, raw, products, missing_years)
            log_event("silver", missing_years)

    log_event("start", [None])
    pending_years = [
        year
        for year in gold.collect_years(silver.clean_records(raw))
        if (_gold_event(state), year) not in completed
    ]
    years_to_build = [
        year
        for year in pending_years
        if stop_after_silver_of is None or year < stop_after_silver_of
    ]
    for offset in range(0, len(years_to_build), years_per_step):
        batch = years_to_build[offset : offset + years_per_step]
        write_silver(batch)
        run_gold(lake, batch, state)
        log_event(_gold_event(state), batch)
    write_silver([year for year in pending_years if year == stop_after_silver_of])


def summarize_completed_years(lake: Lake, state: str = DEFAULT_STATE) -> DataFrame:
    """Return Silver and Gold row counts and totals for each year logged as complete, with the run that completed it."""
    completed = lake.backfill_log.read().filter(F.col("event") == _gold_event(state))
    silver_stats = gold.sum_and_count(lake.silver.read(), "year").toDF(
        "year", "silver_rows", "silver_usd"
    )
    gold_stats = gold.sum_and_count(lake.gold(state).read(), "year").withColumnRenamed(
        "record_count", "gold_rows"
    )
    return (
        completed.join(silver_stats, "year")
        .join(gold_stats, "year", "left")
        .fillna(0)
        .select(
            *silver_stats.columns,
            "gold_rows",
            gold.in_millions("gold_usd_millions"),
            "run",
        )
        .withColumnRenamed("run", "finished_in_run")
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_COMPLETE_YEAR + 1,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Rebuild Silver and then Gold for a range of years, and return the persisted Gold table.

    Years outside the range are left unchanged, as is Silver for years loaded from a revision or a file.
    """
    lake = Lake(spark, lake_dir)
    years = range(first_year, last_year + 1)
    load_first_publications(
        lake, read_raw(spark, data_dir), read_products_for_lake(lake, data_dir), years
    )
    run_gold(lake, years, state)
    return lake.gold(state).read().drop("value_usd")


def catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    years_per_step: int = YEARS_PER_STEP,
    lake_dir: str | None = None,
) -> DataFrame:
    """Build the years not completed by a previous run, and return a summary of all completed years."""
    lake = Lake(spark, lake_dir)
    build_pending_years(
        lake,
        read_raw(spark, data_dir),
        read_products_for_lake(lake, data_dir),
        state,
        years_per_step,
    )
    return summarize_completed_years(lake, state)


def backfill_years(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_COMPLETE_YEAR + 1,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run ``backfill`` twice on the same lake to simulate a scheduler retry. Gold is the same as after one run."""
    options = {
        "first_year": first_year,
        "last_year": last_year,
        "state": state,
        "lake_dir": Lake(spark, lake_dir).root,
    }
    backfill(spark, data_dir, **options)
    return backfill(spark, data_dir, **options)


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    interrupt_at: int = 2020,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Interrupt a backfill between one year's Silver and Gold writes, then resume it with ``catch_up``.

    The second run determines pending work from the log alone and skips completed years.
    """
    lake = Lake(spark, lake_dir)
    raw = read_raw(spark, data_dir)
    products = read_products_for_lake(lake, data_dir)
    build_pending_years(lake, raw, products, state, stop_after_silver_of=interrupt_at)
    return catch_up(spark, data_dir, state=state, lake_dir=lake.root)
