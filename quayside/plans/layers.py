"""Jobs that build the Silver and Gold layers and the two chart reports derived from them.

Functions that take a ``lake`` are pipeline steps shared with the other job modules. Jobs that need
Silver read the stored table; only a new lake is first bootstrapped from the import records.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.money import MILLION, scale_units
from quayside.functions.periods import resolve_year
from quayside.operators import charts, gold, quality, silver
from quayside.operators.gold import DEFAULT_PRODUCT, DEFAULT_STATE
from quayside.plans.common import (
    LAST_COMPLETE_YEAR,
    read_products_for_lake,
    read_raw,
    read_totals,
)
from quayside.plans.reports import (
    Chart,
    RaceChart,
    SeriesChart,
    publish_chart,
    list_published_charts,
    read_chart,
    republish_charts,
)
from quayside.session import materialize
from quayside.sources.inputs import read_input
from quayside.sources.lake import SilverChange, Lake
from quayside.sources.tables import create_local_df
from quayside.sources.year_log import RECORDS, YearLogEntry

Years = Collection[int]


def build_silver(lake: Lake, raw: DataFrame, products: DataFrame, years: Years) -> None:
    """Overwrite the given Silver year partitions without a shuffle. A year with no positive-value rows is emptied.

    Call this inside ``lake.year_log.replacing``, which yields the years that may be overwritten.
    """
    if years:
        lake.silver.replace(years, silver.to_silver(raw, products))


def load_first_publications(
    lake: Lake, raw: DataFrame, products: DataFrame, years: Years | None = None
) -> list[int]:
    """Build Silver for the years in ``raw``, optionally limited to ``years``, and return the years built.

    Skips years that were loaded from a revision or a file, or that a stream is appending to.
    """
    records = silver.project_rename(raw)
    input_years = gold.collect_years(
        records if years is None else records.filter(F.col("year").isin(list(years)))
    )
    with lake.year_log.replacing(
        dict.fromkeys(input_years, YearLogEntry(RECORDS))
    ) as years_to_load:
        build_silver(lake, raw, products, years_to_load)
    return sorted(years_to_load)


def open_lake(spark: SparkSession, data_dir: str, lake_dir: str | None) -> Lake:
    """Open the lake at ``lake_dir``, bootstrapping it from all first publications if it has no Silver or Gold."""
    lake = Lake(spark, lake_dir)
    if not lake.silver.years() and not lake.gold_states():
        load_first_publications(
            lake, read_raw(spark, data_dir), read_products_for_lake(lake, data_dir)
        )
    return lake


def write_gold(
    lake: Lake, years: Years, silver_rows: DataFrame, state: str = DEFAULT_STATE
) -> None:
    """Overwrite the given years of a state's Gold table with the product ranking of ``silver_rows``, sorted by rank."""
    if years:
        totals = materialize(gold.product_totals(gold.filter_state(silver_rows, state)))
        lake.gold(state).replace(
            years, gold.build_product_ranking(totals), order=["position"]
        )


def build_gold(lake: Lake, years: Years, state: str = DEFAULT_STATE) -> None:
    """Rebuild the given years of a state's Gold table from the matching Silver partitions."""
    write_gold(lake, years, lake.silver.read(years), state)


def refresh_gold(
    lake: Lake,
    years: Years,
    state: str | None = None,
    silver_rows: DataFrame | None = None,
) -> None:
    """Propagate changed Silver ``years`` to Gold, for ``state`` and every other state that depends on them.

    A state depends on the years already in its Gold table, or on all years if it has a published series. Years
    never loaded into Silver are skipped. If given, ``silver_rows`` is used instead of reading stored Silver.
    """
    years = set(years).intersection(lake.silver.years())
    rows = lake.silver.read(years) if silver_rows is None else silver_rows
    all_year_states = {
        state,
        *(
            chart.state
            for chart in list_published_charts(lake)
            if isinstance(chart, SeriesChart)
        ),
    } - {None}
    for target_state in sorted(all_year_states.union(lake.gold_states())):
        target_years = (
            years
            if target_state in all_year_states
            else years.intersection(lake.gold(target_state).years())
        )
        write_gold(lake, target_years, rows, target_state)


def run_gold(
    lake: Lake,
    years: Years,
    state: str | None = None,
    also: Iterable[Chart] = (),
    totals: DataFrame | None = None,
) -> None:
    """Refresh Gold for ``years``, then republish the charts. Runs after every load.

    To avoid scanning the records, pass ``totals`` for those years, covering all states and with product descriptions.
    """
    if years or also:
        refresh_gold(lake, years, state, totals)
        republish_charts(
            lake, also, None if totals is None else SilverChange(years, totals)
        )


def enqueue_gold_runs(lake: Lake, run_ids_by_year: Mapping[int, int]) -> None:
    """Queue a Gold run for each loaded year, using the ID of the triggering delivery or batch as the run ID."""
    requests = [
        (run_id, "triggered", None, f"{year:04d}")
        for year, run_id in run_ids_by_year.items()
    ]
    lake.gold_requests.append(
        create_local_df(lake.spark, requests, schemas.RUN_REQUESTS)
    )


def build_pending_gold(
    lake: Lake, state: str = DEFAULT_STATE, also: Iterable[Chart] = ()
) -> None:
    """Run Gold for the queued years and backfill any Silver years missing from the state's Gold table."""
    queued = (
        gold.collect_years(resolve_requested_years(lake.gold_requests.read()))
        if lake.gold_requests.exists()
        else []
    )
    build_gold(
        lake,
        set(lake.silver.years()).difference(lake.gold(state).years(), queued),
        state,
    )
    run_gold(lake, queued, state, also)
    if queued:
        lake.gold_requests.clear()


def repair_gold(lake: Lake, state: str = DEFAULT_STATE) -> DataFrame:
    """Rebuild the Silver years for which a state's Gold is out of sync, and return the per-year comparison."""
    expected_totals = gold.product_totals(gold.filter_state(lake.silver.read(), state))
    comparison = materialize(
        quality.compare_totals(
            lake.gold(state).read(lake.silver.years()), expected_totals
        )
    )
    if years := gold.collect_years(comparison.filter("differs")):
        build_gold(lake, years, state)
        republish_charts(lake)
    return comparison.withColumnRenamed("differs", "rebuilt")


def resolve_requested_years(requests: DataFrame) -> DataFrame:
    """Return each request's ``run_id`` and target ``year``, which is null if it can't be resolved."""
    return requests.select(
        "run_id",
        resolve_year(F.col("interval_start"), F.col("target_year")).alias("year"),
    )


def process_gold_runs(
    lake: Lake, runs: DataFrame, years: Years, state: str = DEFAULT_STATE
) -> DataFrame:
    """Refresh Gold from Silver once for each of the ``years`` requested by ``runs``, and store every run's outcome."""
    available_years = gold.collect_years(lake.silver.read(years))
    run_gold(lake, years, state)

    is_built = F.col("year").isin(available_years)
    outcomes = runs.join(
        gold.sum_and_count(lake.gold(state).read(available_years), "year"),
        "year",
        "left",
    ).select(
        "run_id",
        "year",
        F.when(F.col("year").isNull(), "invalid")
        .when(is_built, "built")
        .otherwise("missing")
        .alias("status"),
        F.when(is_built, F.coalesce("record_count", F.lit(0))).alias("product_count"),
        F.when(is_built, scale_units(F.coalesce("value_usd", F.lit(0)), MILLION)).alias(
            "total_usd"
        ),
    )
    return lake.store("reports/gold_runs", outcomes)


def silver_imports(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write positive-value import records to Silver, enriched with product descriptions and partitioned by year.

    Silver is the cleaned record-level table that feeds Gold and the charts. Existing Gold tables
    and charts are kept in sync. Returns the rows of all stored years.
    """
    lake = Lake(spark, lake_dir)
    run_gold(
        lake,
        load_first_publications(
            lake, read_raw(spark, data_dir), read_products_for_lake(lake, data_dir)
        ),
    )
    return lake.silver.read()


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Years | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Compact Silver partitions into evenly sized files sorted by state and product; return yearly counts and totals.

    Loads avoid a shuffle, so they write one file per task and year, each containing all states. After
    compaction, a query filtering on one state or product can skip most row groups. The data is unchanged.
    """
    silver_table = open_lake(spark, data_dir, lake_dir).silver
    # Use the input partition ID as the last sort key so that even identical records spread across files.
    rows = silver_table.read(years).withColumn("reader", F.spark_partition_id())
    silver_table.write(rows, order=["state", "ncm_code", "reader"])
    return gold.sum_and_count(silver_table.read(years), "year")


def gold_product_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Build one year of Gold, ranking all of a state's imported products by descending value in millions of USD."""
    lake = open_lake(spark, data_dir, lake_dir)
    run_gold(lake, [year], state)
    return lake.gold(state).read([year]).drop("value_usd")


def gold_requested_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    queued: bool = False,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Process Gold run requests, using each request's target year and falling back to its scheduled year.

    Each request is reported as built, missing (Silver has no data for its year) or invalid; a bad request
    doesn't block the others. With ``queued``, requests are read from the lake queue written by the yearly
    load, which is cleared after processing. A year that was emptied in Silver is also emptied in Gold.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    runs = resolve_requested_years(
        lake.gold_requests.read()
        if queued
        else read_input(spark, data_dir, "run_requests")
    )
    outcomes = process_gold_runs(lake, runs, gold.collect_years(runs), state)
    if queued:
        lake.gold_requests.clear()
    return outcomes


def gold_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Reconcile a state's Gold table with Silver at product level, and rebuild only the years that are out of sync.

    Run this after a load was interrupted between the two layers, or after a manual change to Silver.
    """
    return repair_gold(open_lake(spark, data_dir, lake_dir), state)


def state_race_frames(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = charts.RACE_SIZE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish the data for a bar chart race of the top ``k`` importing states, one frame per year.

    Each bar has an index, a label and a palette position that is stable for its state across frames.
    Rows are in drawing order, and later loads refresh the published chart.
    """
    return publish_chart(open_lake(spark, data_dir, lake_dir), RaceChart(k))


def product_series(
    spark: SparkSession,
    data_dir: str,
    *,
    code: str = DEFAULT_PRODUCT,
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Publish the data for a line chart of one state's yearly imports of one product, read from Gold.

    Only missing or queued Gold years are built. Rows are in chronological order, and later loads refresh the chart.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    series = SeriesChart(state, code)
    build_pending_gold(lake, state, also=[series])
    return read_chart(lake, series)


def product_rank(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build a single Gold table of product ranks for all states. Tied totals share a rank."""
    lake = Lake(spark, lake_dir)
    table = lake.partitioned_table("gold/product_ranks", schemas.PRODUCT_RANKS)
    ranked = gold.rank_products(read_totals(spark, data_dir, lake_dir)).withColumn(
        "total_usd", gold.in_millions()
    )
    enriched = gold.describe(ranked, read_products_for_lake(lake, data_dir))
    table.replace_all(enriched, order=[F.asc_nulls_last("state"), "product_rank"])
    return table.read()
