"""Stream import records into Silver, the product totals, the state bar chart race and the surge alerts.

The three streaming aggregations keep their sums in Spark's state store and write absolute values,
never increments, so replaying a batch is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas
from quayside.operators import charts, gold, silver, surges
from quayside.operators.gold import PRODUCT_KEY, STATE_YEAR_KEY
from quayside.plans.common import read_products_for_lake
from quayside.plans.layers import enqueue_gold_runs
from quayside.sources.inputs import FILES_PER_BATCH, stream_input
from quayside.sources.lake import Lake
from quayside.sources.tables import PartitionedTable, Table
from quayside.sources.upserts import UpsertTable
from quayside.sources.year_log import RECORDS, YearLogEntry
from quayside.streaming.runner import Trigger, append_to_silver, for_each_batch, start


def live_totals(lake: Lake) -> UpsertTable:
    return UpsertTable(
        lake.spark, lake.path("gold/live_totals"), schemas.LIVE_TOTALS, PRODUCT_KEY
    )


def get_state_race_table(lake: Lake) -> Table:
    return lake.table("reports/monthly_state_race", schemas.MONTHLY_BAR_CHART_RACE)


def surge_alerts(lake: Lake) -> PartitionedTable:
    return lake.partitioned_table("reports/surge_alerts", schemas.SURGE_ALERTS)


def start_silver_append(
    raw: DataFrame, lake: Lake, products: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Append cleaned and enriched records to Silver exactly once, and queue their years for Gold.

    The stream overwrites any year that was batch-loaded from the same initial publications, to avoid
    double counting. It skips records for years that were loaded from a revision or a file.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        superseded_years = [
            year
            for year, entry in lake.year_log.read().items()
            if entry.source != RECORDS
        ]
        current_df = batch.filter(~F.col("co_ano").isin(superseded_years))
        if years := gold.collect_years(silver.project_rename(current_df)):
            log_entries = dict.fromkeys(years, YearLogEntry(RECORDS, streamed=True))
            append_to_silver(
                lake,
                silver.to_silver(current_df, products),
                f"silver_append/{batch_id}",
                log_entries,
            )
            enqueue_gold_runs(lake, dict.fromkeys(years, batch_id))

    return start(
        raw.writeStream.foreachBatch(append_batch), lake, "silver_append", trigger
    )


def start_gold_upsert(
    raw: DataFrame, lake: Lake, products: DataFrame, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert each batch's updated totals into the product totals table."""

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        enriched_df = gold.describe(changes, products).withColumn(
            "total_usd", gold.in_millions()
        )
        live_totals(lake).upsert(batch_id, enriched_df.hint("rebalance", "year"))

    totals = gold.sum_and_count(silver.clean_records(raw), *PRODUCT_KEY)
    return start(
        totals.writeStream.outputMode("update").foreachBatch(upsert_batch),
        lake,
        "gold_upsert",
        trigger,
    )


def start_state_race(
    raw: DataFrame, lake: Lake, k: int = charts.RACE_SIZE, trigger: Trigger = None
) -> StreamingQuery:
    """Rewrite all bar chart race frames after each batch. The state store holds one row per year and state."""

    def write_frames(monthly: DataFrame, _: int) -> None:
        get_state_race_table(lake).replace(charts.build_monthly_race_frames(monthly, k))

    monthly = gold.sum_by_month(silver.clean_records(raw), *STATE_YEAR_KEY)
    return start(
        monthly.writeStream.outputMode("complete").foreachBatch(write_frames),
        lake,
        "state_race",
        trigger,
    )


def start_surge_alerts(
    raw: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Recompute the alerts for each year that a batch updates, and for the following year.

    Alerts are derived only from the committed totals, so replaying a failed batch restores them.
    """
    monthly = gold.sum_by_month(silver.clean_records(raw), *PRODUCT_KEY)
    monthly_totals = UpsertTable(
        lake.spark, lake.path("gold/monthly_totals"), monthly.schema, PRODUCT_KEY
    )

    def update_alerts(changes: DataFrame, batch_id: int) -> None:
        changed_years = gold.collect_years(changes)
        monthly_totals.upsert(batch_id, changes.hint("rebalance", "year"))
        affected_years = {*changed_years, *(year + 1 for year in changed_years)}
        alerts = surges.find_surge_alerts(
            monthly_totals.read(affected_years | {year - 1 for year in affected_years})
        )
        surge_alerts(lake).replace(affected_years, alerts.hint("rebalance", "year"))

    return start(
        for_each_batch(monthly, "update", update_alerts), lake, "surge_alerts", trigger
    )


def stream_silver_append(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Clean and enrich records as they arrive, and append them to Silver exactly once."""
    lake = Lake(spark, lake_dir)
    raw = stream_input(
        spark, arrivals_dir or data_dir, "import_records", files_per_batch
    )
    start_silver_append(
        raw, lake, read_products_for_lake(lake, data_dir)
    ).awaitTermination()
    return lake.silver.read()


def stream_gold_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert the product totals for all states as records arrive."""
    lake = Lake(spark, lake_dir)
    raw = stream_input(
        spark, arrivals_dir or data_dir, "import_records", files_per_batch
    )
    start_gold_upsert(
        raw, lake, read_products_for_lake(lake, data_dir)
    ).awaitTermination()
    return live_totals(lake).read()


def stream_state_race(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = charts.RACE_SIZE,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Update a monthly bar chart race of the top importing states as records arrive, including late data."""
    lake = Lake(spark, lake_dir)
    raw = stream_input(
        spark, arrivals_dir or data_dir, "import_records", files_per_batch
    )
    start_state_race(raw, lake, k).awaitTermination()
    return get_state_race_table(lake).read()


def stream_surge_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Alert when a state's year-to-date imports of a product reach USD 1 million and twice the prior year's total.

    Late records can move an alert to another month or retract it. Returns the stored alerts.
    """
    lake = Lake(spark, lake_dir)
    raw = stream_input(
        spark, arrivals_dir or data_dir, "import_records", files_per_batch
    )
    start_surge_alerts(raw, lake).awaitTermination()
    return surge_alerts(lake).read()
