"""Streaming jobs that overwrite Silver and Gold year partitions from revised records or landed files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import schemas
from quayside.operators import deliveries, gold, revisions, silver
from quayside.operators.gold import DEFAULT_STATE, PRODUCT_KEY
from quayside.plans.common import read_products_for_lake
from quayside.plans.ingestion import load_landed_files
from quayside.plans.layers import build_pending_gold, open_lake, run_gold
from quayside.sources import files
from quayside.sources.inputs import FILES_PER_BATCH, read_input, stream_input
from quayside.sources.lake import Lake
from quayside.sources.tables import create_local_df, overwrite_partitions
from quayside.sources.year_log import FILE, REVISION, YearLogEntry
from quayside.streaming.runner import Trigger, append_to_silver, start


class RunningTotals:
    """Cumulative product totals per revision, snapshotted by every batch that adds to the revision."""

    _SCHEMA = schemas.columns(
        schemas.PRODUCT_TOTALS, revision_id=schemas.LONG, batch_id=schemas.LONG
    )

    def __init__(self, lake: Lake) -> None:
        self.spark = lake.spark
        self.path = lake.path("gold/revision_totals")

    def folder_before(self, year: int, revision: int, batch_id: int) -> str | None:
        folders = files.glob(
            self.spark, f"{self.path}/year={year}/revision_id={revision}/batch_id=*"
        )
        earlier = {
            stored_id: folder
            for folder in folders
            if (stored_id := int(folder.rpartition("=")[2])) < batch_id
        }
        return earlier[max(earlier)] if earlier else None

    def before(self, revision_by_year: Mapping[int, int], batch_id: int) -> DataFrame:
        folders = [
            folder
            for pair in revision_by_year.items()
            if (folder := self.folder_before(*pair, batch_id))
        ]
        reader = self.spark.read.schema(self._SCHEMA).option("basePath", self.path)
        return (
            reader.parquet(*folders)
            if folders
            else create_local_df(self.spark, [], self._SCHEMA)
        )

    def add(
        self, revision_by_year: Mapping[int, int], batch_id: int, raw: DataFrame
    ) -> DataFrame:
        """Add a batch to the totals, then write and return them. A retry starts from the same prior snapshot."""
        columns = [*PRODUCT_KEY, "revision_id", "value_usd"]
        records = silver.clean_records(raw, keep=["revision_id"]).select(columns)
        totals = gold.sum_dollars(
            records.union(self.before(revision_by_year, batch_id).select(columns)),
            *columns[:-1],
        )
        snapshot_df = totals.withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(snapshot_df, "year", "revision_id", "batch_id").parquet(
            self.path
        )
        return self.before(revision_by_year, batch_id + 1)


def take_in_revisions(
    lake: Lake, batch: DataFrame, batch_id: int, products: DataFrame, state: str
) -> None:
    """Apply one batch of revised records, without reading the records of any earlier batch.

    A revision can span many batches. Its first batch overwrites the year, and later ones append to it.
    It is ignored if the year has a newer revision, or if another load has overwritten its earlier batches.
    """
    existing = lake.year_log.read()
    running_totals = RunningTotals(lake)
    accepted = {}
    for year, revision in revisions.get_latest_revision_ids(batch).items():
        new = YearLogEntry(REVISION, revision, streamed=True)
        is_first_batch = (
            year not in existing or new.replaces(existing[year])
        ) and not running_totals.folder_before(year, revision, batch_id)
        if is_first_batch or new.continues(existing.get(year)):
            accepted[year] = new
    if revision_by_year := {year: entry.version for year, entry in accepted.items()}:
        raw = revisions.select_revisions(batch, revision_by_year)
        append_to_silver(
            lake,
            silver.to_silver(raw, products),
            f"revision_refresh/{batch_id}",
            accepted,
        )
        run_gold(
            lake,
            revision_by_year,
            state,
            totals=gold.describe(
                running_totals.add(revision_by_year, batch_id, raw), products
            ),
        )


def start_revision_refresh(
    revision_stream: DataFrame,
    lake: Lake,
    products: DataFrame,
    state: str = DEFAULT_STATE,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Refresh Silver and Gold from each year's latest revision in ``revision_stream``."""
    writer = revision_stream.writeStream.foreachBatch(
        partial(take_in_revisions, lake, products=products, state=state)
    )
    return start(writer, lake, "revision_refresh", trigger)


def start_bronze_ingestion(
    downloads: DataFrame, lines: DataFrame, lake: Lake, trigger: Trigger = None
) -> StreamingQuery:
    """Land each successful download in the ``downloads`` stream as a new Bronze file containing its ``lines``."""
    writer = downloads.filter(deliveries.has_file()).writeStream
    return start(
        writer.foreachBatch(lambda batch, _: lake.bronze.land(batch, lines)),
        lake,
        "landing",
        trigger,
    )


def start_bronze_refresh(
    lake: Lake, products: DataFrame, state: str = DEFAULT_STATE, trigger: Trigger = None
) -> StreamingQuery:
    """Refresh Silver and Gold from each year's latest valid Bronze file."""

    def load_batch(batch: DataFrame, _: int) -> None:
        delivery_ids = {row.delivery_id for row in batch.distinct().collect()}
        landed_files = [
            file for file in lake.bronze.files() if file.delivery_id in delivery_ids
        ]
        load_landed_files(
            lake,
            landed_files,
            products,
            lambda loaded_years: run_gold(lake, loaded_years, state),
        )

    return start(
        lake.bronze.watch().writeStream.foreachBatch(load_batch),
        lake,
        "landing_watch",
        trigger,
    )


def refresh_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Refresh a year in Silver and Gold whenever a revision of it arrives, and return the final Gold table.

    A new lake is bootstrapped from the initial publications. Restarts, replayed batches and
    out-of-order revisions all produce the same result.
    """
    lake = open_lake(spark, data_dir, lake_dir)
    build_pending_gold(lake, state)
    revision_stream = stream_input(
        spark, arrivals_dir or data_dir, "import_revisions", files_per_batch
    )
    start_revision_refresh(
        revision_stream, lake, read_products_for_lake(lake, data_dir), state
    ).awaitTermination()
    return lake.gold(state).read().select(*schemas.DESCRIBED_TOTALS.names)


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str = DEFAULT_STATE,
    arrivals_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    lake_dir: str | None = None,
) -> DataFrame:
    """Land downloads as they arrive, and refresh Silver and Gold from each year's latest valid file.

    One stream lands the files and a second one watches the folder. Invalid files are rejected without stopping
    the streams. Returns Silver's row count and USD total per year and state, with the loaded delivery ID.
    """
    lake = Lake(spark, lake_dir)
    downloads = stream_input(
        spark, arrivals_dir or data_dir, "deliveries", files_per_batch
    )
    start_bronze_ingestion(
        downloads, read_input(spark, data_dir, "delivery_lines"), lake
    ).awaitTermination()
    start_bronze_refresh(
        lake, read_products_for_lake(lake, data_dir), state
    ).awaitTermination()
    file_entries = lake.year_log.table.read().filter(F.col("source") == FILE)
    return (
        gold.sum_and_count(lake.silver.read(), "year", "state")
        .join(file_entries.withColumnRenamed("version", "delivery_id"), "year")
        .select(
            "year",
            "state",
            "delivery_id",
            F.col("record_count").alias("row_count"),
            "value_usd",
        )
    )
