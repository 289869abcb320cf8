"""Helpers for starting checkpointed streams and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.sources.lake import Lake
from quayside.sources.year_log import YearLogEntry

Trigger = Mapping[str, object] | None

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_SHUFFLE_PARTITIONS = 8


@contextmanager
def _one_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily size the shuffle partition count to the cluster, unless the session sets it explicitly.

    Unlike batch partitions, state store partitions can't be coalesced, and each one writes files in every batch.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY,
        max(spark.sparkContext.defaultParallelism, _MIN_SHUFFLE_PARTITIONS),
    )
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def start(
    writer: DataStreamWriter, lake: Lake, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start the stream ``name``, or resume it from its checkpoint in the lake."""
    checkpointed_writer = writer.option(
        "checkpointLocation", lake.path(f"checkpoints/{name}")
    )
    with _one_partition_per_core(lake.spark):
        return checkpointed_writer.trigger(
            **(trigger or {"availableNow": True})
        ).start()


def for_each_batch(
    stream: DataFrame, output_mode: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Cache each batch and pass it to ``handler``, so that multiple actions don't recompute the stream's plan.

    Batches are replayed after a failure, so ``handler`` must be idempotent.
    """

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_cached_batch)


def append_to_silver(
    lake: Lake, df: DataFrame, batch_name: str, log_entries: Mapping[int, YearLogEntry]
) -> None:
    """Append a batch to Silver exactly once, after truncating any years that ``log_entries`` supersede.

    The rows are staged first, so a batch that fails to compute changes nothing. After a crash at any
    later point, the retry reuses the staged rows and only moves the remaining files.
    """
    staging_dir = lake.path(f"staging/{batch_name}")
    lake.silver.stage(df, staging_dir)
    with lake.year_log.replacing(log_entries) as years_to_replace:
        lake.silver.clear(years_to_replace)
    lake.silver.adopt(staging_dir)
