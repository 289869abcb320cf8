"""Helpers for running NumPy and Arrow code in Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The arrays derived from a batch of text are about 30 times its size.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])

Result = TypeVar("Result")


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size for Python workers, unless the session already sets one.

    In local mode, also add this package to the workers' ``PYTHONPATH``. Clusters get it from ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and _IMPORT_ROOT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def _release_arrow_memory(result: Result) -> Result:
    """Release unused Arrow memory, which the pool would otherwise withhold from NumPy and the executor JVM."""
    pa.default_memory_pool().release_unused()
    return result


def batch_column(
    func: Callable[..., pa.Array], return_type: str, *cols: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF that receives one array per input column."""
    configure_workers(SparkSession.active())

    def on_batch(*arrays: pa.Array) -> pa.Array:
        return _release_arrow_memory(func(*arrays))

    return F.arrow_udf(on_batch, return_type)(*cols)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each Arrow batch of ``df`` to the columns returned by ``func``. The row count may change."""
    configure_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(_release_arrow_memory(func(batch))) for batch in batches
        ),
        schema,
    )


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions. Use for small, compute-heavy rows that AQE would coalesce."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )
