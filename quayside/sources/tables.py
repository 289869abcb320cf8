"""Parquet tables that are overwritten by partition (usually year) or in full.

Every replacement uses Spark's dynamic partition overwrite. The new files are staged and swapped in
only after all tasks have succeeded, so a failed job leaves the old rows readable, and a job may
read the table that it overwrites. The swap isn't atomic across partitions: use a single writer per
table, and rerun failed jobs.
"""

from __future__ import annotations

import secrets
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.operators.joins import join_on_keys
from quayside.session import with_session_config
from quayside.sources import files

# Maximum concurrent partition writers per task. At this limit, Spark falls back to sorting the remaining rows.
MAX_OPEN_FILES = 32

# Each open file buffers its current row group in memory, compressed. Parquet's default would allow 128 MB per file.
_ROW_GROUP_BYTES = 16 << 20


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame from local rows. Uses Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def overwrite_partitions(df: DataFrame, *partition_columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )


def overwrite_and_commit(df: DataFrame, folder: str, partition_column: str) -> None:
    """Overwrite a folder, including any partial output of a failed attempt, then write its commit marker."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        partition_column
    ).parquet(folder)
    files.touch(df.sparkSession, f"{folder}/{files.COMMITTED}")


def _create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append writer. A random attempt ID prevents it from also committing a killed job's files."""
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``year``, the unit in which imports are published, or by another column."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "year"

    def _only(self, partitions: Collection, df: DataFrame) -> DataFrame:
        return df.where(F.col(self.partition).isin(list(partitions)))

    def _stored_folders(self, partitions: Collection | None) -> list[str]:
        folders = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{self.partition}={p}" for p in set(partitions)]
        )
        return [
            folder for folder in sorted(folders) if files.exists(self.spark, folder)
        ]

    def years(self) -> list[int]:
        """Return all year partitions, including truncated ones, using only the folder listing."""
        return sorted(
            int(folder.rpartition("=")[2])
            for folder in files.glob(self.spark, f"{self.path}/year=*")
        )

    def fingerprints(self) -> dict[int, str]:
        """Return a fingerprint per year that changes on every write to that partition."""
        return {
            year: files.fingerprint(self.spark, f"{self.path}/year={year}")
            for year in self.years()
        }

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Missing partitions are treated as empty.

        Skips listing the files of other partitions, which takes minutes for a large table.
        """
        if not (folders := self._stored_folders(partitions)):
            return create_local_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        df = df.select(*self.schema.names)
        return df if partitions is None else self._only(partitions, df)

    def write(self, df: DataFrame, order: Sequence[Column | str] = ()) -> list:
        """Overwrite the partitions present in ``df`` and return their values.

        With ``order``, rows are sorted within each partition. Range partitioning still spreads a
        large year over many tasks. Without it, each task writes rows directly to their partition's
        file, since sorting by partition would force it to buffer or spill its entire input.
        """
        # Spark preserves a sort only if it is the last step before the write, so observe before sorting.
        observation = Observation()
        if order:
            df = df.repartitionByRange(self.partition, *order)
        else:
            df = with_session_config(
                df, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
            )
        df = df.observe(observation, F.collect_set(self.partition).alias("parts"))
        if order:
            df = df.sortWithinPartitions(self.partition, *order).select(
                *self.schema.names
            )
            overwrite_partitions(df, self.partition).parquet(self.path)
        else:
            writer = overwrite_partitions(df.select(*self.schema.names), self.partition)
            writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(self.path)
        return sorted(observation.get["parts"])

    def stage(self, df: DataFrame, staging_dir: str) -> None:
        """Stage rows for ``adopt``, unless an earlier attempt has already committed them."""
        if not files.exists(self.spark, f"{staging_dir}/{files.COMMITTED}"):
            overwrite_and_commit(
                df.select(*self.schema.names), staging_dir, self.partition
            )

    def adopt(self, staging_dir: str) -> None:
        """Move staged files into their partitions. Idempotent, since each file can be moved only once."""
        for path in files.glob(self.spark, f"{staging_dir}/{self.partition}=*/part-*"):
            files.move(self.spark, path, "/".join([self.path, *path.split("/")[-2:]]))

    def clear(self, partitions: Collection) -> None:
        """Truncate the given partitions. Missing partitions aren't created."""
        for folder in self._stored_folders(partitions):
            create_local_df(self.spark, [], self.schema).drop(
                self.partition
            ).write.mode("overwrite").parquet(folder)

    def replace(
        self, partitions: Collection, df: DataFrame, order: Sequence[Column | str] = ()
    ) -> None:
        """Overwrite the given partitions with ``df``, ignoring rows that belong to other partitions.

        Dynamic overwrite skips partitions that have no new rows, which would leave stale data.
        Those partitions are truncated after the write succeeds.
        """
        if partitions:
            self.clear(
                set(partitions) - set(self.write(self._only(partitions, df), order))
            )

    def replace_all(self, df: DataFrame, order: Sequence[Column | str] = ()) -> None:
        """Overwrite an entire year-partitioned table with ``df``."""
        self.clear(set(self.years()) - set(self.write(df, order)))

    def merge(
        self,
        partitions: Collection,
        changes: DataFrame,
        keys: Sequence[str],
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``changes`` by key, and delete the rows that match the ``deleted`` condition.

        ``partitions`` must cover all the changes. Only those partitions are read and rewritten.
        """
        unchanged = join_on_keys(
            self.read(partitions), changes.select(*keys), keys, "left_anti"
        )
        upserts = changes if deleted is None else changes.where(~deleted)
        merged = unchanged.unionByName(upserts.select(*self.schema.names))
        self.replace(partitions, merged.hint("rebalance", self.partition))


class Table:
    """A table that is overwritten in full. It is stored as a single partition so that overwrites are staged."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored = PartitionedTable(
            spark, path, schemas.columns(schema, edition=schemas.STRING), "edition"
        )

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.path}/edition=current")

    def read(self) -> DataFrame:
        return self._stored.read().drop("edition")

    def collect(self) -> list[Row]:
        """Collect all rows to the driver. Intended for logs with only a row or two per year or file."""
        return self.read().collect() if self.exists() else []

    def replace(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, sorting the rows of each file by ``order`` if given."""
        observation = Observation()
        observed_df = df.select(*self.schema.names).observe(
            observation, F.count("*").alias("rows")
        )
        output_df = observed_df.withColumn(
            "edition", F.lit("current")
        ).sortWithinPartitions("edition", *order)
        overwrite_partitions(output_df, "edition").parquet(self.path)
        if not observation.get["rows"]:
            self.clear()

    def clear(self) -> None:
        self._stored.clear(["current"])

    def append(self, df: DataFrame) -> None:
        _create_append_writer(df.select(*self.schema.names)).parquet(
            f"{self.path}/edition=current"
        )
