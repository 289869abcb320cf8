"""A merge-on-read table for streaming upserts that avoids rewriting unchanged rows.

Each batch writes its changes to a separate folder, which becomes visible once its commit marker
exists. Readers take the latest row per key. Committed data is immutable, so a crash at any point
leaves the table consistent as of a complete batch.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.operators.ranking import top_k
from quayside.sources import files
from quayside.sources.tables import create_local_df, overwrite_and_commit

# After this many batches, the current rows are compacted into a snapshot, and readers skip earlier batches.
BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class UpsertTable:
    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def _folder(self, kind: str, batch_id: int | str) -> str:
        return f"{self.path}/kind={kind}/batch_id={batch_id}"

    def _committed(self, kind: str) -> list[int]:
        markers = files.glob(self.spark, f"{self._folder(kind, '*')}/{files.COMMITTED}")
        return [
            int(marker.split("/")[-2].removeprefix("batch_id=")) for marker in markers
        ]

    def _current_folders(self) -> list[str]:
        snapshot = max(self._committed("snapshot"), default=-1)
        folders = [
            self._folder("changes", batch_id)
            for batch_id in self._committed("changes")
            if batch_id > snapshot
        ]
        return (
            folders if snapshot < 0 else [self._folder("snapshot", snapshot), *folders]
        )

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        if not (folders := self._current_folders()):
            return create_local_df(self.spark, [], self.schema)
        storage_schema = schemas.columns(
            self.schema, kind=schemas.STRING, batch_id=schemas.LONG
        )
        df = (
            self.spark.read.schema(storage_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        df = df if years is None else df.filter(F.col("year").isin(list(years)))
        return top_k(df, self.keys, [F.desc("batch_id")], 1).select(*self.schema.names)

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Insert or update rows by key. Idempotent per ``batch_id``."""
        if batch_id in self._committed("changes"):
            # A replayed batch must still be evaluated for the stream's state store to advance.
            changes.write.format("noop").mode("append").save()
        else:
            overwrite_and_commit(
                changes.select(*self.schema.names),
                self._folder("changes", batch_id),
                "year",
            )
        if len(self._current_folders()) > BATCHES_PER_SNAPSHOT:
            overwrite_and_commit(
                self.read(), self._folder("snapshot", batch_id), "year"
            )
