"""The Bronze layer: a byte-for-byte copy of every download, stored under its yearly file name.

A download lands in ``delivery_id=<id>/file_name=IMP_<year>.csv`` as part files that reproduce the original
when concatenated in name order. A correction gets a new id and therefore a new path, so a bad download
never overwrites existing data, and a file stream, which ignores rewritten paths, sees every correction.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import schemas
from quayside.functions.delimited import encode_line
from quayside.operators.joins import join_lookup
from quayside.sources import files
from quayside.sources.inputs import FILE_STREAM_OPTIONS
from quayside.sources.tables import create_local_df, overwrite_partitions

_LANDED_PATH = re.compile(r"delivery_id=(-?\d+)/file_name=IMP_(-?\d+)\.csv$")
_PARTITIONS = schemas.columns(delivery_id=schemas.LONG, file_name=schemas.STRING)
_LINES = schemas.columns(
    delivery_id=schemas.LONG,
    raw_line=schemas.BINARY,
    piece=schemas.STRING,
    size=schemas.LONG,
)


def file_name(year: Column) -> Column:
    return F.concat(F.lit("IMP_"), year.cast("string"), F.lit(".csv"))


def extract_delivery_id(path: Column) -> Column:
    """Extract the delivery id from the path of a landed part file."""
    return F.regexp_extract(
        path, r"delivery_id=(-?\d+)/file_name=[^/]+/[^/]+$", 1
    ).try_cast("long")


@dataclass(frozen=True, order=True)
class LandedFile:
    delivery_id: int
    year: int
    path: str


@dataclass(frozen=True)
class Bronze:
    spark: SparkSession
    path: str

    def land(self, deliveries_df: DataFrame, lines_df: DataFrame) -> None:
        """Write the given deliveries in one job, skipping those that have already landed.

        The sort range-partitions the lines, so a large file is written by many tasks in parallel.
        """
        new_df = deliveries_df.filter(
            ~F.col("delivery_id").isin([file.delivery_id for file in self.files()])
        )
        metadata_df = new_df.select(
            "delivery_id", file_name(F.col("file_year")).alias("file_name"), "header"
        )
        headers_df = metadata_df.select(
            *_PARTITIONS.names, encode_line(F.col("header")).alias("raw_line")
        )
        data_lines_df = join_lookup(
            lines_df,
            metadata_df.drop("header"),
            "delivery_id",
            how="inner",
            check_unique=False,
        )
        sorted_df = data_lines_df.unionByName(
            headers_df, allowMissingColumns=True
        ).orderBy(*_PARTITIONS.names, F.asc_nulls_first("line_id"))
        # The cast reinterprets the bytes without decoding them, and the text writer outputs them unchanged.
        output_df = sorted_df.select(
            *_PARTITIONS.names, F.col("raw_line").cast("string")
        )
        overwrite_partitions(output_df, *_PARTITIONS.names).text(
            self.path, lineSep="\n"
        )

    def files(self) -> list[LandedFile]:
        """List the landed files, oldest delivery first."""
        paths = files.glob(self.spark, f"{self.path}/delivery_id=*/file_name=IMP_*.csv")
        matches = filter(None, map(_LANDED_PATH.search, paths))
        return sorted(
            LandedFile(int(match[1]), int(match[2]), match.string) for match in matches
        )

    def newest_files(self) -> dict[int, LandedFile]:
        return {file.year: file for file in self.files()}

    def file_of(self, year: int) -> LandedFile:
        """Return the latest file for ``year``, or raise ``FileNotFoundError`` if there is none."""
        if (file := self.newest_files().get(year)) is None:
            raise FileNotFoundError(f"no file for {year} has landed in {self.path}")
        return file

    def _scan(self, landed_files: Sequence[LandedFile]) -> DataFrame:
        if not landed_files:
            return create_local_df(self.spark, [], _LINES)
        reader = self.spark.read.schema(
            schemas.columns(_PARTITIONS, value=schemas.STRING)
        ).option("basePath", self.path)
        return reader.text(
            [file.path for file in landed_files], lineSep="\n"
        ).selectExpr(
            "delivery_id",
            "binary(value) AS raw_line",
            "_metadata.file_name AS piece",
            "_metadata.file_size AS size",
        )

    def lines(self, landed_files: Sequence[LandedFile]) -> DataFrame:
        """Return ``delivery_id`` and ``raw_line`` for every line of the files, including headers."""
        return self._scan(landed_files).select("delivery_id", "raw_line")

    def measure(self, landed_files: Sequence[LandedFile]) -> DataFrame:
        """Return the line count (``file_lines``) and size (``file_bytes``) of each file as stored on disk."""
        part_stats_df = (
            self._scan(landed_files).groupBy("delivery_id", "piece", "size").count()
        )
        return part_stats_df.groupBy("delivery_id").agg(
            F.sum("count").alias("file_lines"), F.sum("size").alias("file_bytes")
        )

    def watch(self) -> DataFrame:
        """Stream the ``delivery_id`` of each new part file without reading its contents."""
        files.make_dir(self.spark, self.path)
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(schema)
            .options(**FILE_STREAM_OPTIONS)
        )
        return reader.load(self.path).select(
            extract_delivery_id(F.col("path")).alias("delivery_id")
        )
