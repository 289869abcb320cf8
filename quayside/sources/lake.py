"""Storage layout of the data lake's tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.session import make_unique_path
from quayside.sources import files
from quayside.sources.bronze import Bronze
from quayside.sources.tables import PartitionedTable, Table
from quayside.sources.year_log import YearLog

_GOLD_PREFIX = "gold/product_ranking_"


class SilverChange(NamedTuple):
    """The changed Silver ``years``, and ``rows`` that give the same product totals but are cheaper to read."""

    years: Collection[int]
    rows: DataFrame


class Lake:
    """A medallion data lake at ``root``, which defaults to a unique path under the shared directory.

    Bronze holds the raw yearly files, Silver the cleaned records enriched with product descriptions,
    and Gold a product ranking for each requested state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        landing_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = (make_unique_path(spark, "lake") if root is None else root).rstrip(
            "/"
        )
        self.bronze = Bronze(spark, landing_dir or self.path("bronze"))
        self.parsed_deliveries = self.partitioned_table(
            "parsed/deliveries", schemas.PARSED_LINES, "delivery_id"
        )
        self.parsed_plain_files = self.partitioned_table(
            "parsed/plain_files", schemas.PARSED_LINES, "delivery_id"
        )
        self.products = self.table("nomenclature/products", schemas.PRODUCTS)
        self.silver = self.partitioned_table("silver/imports", schemas.SILVER)
        self.gold_requests = self.table("logs/gold_requests", schemas.RUN_REQUESTS)
        self.delivery_log = self.table("logs/deliveries", schemas.DELIVERY_LOG)
        self.plain_file_log = self.table("logs/plain_files", schemas.DELIVERY_LOG)
        self.year_log = YearLog(self.table("logs/years", schemas.YEAR_LOG))
        self.backfill_log = self.table("logs/backfill", schemas.BACKFILL_LOG)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self.path(name), schema)

    def partitioned_table(
        self, name: str, schema: StructType, partition_column: str = "year"
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), schema, partition_column)

    def gold(self, state: str) -> PartitionedTable:
        """Return a state's product ranking table. Each state has its own, as writes overwrite whole year partitions."""
        return self.partitioned_table(
            _GOLD_PREFIX + quote(state, safe=""), schemas.GOLD
        )

    def gold_states(self) -> list[str]:
        """List the states that have a product ranking table."""
        table_dirs = files.glob(self.spark, self.path(f"{_GOLD_PREFIX}*"))
        return [
            unquote(table_dir.rpartition(_GOLD_PREFIX)[2]) for table_dir in table_dirs
        ]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema)
        table.replace(df)
        return table.read()

    def summary(
        self,
        name: str,
        summarize: Callable[[DataFrame], DataFrame],
        change: SilverChange | None = None,
    ) -> DataFrame:
        """Refresh and return a small per-``year`` summary of Silver, running ``summarize`` only on years with new files."""
        summary_schema = summarize(self.silver.read([])).schema
        table = self.table(
            name, schemas.columns(summary_schema, fingerprint=schemas.STRING)
        )
        stored_fingerprints = (
            dict(table.read().select("year", "fingerprint").distinct().collect())
            if table.exists()
            else {}
        )
        current_fingerprints = self.silver.fingerprints()
        if stale_years := {
            year
            for year in current_fingerprints
            if stored_fingerprints.get(year) != current_fingerprints[year]
        }:
            provided_years = stale_years.intersection(change.years if change else ())
            refreshed_df = summarize(self.silver.read(stale_years - provided_years))
            if provided_years:
                refreshed_df = refreshed_df.union(
                    summarize(change.rows.filter(F.col("year").isin(provided_years)))
                )
            fingerprint_map = F.map_from_arrays(
                F.lit(list(current_fingerprints)),
                F.lit(list(current_fingerprints.values())),
            )
            refreshed_df = refreshed_df.withColumn(
                "fingerprint", fingerprint_map[F.col("year")]
            )
            table.replace(
                table.read()
                .filter(~F.col("year").isin(stale_years))
                .union(refreshed_df)
            )
        return table.read().drop("fingerprint")
