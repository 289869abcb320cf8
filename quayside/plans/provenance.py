"""Load multiple sources into one lake and track each year's provenance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import gold
from quayside.operators.gold import DEFAULT_STATE
from quayside.plans.common import (
    read_products_for_lake,
    read_deliveries,
    read_raw,
    read_revisions,
)
from quayside.plans.ingestion import ingest
from quayside.plans.layers import load_first_publications, run_gold
from quayside.plans.revisions import reload_years
from quayside.session import materialize
from quayside.sources.lake import Lake


def summarize_loaded_years(lake: Lake, state: str = DEFAULT_STATE) -> DataFrame:
    """Return each logged year's ``source``, ``version``, Silver row count and total, and the state's Gold total."""
    silver_totals = gold.sum_and_count(lake.silver.read(), "year").toDF(
        "year", "silver_rows", "silver_usd"
    )
    return (
        lake.year_log.table.read()
        .join(silver_totals, "year", "left")
        .join(gold.sum_dollars(lake.gold(state).read(), "year"), "year", "left")
        .fillna(0, ["silver_rows", "silver_usd", "value_usd"])
        .select(
            "year",
            "source",
            "version",
            "silver_rows",
            "silver_usd",
            gold.in_millions("gold_usd_millions"),
        )
    )


def year_provenance(
    spark: SparkSession,
    data_dir: str,
    *,
    sources: tuple[str, ...] = ("records", "revision", "file", "revision"),
    state: str = DEFAULT_STATE,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load first publications, revisions and downloaded files in the given order, and report each year's provenance.

    Each load fully overwrites the years in its source and leaves other years unchanged. The snapshot
    after each load is read from the lake's year log and tables.
    """
    lake = Lake(spark, lake_dir)
    products = read_products_for_lake(lake, data_dir)

    def load_records() -> None:
        run_gold(
            lake,
            load_first_publications(lake, read_raw(spark, data_dir), products),
            state,
        )

    def load_revisions() -> None:
        reload_years(lake, read_revisions(spark, data_dir), products, state)

    def load_files() -> None:
        ingest(
            lake,
            *read_deliveries(spark, data_dir),
            products,
            lambda years: run_gold(lake, years, state),
        )

    loaders = {"records": load_records, "revision": load_revisions, "file": load_files}
    snapshots = []
    if not sources or not set(sources) <= set(loaders):
        raise ValueError(f"sources must be some of {', '.join(loaders)}")
    for load_num, source in enumerate(sources, 1):
        loaders[source]()
        snapshots.append(
            materialize(
                summarize_loaded_years(lake, state).select(
                    F.lit(load_num).alias("load_number"), "*"
                )
            )
        )
    return reduce(DataFrame.union, snapshots)
