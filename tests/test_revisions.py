"""Test applying revisions: year partition overwrites, failure handling and idempotency."""

import pytest
from pyspark.sql import functions as F

from quayside.plans import backfill, layers, quality, revisions
from quayside.plans.common import read_products, read_revisions
from quayside.sources.lake import Lake
from tests.compare import collect_sorted_rows, stored_files
from tests.datasets import DIESEL, HORMONES, HORSES, make_record, revision


@pytest.fixture(scope="module")
def revised_dir(inputs) -> str:
    return inputs(
        import_records=[
            make_record(2023, 10),
            make_record(2024, 20),
            make_record(2024, 7, DIESEL, "RJ"),
            make_record(2025, 30),
        ],
        import_revisions=[
            *revision(1, make_record(2024, 99)),
            *revision(2, make_record(2024, 15), make_record(2024, 4, HORSES, "RJ")),
            *revision(3, make_record(2025, 0)),
        ],
    )


def test_reload_overwrites_revised_years_in_silver_and_all_gold_tables(
    spark, revised_dir, lake_dir
):
    lake = Lake(spark, lake_dir)
    backfill.backfill(spark, revised_dir, lake_dir=lake_dir)
    layers.build_gold(lake, [2024], "RJ")
    unrevised_files = stored_files(f"{lake.silver.path}/year=2023")

    report = revisions.reload_revised_years(spark, revised_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(report, "year", "value_usd", "revision_id") == [
        (2023, 10, None),
        (2024, 4, 2),
        (2024, 15, 2),
    ]
    assert collect_sorted_rows(lake.gold("SP").read(), "year", "value_usd") == [
        (2023, 10),
        (2024, 15),
    ]
    assert collect_sorted_rows(lake.gold("RJ").read(), "year", "value_usd") == [
        (2024, 4)
    ]
    assert stored_files(f"{lake.silver.path}/year=2023") == unrevised_files

    files_after_reload = stored_files(lake.silver.path)
    revisions.reload_revised_years(spark, revised_dir, lake_dir=lake_dir)
    assert stored_files(lake.silver.path) == files_after_reload

    silver_after_reimport = layers.silver_imports(spark, revised_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(silver_after_reimport, "value_usd") == [
        (4,),
        (10,),
        (15,),
    ]


def test_reloaded_years_are_reconciled_against_loaded_revision(
    spark, revised_dir, lake_dir
):
    revisions.reload_revised_years(spark, revised_dir, lake_dir=lake_dir)
    reconciliation = quality.layer_reconciliation(spark, revised_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(reconciliation, "year", "bronze_rows", "silver_usd") == [
        (2023, 1, 10),
        (2024, 2, 19),
        (2025, 1, 0),
    ]


def test_failed_reload_preserves_existing_partitions(spark, revised_dir, lake_dir):
    lake = layers.open_lake(spark, revised_dir, lake_dir)
    rows_before = collect_sorted_rows(lake.silver.read())
    failing_column = F.when(
        F.col("vl_fob") == 4, F.raise_error("disk failed")
    ).otherwise(F.col("co_pais"))
    revised_records = read_revisions(spark, revised_dir).withColumn(
        "co_pais", failing_column
    )
    with pytest.raises(Exception, match="disk failed"):
        revisions.reload_years(lake, revised_records, read_products(spark, revised_dir))
    assert (
        collect_sorted_rows(lake.silver.read()) == rows_before
        and lake.year_log.versions("revision") == {}
    )


def test_merge_applies_and_publishes_changes_idempotently(spark, revised_dir, lake_dir):
    expected_changes = [
        (2024, "RJ", HORSES, "insert", None, 4),
        (2024, "RJ", DIESEL, "delete", 7, None),
        (2024, "SP", HORMONES, "update", 20, 15),
        (2025, "SP", HORMONES, "delete", 30, None),
    ]
    assert (
        collect_sorted_rows(
            revisions.gold_revision_merge(spark, revised_dir, lake_dir=lake_dir)
        )
        == expected_changes
    )
    totals = spark.read.parquet(f"{lake_dir}/gold/product_totals")
    assert collect_sorted_rows(totals, "year", "value_usd") == [
        (2023, 10),
        (2024, 4),
        (2024, 15),
    ]

    files_after_merge = stored_files(lake_dir)
    assert (
        collect_sorted_rows(
            revisions.gold_revision_merge(spark, revised_dir, lake_dir=lake_dir)
        )
        == expected_changes
    )
    assert stored_files(lake_dir) == files_after_merge


def test_surge_corrected_by_revision_is_withdrawn(spark, revised_dir):
    surge_statuses = revisions.surges_after_revision(spark, revised_dir)
    assert collect_sorted_rows(surge_statuses) == [
        (2024, "SP", HORMONES, "withdrawn", 100.0, None)
    ]
