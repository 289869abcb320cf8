"""Tests for Silver, Gold and the charts on the example dataset, including which data a rerun may rewrite."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quayside.plans import backfill, dimension, layers, quality, surges
from quayside.sources.lake import Lake
from tests.compare import collect_sorted_rows, stored_files
from tests.datasets import (
    DIESEL,
    EXAMPLE_CODES,
    EXAMPLE_RECORDS,
    HORMONES,
    HORSES,
    UNLISTED,
    utc_timestamp,
    make_record,
)


@pytest.fixture(scope="module")
def example_lake(spark, example_dir, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    backfill.backfill(spark, example_dir, lake_dir=lake.root)
    return lake


def test_silver_keeps_all_rows_with_positive_value(example_lake):
    rows = example_lake.silver.read().collect()
    assert (len(rows), sum(row.value_usd for row in rows)) == (11, 3_042_500_000)
    assert [row.ncm_code for row in rows if row.ncm_description is None] == [UNLISTED]


def test_gold_is_stored_in_ranking_order(example_lake):
    part_files = sorted(stored_files(example_lake.gold("SP").path))
    stored_rows = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    assert [
        (row["ncm_code"], row["ncm_description"], row["total_usd"])
        for row in stored_rows
    ] == [
        (DIESEL, "Óleo diesel", 9.0),
        (HORSES, "Cavalos de raça", 2.0),
        (HORMONES, "Outros", 1.0),
        (DIESEL, "Óleo diesel", 9.0),
        (HORMONES, "Outros", 8.0),
        (UNLISTED, None, 0.5),
    ]


def test_bar_chart_race_breaks_ties_by_state_and_keeps_colours_stable(
    spark, empty_dir, example_lake
):
    frames_df = layers.state_race_frames(spark, empty_dir, lake_dir=example_lake.root)
    assert collect_sorted_rows(
        frames_df,
        "year",
        "position",
        "state",
        "bar_index",
        "category_index",
        "label",
        "period",
    ) == [
        (2024, 1, "RJ", 1, 0, "US$ 0.0B", "2024 à 2025"),
        (2024, 2, "SP", 0, 1, "US$ 0.0B", "2024 à 2025"),
        (2025, 1, "RJ", 2, 0, "US$ 3.0B", "2024 à 2025"),
        (2025, 2, "SP", 1, 1, "US$ 0.0B", "2024 à 2025"),
        (2025, 3, None, 0, 2, "US$ 0.0B", "2024 à 2025"),
    ]


def test_product_series_is_filtered_by_state(spark, empty_dir, example_lake):
    rj_series_df = layers.product_series(
        spark, empty_dir, state="RJ", lake_dir=example_lake.root
    )
    assert collect_sorted_rows(rj_series_df) == [
        (2025, 3000.0, "US$ 3000.0M", "2025-2025")
    ]
    sp_series_df = layers.product_series(spark, empty_dir, lake_dir=example_lake.root)
    assert collect_sorted_rows(sp_series_df) == [
        (2024, 1.0, "US$ 1.0M", "2024-2025"),
        (2025, 8.0, "US$ 8.0M", "2024-2025"),
    ]


def test_missing_product_writes_no_report(spark, empty_dir, example_lake):
    series_df = layers.product_series(
        spark, empty_dir, code="00000000", lake_dir=example_lake.root
    )
    assert series_df.isEmpty() and series_df.columns == [
        "year",
        "total_usd_millions",
        "label",
        "period",
    ]
    assert not list(Path(example_lake.root).glob("reports/*00000000*"))


def test_reports_read_from_existing_silver_table(spark, empty_dir, example_lake):
    surges_df = surges.surging_products(spark, empty_dir, lake_dir=example_lake.root)
    assert collect_sorted_rows(
        surges_df, "year", "ncm_code", "product_rank", "growth_pct", "rank_gain"
    ) == [(2025, HORMONES, 2, 700.0, 1)]


def test_bar_chart_race_writes_nothing_for_empty_input(spark, empty_dir, lake_dir):
    assert layers.state_race_frames(spark, empty_dir, lake_dir=lake_dir).isEmpty()
    assert not Path(lake_dir, "reports").exists()


def test_silver_reload_refreshes_gold_and_clears_year_without_positive_values(
    spark, inputs, lake_dir
):
    initial_dir = inputs(
        import_records=[
            make_record(2023, 10),
            make_record(2024, 20),
            make_record(2025, 30),
        ]
    )
    backfill.backfill(spark, initial_dir, lake_dir=lake_dir)

    silver_df = layers.silver_imports(
        spark,
        inputs(import_records=[make_record(2024, 0), make_record(2025, 5)]),
        lake_dir=lake_dir,
    )
    assert collect_sorted_rows(silver_df, "year", "value_usd") == [
        (2023, 10),
        (2025, 5),
    ]
    assert collect_sorted_rows(
        Lake(spark, lake_dir).gold("SP").read(), "year", "value_usd"
    ) == [(2023, 10), (2025, 5)]


def test_backfill_does_not_rewrite_partitions_outside_range(
    spark, example_dir, example_lake
):
    partition_dirs = [
        f"{table.path}/year=2024"
        for table in (example_lake.silver, example_lake.gold("SP"))
    ]
    files_before = list(map(stored_files, partition_dirs))
    rows_before = collect_sorted_rows(example_lake.gold("SP").read().drop("value_usd"))
    assert (
        collect_sorted_rows(
            backfill.backfill(
                spark, example_dir, first_year=2025, lake_dir=example_lake.root
            )
        )
        == rows_before
    )
    assert list(map(stored_files, partition_dirs)) == files_before


def test_catch_up_resumes_failed_run_without_repeating_completed_steps(
    spark, example_dir, lake_dir, monkeypatch
):
    def run_gold_failing_on_2025(lake, years, state):
        if 2025 in years:
            layers.write_gold(lake, years, lake.silver.read(years).limit(1), state)
            raise ConnectionError("the cluster went away")
        layers.run_gold(lake, years, state)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill, "run_gold", run_gold_failing_on_2025)
        backfill.catch_up(spark, example_dir, years_per_step=1, lake_dir=lake_dir)

    lake = Lake(spark, lake_dir)
    completed_dirs = [lake.silver.path, f"{lake.gold('SP').path}/year=2024"]
    files_before = list(map(stored_files, completed_dirs))
    report_df = backfill.catch_up(spark, example_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(report_df) == [
        (2024, 5, 24_000_000, 3, 12.0, 1),
        (2025, 6, 3_018_500_000, 3, 17.5, 2),
    ]
    assert list(map(stored_files, completed_dirs)) == files_before


def test_gold_is_built_only_for_requested_years_with_data(spark, inputs, lake_dir):
    requests = [
        (1, "manual", None, "2024"),
        (2, "scheduled", utc_timestamp(2024), None),
        (3, "manual", utc_timestamp(2025), "x"),
    ]
    data_dir = inputs(
        import_records=EXAMPLE_RECORDS,
        run_requests=[*requests, (4, "manual", None, "2030")],
    )
    assert collect_sorted_rows(
        layers.gold_requested_runs(spark, data_dir, lake_dir=lake_dir)
    ) == [
        (1, 2024, "built", 3, 12.0),
        (2, 2024, "built", 3, 12.0),
        (3, None, "invalid", None, None),
        (4, 2030, "missing", None, None),
    ]
    assert Lake(spark, lake_dir).gold("SP").years() == [2024]


def test_reconciliation_fails_when_silver_is_missing_rows(spark, example_dir, lake_dir):
    silver_table = layers.open_lake(spark, example_dir, lake_dir).silver
    silver_table.replace([2024], silver_table.read().filter(F.col("state") != "RJ"))
    with pytest.raises(ValueError, match=r"\[2024\]"):
        quality.layer_reconciliation(spark, example_dir, lake_dir=lake_dir)


def test_repair_rebuilds_only_out_of_sync_partitions(spark, example_dir, lake_dir):
    lake = Lake(spark, lake_dir)
    backfill.backfill(spark, example_dir, lake_dir=lake_dir)
    files_2025 = stored_files(f"{lake.gold('SP').path}/year=2025")
    lake.silver.write(
        lake.silver.read([2024]).replace({HORSES: UNLISTED, "Outros": "Hormônios"})
    )

    report_df = layers.gold_repair(spark, example_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(report_df) == [
        (2024, "SP", 1, 1, 1, True),
        (2025, "SP", 0, 0, 0, False),
    ]
    assert stored_files(f"{lake.gold('SP').path}/year=2025") == files_2025
    assert collect_sorted_rows(
        layers.gold_repair(spark, example_dir, lake_dir=lake_dir), "rebuilt"
    ) == [(False,), (False,)]


def test_compaction_sorts_within_files_and_preserves_rows(spark, awkward_dir, lake_dir):
    silver_table = layers.open_lake(spark, awkward_dir, lake_dir).silver
    silver_table.write(silver_table.read([2024]).repartition(5))
    rows_before = collect_sorted_rows(silver_table.read())
    files_2025 = stored_files(f"{silver_table.path}/year=2025")

    layers.silver_compaction(spark, awkward_dir, years=[2024], lake_dir=lake_dir)
    (part_file,) = stored_files(f"{silver_table.path}/year=2024")
    states = [
        state
        for state in pq.ParquetFile(part_file).read()["state"].to_pylist()
        if state is not None
    ]
    assert states == sorted(states)
    assert (
        collect_sorted_rows(silver_table.read()) == rows_before
        and stored_files(f"{silver_table.path}/year=2025") == files_2025
    )


@pytest.fixture(scope="module")
def reworded_dir(inputs) -> str:
    payloads = [
        '{"codigo_ncm": "0101.21.00", "descricao_ncm": "Reprodutores"}',
        '{"codigo_ncm": "2710.19.21"}',
    ]
    snapshots = [
        (snapshot_id, utc_timestamp(2026), payload)
        for snapshot_id, payload in enumerate(payloads)
    ]
    return inputs(
        import_records=EXAMPLE_RECORDS, ncm_codes=EXAMPLE_CODES, ncm_snapshots=snapshots
    )


def test_description_update_refreshes_gold_and_is_idempotent(
    spark, reworded_dir, lake_dir
):
    lake = Lake(spark, lake_dir)
    layers.gold_product_ranking(spark, reworded_dir, year=2024, lake_dir=lake_dir)
    files_2025 = stored_files(f"{lake.silver.path}/year=2025")

    updates_df = dimension.silver_redescribe(spark, reworded_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(updates_df) == [
        (2024, HORSES, "Cavalos de raça", "Reprodutores", 1, 2_000_000)
    ]
    assert collect_sorted_rows(lake.gold("SP").read(), "ncm_description") == [
        ("Outros",),
        ("Reprodutores",),
        ("Óleo diesel",),
    ]
    assert stored_files(f"{lake.silver.path}/year=2025") == files_2025

    files_after_update = stored_files(lake.silver.path)
    assert dimension.silver_redescribe(spark, reworded_dir, lake_dir=lake_dir).isEmpty()
    assert stored_files(lake.silver.path) == files_after_update

    reloaded_df = layers.silver_imports(spark, reworded_dir, lake_dir=lake_dir)
    assert (HORSES, "Reprodutores") in collect_sorted_rows(
        reloaded_df, "ncm_code", "ncm_description"
    )


def test_silver_load_and_description_update_write_without_sort_or_shuffle(
    spark, reworded_dir, lake_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_explain(writer, path):
        original_write(writer, path)
        if path == Lake(spark, lake_dir).silver.path:
            # Only an INSERT plan shows the implicit sort that Spark may add to a write.
            explain_sql = "EXPLAIN INSERT INTO {silver} BY NAME SELECT * FROM {rows}"
            session = writer._df.sparkSession
            plans.append(
                session.sql(
                    explain_sql, silver=session.read.parquet(path), rows=writer._df
                )
                .first()
                .plan
            )
            # A job in another thread would fail if this setting changed between planning and starting its write.
            assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_explain)
    dimension.silver_redescribe(spark, reworded_dir, lake_dir=lake_dir)
    assert len(plans) == 2
    for plan in plans:
        assert (
            "WriteFiles" in plan
            and "Sort [" not in plan
            and "Exchange hashpartitioning" not in plan
        )


def test_description_update_preserves_duplicates_nulls_and_malformed_codes(
    spark, inputs, lake_dir
):
    codes = [HORSES, HORSES, DIESEL, None, "", "0101.21.00"]
    records = [
        make_record(year, 5, code, None, None, None)
        for code in codes
        for year in (2025, 2023, 2024)
    ]
    snapshots = [
        (
            1,
            utc_timestamp(2026),
            '{"codigo_ncm": "0101.21.00", "descricao_ncm": "Reprodutores"}',
        )
    ]
    data_dir = inputs(
        import_records=records,
        ncm_codes=[(DIESEL, "Óleo diesel")],
        ncm_snapshots=snapshots,
    )

    updates_df = dimension.silver_redescribe(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(updates_df) == [
        (year, HORSES, None, "Reprodutores", 2, 10) for year in (2023, 2024, 2025)
    ]
    descriptions = {HORSES: "Reprodutores", DIESEL: "Óleo diesel"}
    expected = [
        (year, None, None, None, 5, "IMPORT", code, descriptions.get(code))
        for year, _, code, *_ in records
    ]
    assert Counter(collect_sorted_rows(Lake(spark, lake_dir).silver.read())) == Counter(
        expected
    )


def test_description_update_rerun_completes_failed_gold_refresh(
    spark, reworded_dir, lake_dir, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("the cluster went away")

    layers.gold_product_ranking(spark, reworded_dir, year=2024, lake_dir=lake_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(dimension, "refresh_gold", raise_connection_error)
        dimension.silver_redescribe(spark, reworded_dir, lake_dir=lake_dir)

    dimension.silver_redescribe(spark, reworded_dir, lake_dir=lake_dir)
    assert (HORSES, "Reprodutores") in collect_sorted_rows(
        Lake(spark, lake_dir).gold("SP").read(), "ncm_code", "ncm_description"
    )


def test_dimension_upsert_is_idempotent_and_enriches_later_loads(
    spark, reworded_dir, lake_dir
):
    dimension.product_dimension_upsert(spark, reworded_dir, lake_dir=lake_dir)
    first_run_rows = collect_sorted_rows(Lake(spark, lake_dir).products.read())
    rerun_df = dimension.product_dimension_upsert(
        spark, reworded_dir, lake_dir=lake_dir
    )
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "retained"}
    assert collect_sorted_rows(Lake(spark, lake_dir).products.read()) == first_run_rows

    silver_df = layers.silver_imports(spark, reworded_dir, lake_dir=lake_dir)
    assert (HORSES, "Reprodutores") in collect_sorted_rows(
        silver_df, "ncm_code", "ncm_description"
    )
