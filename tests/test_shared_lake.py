"""Test that year partitions, Gold tables and reports stay consistent when jobs share a lake."""

from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from quayside.plans import (
    backfill,
    growth,
    ingestion,
    layers,
    markets,
    quality,
    revisions,
    steps,
)
from quayside.plans.provenance import summarize_loaded_years
from quayside.plans.reports import RaceChart, SeriesChart, read_chart
from quayside.sources.lake import Lake
from quayside.streaming import records, refresh
from tests.compare import collect_sorted_rows, stored_files
from tests.datasets import HEADER, HORMONES, make_delivery_tables, make_record, revision

# USD totals keyed by (year, source, version).
INITIAL_TOTALS = {
    (2022, "records", None): 2,
    (2024, "records", None): 4,
    (2025, "records", None): 5,
}
REVISED_TOTALS = {(2024, "revision", 6): 0, (2025, "revision", 7): 77}
FILE_TOTALS = {(2023, "file", 1): 300, (2025, "file", 2): 500}

LOADERS = {
    ingestion.yearly_ingestion: FILE_TOTALS,
    backfill.backfill: INITIAL_TOTALS,
    revisions.reload_revised_years: REVISED_TOTALS,
    refresh.refresh_incremental: REVISED_TOTALS,
    steps.write_year_sorted: {},
}


@pytest.fixture(scope="module")
def data_dir(inputs) -> str:
    files = [
        (version, year, 200, HEADER, [f"{year};01;{HORMONES};1;SP;{usd}"])
        for (year, _, version), usd in FILE_TOTALS.items()
    ]
    return inputs(
        import_records=[
            make_record(year, usd) for (year, _, _), usd in INITIAL_TOTALS.items()
        ],
        import_revisions=[
            revision(version, make_record(year, usd))[0]
            for (year, _, version), usd in REVISED_TOTALS.items()
        ],
        **make_delivery_tables(*files),
    )


def test_loader_pairs_can_run_in_either_order(spark, data_dir):
    def check_loader_pair(pair):
        lake, years = Lake(spark), set()
        for loader in pair:
            loader(spark, data_dir, lake_dir=lake.root)
            loaded_versions = {
                (year, *entry[:2]) for year, entry in lake.year_log.read().items()
            }
            assert loader is backfill.backfill or loaded_versions >= set(
                LOADERS[loader]
            ), pair
            years |= {year for year, _, _ in loaded_versions | set(LOADERS[loader])}

        quality.layer_reconciliation(spark, data_dir, lake_dir=lake.root)
        totals = {
            tuple(row[:3]): row.silver_usd
            for row in summarize_loaded_years(lake).collect()
        }
        assert {year for year, _, _ in totals} == years and totals.items() <= (
            INITIAL_TOTALS | REVISED_TOTALS | FILE_TOTALS
        ).items(), pair

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(check_loader_pair, permutations(LOADERS, 2)))


def test_reingestion_restores_overwritten_year_without_reparsing(
    spark, data_dir, lake_dir
):
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    parsed_files = stored_files(f"{lake_dir}/parsed")
    revisions.reload_revised_years(spark, data_dir, lake_dir=lake_dir)
    silver = ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(silver, "year", "value_usd") == [
        (2023, 300),
        (2025, 500),
    ]
    assert stored_files(f"{lake_dir}/parsed") == parsed_files


def test_reingesting_previous_source_reverts_uncommitted_load(
    spark, data_dir, lake_dir, monkeypatch
):
    def crash(*_):
        raise ConnectionError("the cluster went away")

    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(revisions, "run_gold", crash)
        revisions.reload_revised_years(spark, data_dir, lake_dir=lake_dir)
    assert (2025, 500) in collect_sorted_rows(
        ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir),
        "year",
        "value_usd",
    )


def test_pipeline_builds_all_reports_for_each_state_after_prior_ingestion(
    spark, inputs, lake_dir
):
    lines = [f"2025;01;{HORMONES};1;{state};9" for state in ("SP", "RJ")]
    data_dir = inputs(**make_delivery_tables((1, 2025, 200, HEADER, lines)))
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    for state in ("SP", "RJ"):
        reports = ingestion.files_to_reports(
            spark, data_dir, state=state, lake_dir=lake_dir
        )
        assert collect_sorted_rows(reports, "report") == [
            ("gold",),
            ("race",),
            ("race",),
            ("series",),
        ]


@pytest.mark.parametrize(
    "loader", [revisions.reload_revised_years, refresh.refresh_incremental]
)
def test_revision_propagates_to_charts_and_sketches(spark, data_dir, lake_dir, loader):
    lake = Lake(spark, lake_dir)
    layers.state_race_frames(spark, data_dir, k=3, lake_dir=lake_dir)
    layers.product_series(spark, data_dir, lake_dir=lake_dir)
    assert (
        markets.approx_distinct_lanes(spark, data_dir, lake_dir=lake_dir).count() == 3
    )

    # Corrupt the unrevised partition to verify that it is never read.
    for path in stored_files(f"{lake.silver.path}/year=2022"):
        with open(path, "r+b") as file:
            file.truncate(10)
    loader(spark, data_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(read_chart(lake, RaceChart(3)), "year", "total_usd") == [
        (2022, 2e-9),
        (2025, 77e-9),
    ]
    assert collect_sorted_rows(
        read_chart(lake, SeriesChart()), "year", "total_usd_millions"
    ) == [(2022, 2e-6), (2025, 77e-6)]
    assert collect_sorted_rows(
        markets.approx_distinct_lanes(spark, data_dir, lake_dir=lake_dir), "year"
    ) == [(2022,), (2025,)]


def test_price_volume_split_uses_loaded_revisions(spark, inputs, lake_dir):
    initial_records = [make_record(2024, 10), make_record(2025, 20)]
    data_dir = inputs(
        import_records=initial_records,
        import_revisions=revision(1, make_record(2025, 30)),
    )
    revisions.reload_revised_years(spark, data_dir, lake_dir=lake_dir)
    expected = growth.price_volume_split(
        spark, inputs(import_records=[make_record(2024, 10), make_record(2025, 30)])
    )
    assert (
        collect_sorted_rows(
            growth.price_volume_split(spark, data_dir, lake_dir=lake_dir)
        )
        == collect_sorted_rows(expected)
        != []
    )


def test_gold_only_lake_returns_full_series_and_repair_preserves_gold(
    spark, data_dir, lake_dir
):
    lake = Lake(spark, lake_dir)
    layers.write_gold(lake, [2022, 2024], layers.silver_imports(spark, data_dir))
    files_before = stored_files(lake.gold("SP").path)
    assert collect_sorted_rows(
        layers.product_series(spark, data_dir, lake_dir=lake_dir), "year"
    ) == [(2022,), (2024,)]
    layers.gold_repair(spark, data_dir, lake_dir=lake_dir)
    assert stored_files(lake.gold("SP").path) == files_before


@pytest.mark.parametrize(
    ("job", "chart"),
    [(layers.state_race_frames, RaceChart()), (layers.product_series, SeriesChart())],
)
def test_chart_rows_are_stored_and_returned_in_plot_order(
    spark, medium_dir, lake_dir, job, chart
):
    for _ in range(2):
        rows = job(spark, medium_dir, lake_dir=lake_dir).collect()
        returned_keys = [tuple(row[name] for name in chart.order) for row in rows]
        (part_file,) = stored_files(chart.table(Lake(spark, lake_dir)).path)
        stored_keys = [
            tuple(row[name] for name in chart.order)
            for row in pq.ParquetFile(part_file).read().to_pylist()
        ]
        assert (
            returned_keys == stored_keys == sorted(stored_keys) and len(stored_keys) > 5
        )


def test_streaming_and_batch_jobs_share_silver_without_double_counting(
    spark, data_dir, empty_dir, lake_dir
):
    steps.write_year(spark, data_dir, year=2024, lake_dir=lake_dir)
    ingestion.yearly_ingestion(spark, data_dir, lake_dir=lake_dir)
    records.stream_silver_append(spark, data_dir, lake_dir=lake_dir)
    layers.silver_imports(spark, data_dir, lake_dir=lake_dir)

    ranking = layers.gold_product_ranking(
        spark, empty_dir, year=2024, lake_dir=lake_dir
    )
    assert collect_sorted_rows(ranking, "total_usd") == [(4e-6,)]
    totals = markets.state_totals(spark, empty_dir, lake_dir=lake_dir)
    assert collect_sorted_rows(totals, "year", "total_usd") == [
        (2022, 2e-9),
        (2023, 300e-9),
        (2024, 4e-9),
        (2025, 500e-9),
    ]
