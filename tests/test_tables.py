"""Test table contents after partial, empty and interrupted writes."""

import shutil
from pathlib import Path

import pytest

from quayside.schemas import INT, LONG, columns
from quayside.sources.tables import (
    MAX_OPEN_FILES,
    PartitionedTable,
    Table,
    create_local_df,
)
from tests.compare import collect_sorted_rows, stored_files

SCHEMA = columns(year=INT, value_usd=LONG)


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(spark, str(tmp_path / "yearly totals"), SCHEMA)
    partitioned_table.write(create_local_df(spark, [(2023, 1), (2024, 2)], SCHEMA))
    return partitioned_table


def test_replace_overwrites_only_specified_partitions(spark, table):
    table.replace(
        [2024, 2025, 2026], create_local_df(spark, [(2023, 10), (2025, 30)], SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [(2023, 1), (2025, 30)]
    assert table.years() == [2023, 2024, 2025] and table.read([2024, 2026]).isEmpty()


@pytest.mark.parametrize("year_count", [0, 3, MAX_OPEN_FILES + 3])
def test_task_with_mixed_years_writes_all_rows_and_one_file_per_partition(
    spark, tmp_path, year_count
):
    years = list(range(1990, 1990 + year_count))
    original_conf = spark.conf.getAll
    rows = [(year, value) for value in (1, None, 1) for year in years]
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    assert partitioned_table.write(create_local_df(spark, rows, SCHEMA)) == years
    assert collect_sorted_rows(partitioned_table.read()) == [
        (year, value) for year in years for value in (1, 1, None)
    ]
    assert (
        len(partitioned_table.read().inputFiles()) == year_count
        and spark.conf.getAll == original_conf
    )


def write_uncommitted_task_output(
    output_dir: str, partition: str, table: PartitionedTable
) -> None:
    """Simulate the output of a completed task whose job never committed."""
    task_dir = Path(
        output_dir, "_temporary/0/task_202601010000_0001_m_000000", partition
    )
    task_dir.mkdir(parents=True)
    shutil.copy(min(stored_files(table.path)), task_dir / "part-00000-killed.parquet")


def test_staged_append_is_idempotent_and_ignores_uncommitted_files(
    spark, table, tmp_path_factory
):
    staging_dir = str(tmp_path_factory.mktemp("staged"))
    write_uncommitted_task_output(staging_dir, "year=2023", table)
    for _ in range(2):
        table.stage(create_local_df(spark, [(2024, 3)], SCHEMA), staging_dir)
        table.adopt(staging_dir)
    assert collect_sorted_rows(table.read()) == [(2023, 1), (2024, 2), (2024, 3)]


def test_append_ignores_uncommitted_files(spark, table, tmp_path_factory):
    log = Table(spark, str(tmp_path_factory.mktemp("log")), SCHEMA)
    write_uncommitted_task_output(f"{log.path}/edition=current", "", table)
    log.append(create_local_df(spark, [(2024, 3)], SCHEMA))
    assert collect_sorted_rows(log.read()) == [(2024, 3)]
