"""Test the physical plan properties that jobs rely on to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.catalog import load_jobs
from quayside.operators import gold, markets, quality, silver
from quayside.operators.joins import join_lookup, aggregate_for_skew_join
from quayside.plans import layers
from quayside.plans.common import read_products, read_raw, read_records, read_totals
from quayside.session import make_unique_path
from quayside.sources.tables import PartitionedTable
from tests.compare import with_row_counter, collect_sorted_rows
from tests.datasets import make_record


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("\n+- == Initial Plan ==")[0]

    return get_final_plan


def test_silver_is_built_without_shuffling_records(spark, small_dir, plan_of):
    plan = plan_of(
        silver.to_silver(read_raw(spark, small_dir), read_products(spark, small_dir))
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "GreaterThan(vl_fob,0)" in plan and "co_urf" not in plan


def test_oversized_dimension_is_salted_and_not_broadcast(spark, small_dir, plan_of):
    records = read_records(spark, small_dir)
    products = read_products(spark, small_dir)
    plan = plan_of(join_lookup(records, products, "ncm_code", broadcast_bytes=1_000))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(ncm_code#\d+, _salt", plan
    )


def test_join_to_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    df = session.range(50_000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    assert "skew=true" in plan_of(
        df.join(aggregate_for_skew_join(df, "key", F.min("id")), "key")
    )


def test_reading_one_silver_year_prunes_other_partitions(
    spark, example_dir, lake_dir, plan_of
):
    plan = plan_of(
        df := layers.open_lake(spark, example_dir, lake_dir).silver.read([2024])
    )
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2024", plan)
    assert all("/year=2024/" in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "name",
    [
        "bronze_column_profile",
        "early_surge_backtest",
        "feed_drift",
        "growth_contributors",
        "growth_shift_share",
        "heavy_lanes",
        "import_price_index",
        "product_value_classes",
        "state_product_ranking",
        "state_specialisation",
        "surging_products",
        "top_products_with_rest",
    ],
)
def test_records_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(load_jobs()[name](spark, small_dir))
    (scan,) = re.finditer(r"FileScan parquet \[co_ano", plan)
    assert "partial_" in plan[: scan.start()].rpartition("Exchange hashpartitioning")[2]
    assert not re.search("Python|CartesianProduct|BroadcastNestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name",
    ["bronze_inspect", "growth_contributors", "heavy_lanes", "top_products_with_rest"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(load_jobs()[name](spark, small_dir))
    )


def test_duplicate_detection_repartitions_before_aggregating(spark, inputs, plan_of):
    data_dir = inputs(
        import_records=[make_record(2025, value) for value in (1, 2, 2, 3)]
    )
    _, before_shuffle = plan_of(load_jobs()["repeated_records"](spark, data_dir)).split(
        "Exchange hashpartitioning"
    )
    assert "Aggregate" not in before_shuffle


@pytest.mark.parametrize("waves", [2, 6])
def test_duplicate_detection_parallelism_scales_with_record_count(spark, waves):
    num_tasks = waves * spark.sparkContext.defaultParallelism
    raw = spark.range(500 * num_tasks).selectExpr("id DIV 2 AS vl_fob")
    duplicates = quality.find_duplicates(raw, records_per_task=500)
    partition_sizes = [
        size
        for _, size in duplicates.groupBy(F.spark_partition_id())
        .sum("copies")
        .collect()
    ]
    assert (
        len(partition_sizes) == num_tasks
        and sum(partition_sizes) == 500 * num_tasks
        and max(partition_sizes) < 750
    )


def test_duplicate_detection_counts_hot_keys_map_side(spark, inputs, plan_of):
    # Spark's hash functions skip nulls, so these two records have the same hash.
    hot_record = make_record(2025, 7, via="01", office=None)
    colliding_record = make_record(2025, 7, via=None, office="01")
    other_records = [
        make_record(2025, value) for value in [*range(-1, 1_000), -1, 5, None, None]
    ]
    raw = read_raw(
        spark,
        inputs(
            import_records=[hot_record] * 5_000 + [colliding_record] * 2 + other_records
        ),
    )
    duplicates = quality.find_duplicates(raw, records_per_task=500)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_count", plan_of(duplicates)
    )
    assert collect_sorted_rows(
        duplicates, "vl_fob", "co_via", "copies", "surplus_usd"
    ) == [
        (-1, "01", 2, 0),
        (5, "01", 2, 5),
        (7, "01", 5_000, 34_993),
        (7, None, 2, 7),
        (None, "01", 2, 0),
    ]


def test_cube_does_not_shuffle_by_product_after_expansion(spark, small_dir, plan_of):
    expansion_plan, totals_plan = plan_of(
        markets.build_cube(read_records(spark, small_dir))
    ).rsplit("Exchange ", 1)
    (shuffle,) = re.findall("Exchange .*", expansion_plan)
    assert "chapter" in shuffle and "ncm_code" not in shuffle
    assert not re.search("Expand|Generate", totals_plan)


@pytest.mark.parametrize("waves", [3, 6])
def test_cube_parallelism_scales_with_chapter_size(spark, inputs, plan_of, waves):
    num_tasks = waves * spark.sparkContext.defaultParallelism
    rows = [
        make_record(2025, 2, f"84{product:06d}") for product in range(10 * num_tasks)
    ]
    cube = markets.build_cube(
        read_records(spark, inputs(import_records=rows)), totals_per_task=10
    )
    assert re.search(
        rf"rangepartitioning\(ncm_code#\d+ ASC NULLS FIRST, {num_tasks}\)",
        plan_of(cube),
    )
    assert collect_sorted_rows(cube, "rolled_up", "value_usd", "product_count") == [
        (grouping_id, 2 * len(rows), len(rows)) for grouping_id in range(16)
    ]


def test_race_chart_scans_silver_once_across_runs(
    spark, example_dir, lake_dir, monkeypatch
):
    lake = layers.open_lake(spark, example_dir, lake_dir)
    rows_read = spark.sparkContext.accumulator(0)
    record_count = lake.silver.read().count()
    original_read = PartitionedTable.read

    def read_with_counter(table, partitions=None):
        return (
            with_row_counter(original_read(table, partitions), rows_read)
            if table == lake.silver
            else original_read(table, partitions)
        )

    monkeypatch.setattr(PartitionedTable, "read", read_with_counter)
    for k in (10, 3):
        layers.state_race_frames(spark, example_dir, k=k, lake_dir=lake_dir).collect()
    assert rows_read.value == record_count


def test_product_ranking_uses_at_most_four_hash_shuffles(spark, small_dir, plan_of):
    assert (
        plan_of(gold.build_product_ranking(read_totals(spark, small_dir))).count(
            "- Exchange hashpartitioning"
        )
        <= 4
    )


def test_intermediate_results_use_checkpoint_dir(spark):
    assert make_unique_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
