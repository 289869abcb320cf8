"""Test reports against hand-computed examples, and verify the order of sorted results."""

import itertools
import json
import math

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import schemas
from quayside.catalog import load_jobs
from quayside.functions.documents import is_json_object
from quayside.sources.tables import create_local_df
from tests.compare import (
    assert_same_rows,
    collect_sorted_rows,
    get_reference_sql,
    stored_files,
)
from tests.datasets import DIESEL, HORMONES, HORSES, utc_timestamp, make_record

JOBS = load_jobs()


def monthly(values) -> list[tuple]:
    return [
        make_record(2020 + i // 12, value, month=i % 12 + 1)
        for i, value in enumerate(values)
    ]


def test_expected_totals_are_uniform_for_pure_three_way_interaction(spark, inputs):
    """Every two-way marginal total is 4, so each of the eight cells has an expected value of 2."""
    cells = [(y, s, c) for y in (0, 1) for s in (0, 1) for c in (0, 1)]
    rows = [
        make_record(
            2024 + y, 1 + 2 * ((y + s + c) % 2), [DIESEL, HORSES][c], ["RJ", "SP"][s]
        )
        for y, s, c in cells
    ]
    fitted = JOBS["expected_totals_fit"](spark, inputs(import_records=rows))
    assert (
        collect_sorted_rows(fitted, "value_usd", "expected_usd", "lift")
        == [(1, 2.0, 0.5)] * 4 + [(3, 2.0, 1.5)] * 4
    )


def test_level_shift_reports_change_point_and_magnitude(spark, inputs):
    shifts = JOBS["level_shifts"](
        spark, inputs(import_records=monthly([10] * 15 + [80] * 9))
    )
    assert collect_sorted_rows(shifts) == [
        ("SP", HORMONES, 24, 2021, 4, pytest.approx(8))
    ]


def test_monthly_anomaly_is_scored_by_median_absolute_deviation(spark, inputs):
    """The median is 100 and the MAD is 1 on a log2 scale, so 100 * 2**10 has a modified z-score of 6.745."""
    anomalies = JOBS["monthly_anomalies"](
        spark, inputs(import_records=monthly([50, 100, 200] * 4 + [102_400]))
    )
    assert collect_sorted_rows(anomalies) == [
        ("SP", HORMONES, 2021, 1, 102_400, pytest.approx(100), pytest.approx(6.745))
    ]


def test_cube_distinguishes_subtotals_from_null_keys(spark, inputs):
    cube = JOBS["import_cube"](
        spark,
        inputs(
            import_records=[
                make_record(2025, 5),
                make_record(2025, 7, "30049999", None),
            ]
        ),
    )
    assert cube.count() == 8 * 2 + 8
    assert collect_sorted_rows(cube.filter("rolled_up IN (10, 14)")) == [
        (10, None, "SP", None, "30", 1, 5, 1),
        (10, None, None, None, "30", 1, 7, 1),
        (14, None, None, None, "30", 2, 12, 2),
    ]


def test_cube_counts_duplicate_records_but_only_distinct_codes(spark, inputs):
    # The malformed codes are synthetic. They have no chapter, but sort between codes that do.
    codes = [HORSES, HORMONES, "30049999", "3004.39.29", "300439290", "junk", "", None]
    keys = itertools.product([2024, 2025, None], codes, ["SP", "", None], ["249", None])
    rows = [
        make_record(year, 3, code, state, country=country)
        for year, code, state, country in keys
    ]
    data_dir = inputs(
        import_records=[
            *rows,
            *rows[:56],
            make_record(2025, 0, DIESEL),
            make_record(2025, None, DIESEL),
        ]
    )
    cube = JOBS["import_cube"](spark, data_dir)
    assert collect_sorted_rows(cube.filter("rolled_up = 15")) == [
        (15, None, None, None, None, 200, 600, 7)
    ]
    assert collect_sorted_rows(
        cube.filter("rolled_up = 14"), "chapter", "product_count"
    ) == [("01", 1), ("30", 2), (None, 4)]
    assert_same_rows(cube, get_reference_sql(JOBS["import_cube"]), data_dir)


@pytest.fixture(scope="module")
def fetched_dir(inputs) -> str:
    """Create five snapshots in which the ``HORSES`` entry is added, unchanged, updated, removed and restored."""
    entries = [
        (HORSES, "Cavalos"),
        (HORSES, "Cavalos"),
        (HORSES, "Equinos"),
        (DIESEL, "Diesel"),
        (HORSES, "Equinos"),
    ]
    snapshots = [
        (
            i,
            utc_timestamp(2020 + i, 6, 15),
            json.dumps({"codigo_ncm": code, "descricao_ncm": description}),
        )
        for i, (code, description) in enumerate(entries)
    ]
    months = [(2020, 5), (2020, 6), (2022, 5), (2023, 12)]
    return inputs(
        ncm_snapshots=snapshots,
        import_records=[make_record(y, 1, HORSES, month=m) for y, m in months],
    )


def test_history_merges_consecutive_identical_snapshots_into_one_version(
    spark, fetched_dir
):
    history = JOBS["product_dimension_history"](spark, fetched_dir).filter(
        F.col("ncm_code") == HORSES
    )
    versions = history.select(
        "version", "ncm_description", F.year("valid_from"), F.year("valid_to")
    )
    assert collect_sorted_rows(versions) == [
        (1, "Cavalos", 2020, 2022),
        (2, "Equinos", 2022, 2023),
        (3, "Equinos", 2024, None),
    ]


def test_as_of_join_uses_last_known_description_for_each_month(spark, fetched_dir):
    result = JOBS["descriptions_as_of"](spark, fetched_dir)
    assert collect_sorted_rows(
        result.select("year", "month", F.year("described_at"), "ncm_description")
    ) == [
        (2020, 5, None, None),
        (2020, 6, 2020, "Cavalos"),
        (2022, 5, 2021, "Cavalos"),
        (2023, 12, 2022, "Equinos"),
    ]


def test_keyword_match_treats_superscript_but_not_ascii_digit_as_word_boundary(
    spark, inputs
):
    codes = [(DIESEL, "óleo²"), (HORSES, "óleo2")]
    rows = [make_record(2024, 1, DIESEL), make_record(2025, 1, HORSES)]
    series = JOBS["keyword_product_series"](
        spark, inputs(ncm_codes=codes, import_records=rows)
    )
    assert collect_sorted_rows(series, "year") == [(2024,)]


@pytest.mark.parametrize(
    ("name", "order"),
    [("sort_ascending", ["year"]), ("sort_ranking", ["year", "position"])],
)
def test_sort_jobs_return_ordered_rows(spark, small_dir, name, order):
    keys = [
        [row[column] for column in order]
        for row in JOBS[name](spark, small_dir).collect()
    ]
    assert keys == sorted(keys) and len(keys) > 10


def test_product_ranks_are_stored_sorted_by_state_and_rank(spark, small_dir, lake_dir):
    JOBS["product_rank"](spark, small_dir, lake_dir=lake_dir)
    part_files = sorted(stored_files(f"{lake_dir}/gold/product_ranks/year=2025"))
    stored_rows = [
        row
        for part_file in part_files
        for row in pq.ParquetFile(part_file).read().to_pylist()
    ]
    keys = [
        (row["state"] is None, row["state"] or "", row["product_rank"])
        for row in stored_rows
    ]
    assert keys == sorted(keys) and len(keys) > 100


def test_forecast_beats_naive_baseline_on_short_history(spark, medium_dir, tmp_path):
    recent_records = spark.read.parquet(f"{medium_dir}/import_records.parquet").filter(
        "co_ano >= 2022"
    )
    recent_records.write.parquet(str(tmp_path / "import_records.parquet"))
    rows = JOBS["next_year_forecast"](spark, str(tmp_path)).dropna().collect()
    model_error = sum(abs(math.log(row.forecast_usd / row.actual_usd)) for row in rows)
    baseline_error = sum(abs(math.log(row.last_usd / row.actual_usd)) for row in rows)
    assert len(rows) >= 300 and model_error < 0.95 * baseline_error


def test_every_anomaly_score_is_returned_and_ranked(spark, small_dir):
    rows = (
        JOBS["gold_anomaly_discovery"](spark, small_dir).orderBy("audit_rank").collect()
    )
    assert [row.audit_rank for row in rows] == list(range(1, len(rows) + 1)) and len(
        rows
    ) > 1000
    assert [row.audit_score for row in rows] == sorted(
        (row.audit_score for row in rows), reverse=True
    )


# Fragments for generating deliberately malformed JSON.
JSON_PARTS = st.sampled_from(
    [*'{}[],:" 1x\n', '"x"', '"_end"', "null", "{}", '],"x":[1', ',{"_end":"0"}]']
)
BODIES = st.tuples(
    st.sampled_from(["", "{}", '{"a": [1]}', '{"_end": {"b": 2}}', '{"a":']),
    st.lists(JSON_PARTS),
)


@given(
    st.lists(
        BODIES.map(lambda body: body[0] + "".join(body[1])), min_size=60, max_size=60
    )
)
@example(['{}],"x":[1', "null", "[{}]", '{"_end": 1} ', ""])
@settings(max_examples=15, deadline=None, database=None)
def test_is_json_object_matches_strict_parser(spark, bodies):
    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    df = create_local_df(spark, zip(bodies), schemas.columns(body=schemas.STRING))
    assert dict(df.select("body", is_json_object(F.col("body"))).collect()) == {
        b: is_object(b) for b in bodies
    }
