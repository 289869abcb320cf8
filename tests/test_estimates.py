"""Tests that compare sketches and samples with exact results."""

import numpy as np
import pandas as pd
import pytest

from quayside.operators import estimates
from quayside.plans import markets, quality
from tests.compare import connect_duckdb, collect_sorted_rows

RECORDS = """
SELECT co_ano AS year, coalesce(sg_uf_ncm, '<null>') AS state, vl_fob AS value_usd,
       co_ncm || '|' || co_pais AS lane
FROM import_records WHERE vl_fob > 0
"""


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def strata(data_dir) -> dict[tuple[int, str | None], pd.DataFrame]:
    groups = connect_duckdb(data_dir).sql(RECORDS).df().groupby(["year", "state"])
    return {
        (year, None if state == "<null>" else state): stratum_pdf
        for (year, state), stratum_pdf in groups
    }


def test_lane_estimates_are_within_five_percent(spark, data_dir, strata):
    lanes_by_stratum = {
        key: lanes
        for key, stratum_pdf in strata.items()
        if (lanes := set(stratum_pdf.lane.dropna()))
    }
    estimated_rows = markets.approx_distinct_lanes(spark, data_dir).collect()
    assert {(row.year, row.state) for row in estimated_rows} == set(lanes_by_stratum)
    for row in estimated_rows:
        lane_sets_to_date = (
            lanes
            for (year, state), lanes in lanes_by_stratum.items()
            if state == row.state and year <= row.year
        )
        assert row.lanes == pytest.approx(
            len(lanes_by_stratum[row.year, row.state]), rel=0.05, abs=2
        )
        assert row.lanes_to_date == pytest.approx(
            len(set().union(*lane_sets_to_date)), rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir, strata):
    estimated_rows = markets.approx_value_quantiles(spark, data_dir).collect()
    assert {(row.year, row.state) for row in estimated_rows} == set(strata)
    for row in estimated_rows:
        values = np.sort(strata[row.year, row.state].value_usd)
        assert (row.record_count, row.max_usd) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def test_stratified_sample_is_correctly_sized_unbiased_and_deterministic(
    spark, data_dir, strata
):
    sample_df = quality.audit_sample(spark, data_dir)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        quality.audit_sample(spark, data_dir)
    )

    samples_by_stratum = {key: [] for key in strata}
    for row in sample_df.collect():
        samples_by_stratum[row.year, row.state].append(row)
    above_median = expected_above_median = sample_size = 0
    for key, rows in samples_by_stratum.items():
        values = strata[key].value_usd
        assert sorted(row.draw for row in rows) == list(
            range(1, min(20, len(values)) + 1)
        )
        assert {(row.stratum_rows, row.weight) for row in rows} == {
            (len(values), len(values) / len(rows))
        }
        sampled_values = pd.Series([row.value_usd for row in rows])
        assert (
            values.value_counts().sub(sampled_values.value_counts(), fill_value=0) >= 0
        ).all()
        above_median += (sampled_values > values.median()).sum()
        expected_above_median += (values > values.median()).mean() * len(rows)
        sample_size += len(rows)
    assert abs(above_median - expected_above_median) / sample_size <= 2.5 / np.sqrt(
        sample_size
    )


def test_sample_is_unchanged_when_first_pass_undersamples(
    spark, awkward_dir, monkeypatch
):
    expected = collect_sorted_rows(quality.audit_sample(spark, awkward_dir, size=3))
    monkeypatch.setattr(estimates, "TICKET_MARGIN", 1.4)
    assert (
        collect_sorted_rows(quality.audit_sample(spark, awkward_dir, size=3))
        == expected
    )
