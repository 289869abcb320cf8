"""Tests for the trained models, evaluated on held-out years."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.models import forecast
from quayside.plans import learning
from quayside.plans.common import read_records
from tests.compare import connect_duckdb, collect_sorted_rows
from tests.datasets import make_market_records, make_record


@pytest.fixture(scope="module", params=["generated", "built"])
def data_dir(request, inputs) -> str:
    if request.param == "generated":
        return request.getfixturevalue("medium_dir")
    return inputs(import_records=make_market_records())


def log_error(predicted, actual) -> float:
    return np.abs(np.log(predicted / actual)).mean()


def inflate_values(df, condition):
    return df.withColumn(
        "value_usd",
        F.col("value_usd") * F.when(condition, F.col("month") + 2).otherwise(1),
    )


def test_forecast_beats_last_year_baseline(spark, data_dir):
    result_pdf = learning.next_year_forecast(spark, data_dir).toPandas()
    expected = connect_duckdb(data_dir).sql(
        """SELECT co_ncm, sum(vl_fob) FILTER (co_ano = 2024) AS last_usd FROM import_records
           WHERE vl_fob > 0 AND co_ncm IS NOT NULL AND co_ano <= 2024 GROUP BY co_ncm
           HAVING last_usd > 0 AND count(DISTINCT co_ano) >= 3"""
    )
    assert sorted(zip(result_pdf.ncm_code, result_pdf.last_usd, strict=True)) == sorted(
        expected.fetchall()
    )
    assert np.isfinite(np.log(result_pdf.forecast_usd)).all()
    eval_pdf = result_pdf.dropna(subset="actual_usd")
    assert log_error(eval_pdf.forecast_usd, eval_pdf.actual_usd) < log_error(
        eval_pdf.last_usd, eval_pdf.actual_usd
    )


def test_forecast_has_no_leakage_from_target_year(spark, small_dir):
    records_df = read_records(spark, small_dir).dropna(subset="month")
    original, perturbed = (
        dict(
            collect_sorted_rows(
                forecast.forecast_next_year(df, 2024), "ncm_code", "forecast_usd"
            )
        )
        for df in (records_df, inflate_values(records_df, F.col("year") > 2024))
    )
    assert original and perturbed == pytest.approx(original)


def test_nowcast_beats_annualized_first_quarter_baseline(spark, data_dir):
    result_pdf = learning.partial_year_nowcast(spark, data_dir).toPandas()
    assert (
        np.isfinite(result_pdf.estimate_usd).all()
        and (result_pdf.estimate_usd >= result_pdf.to_march_usd).all()
    )
    assert (result_pdf.actual_usd.isna() == (result_pdf.year == 2026)).all()
    eval_pdf = result_pdf[result_pdf.year == 2025]
    assert log_error(eval_pdf.estimate_usd, eval_pdf.actual_usd) <= 0.9 * log_error(
        4 * eval_pdf.to_march_usd, eval_pdf.actual_usd
    )


def test_nowcast_has_no_leakage_from_months_after_march(spark, small_dir):
    records_df = read_records(spark, small_dir)
    original, perturbed = (
        dict(
            collect_sorted_rows(
                forecast.nowcast_years(df, [2025]), "ncm_code", "estimate_usd"
            )
        )
        for df in (
            records_df,
            inflate_values(records_df, F.col("year") * 100 + F.col("month") > 202503),
        )
    )
    assert original and perturbed == pytest.approx(original)


def test_clusters_are_compact_and_centroid_distances_are_correct(spark, data_dir):
    result_pdf = (
        learning.product_trajectory_clusters(spark, data_dir)
        .toPandas()
        .set_index("ncm_code")
    )
    records_pdf = (
        connect_duckdb(data_dir)
        .sql("FROM import_records WHERE vl_fob > 0 AND co_ano BETWEEN 2015 AND 2025")
        .df()
    )
    totals_pdf = records_pdf.pivot_table(
        "vl_fob", "co_ncm", "co_ano", "sum", fill_value=0
    )
    assert set(result_pdf.index) == set(
        totals_pdf.index[(totals_pdf > 0).sum(axis=1) >= 3]
    )
    assert set(result_pdf.cluster) == set(range(8))

    trajectories = (
        totals_pdf.div(totals_pdf.sum(axis=1), axis=0)
        .loc[result_pdf.index]
        .to_numpy(float)
    )
    centroids = np.array(
        [
            trajectories[result_pdf.cluster == cluster].mean(axis=0)
            for cluster in range(8)
        ]
    )
    distances = np.linalg.norm(trajectories[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result_pdf.distance, distances[range(len(trajectories)), result_pdf.cluster]
    )
    assert (result_pdf.distance**2).sum() <= 0.7 * (
        (trajectories - trajectories.mean(axis=0)) ** 2
    ).sum()
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.9


def test_state_imputation_meets_held_out_accuracy_threshold(spark, data_dir):
    result_pdf = learning.missing_state_imputation(spark, data_dir).toPandas()
    assert (
        result_pdf.groupby(
            learning.STATE_PREDICTORS, dropna=False
        ).predicted_state.nunique()
        == 1
    ).all()
    eval_pdf = result_pdf.dropna(subset="state")
    assert eval_pdf.year.min() == 2025
    assert (
        np.average(
            eval_pdf.predicted_state == eval_pdf.state, weights=eval_pdf.record_count
        )
        >= 0.7
    )


def test_unseen_predictor_values_fall_back_to_most_common_state(spark, inputs):
    training = [make_record(2024, 1, state="RJ", office="1")] * 3 + [
        make_record(2024, 1, state="SP", office="2")
    ] * 2
    to_predict = [
        make_record(2024, 1, state=None, office="2"),
        make_record(2025, 2, None, "AM", 1, None, None, "3"),
    ]
    result_df = learning.missing_state_imputation(
        spark, inputs(import_records=training + to_predict)
    )
    assert collect_sorted_rows(result_df, "value_usd", "predicted_state") == [
        (1, "SP"),
        (2, "RJ"),
    ]


def make_stable_product_records() -> list[tuple]:
    rng = random.Random(3)
    return [
        make_record(
            year, int(10_000 * (product + 1) * rng.uniform(0.8, 1.25)), f"{product:08d}"
        )
        for product in range(60)
        for year in range(2015, 2026)
    ]


def test_injected_surge_is_top_ranked_anomaly(spark, inputs):
    data_dir = inputs(
        import_records=[
            *make_stable_product_records(),
            make_record(2025, 2_500_000, "00000030", country="023"),
        ]
    )
    top_anomalies = (
        learning.gold_anomaly_discovery(spark, data_dir, count=5)
        .orderBy("audit_rank")
        .collect()
    )
    assert [row.audit_rank for row in top_anomalies] == [1, 2, 3, 4, 5]
    assert (top_anomalies[0].year, top_anomalies[0].ncm_code) == (2025, "00000030")


def test_high_value_surge_outranks_low_value_surge_with_higher_growth(spark, inputs):
    low_value_surge = [
        make_record(2024, 1, "00000099"),
        make_record(2025, 5_000, "00000099"),
    ]
    data_dir = inputs(
        import_records=[
            *make_stable_product_records(),
            *low_value_surge,
            make_record(2025, 2_500_000, "00000050"),
        ]
    )
    assert collect_sorted_rows(
        learning.gold_anomaly_discovery(spark, data_dir, count=1), "ncm_code"
    ) == [("00000050",)]
