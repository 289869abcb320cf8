"""Machine learning and statistical modelling jobs on historical import data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.models import anomalies, forecast, states, survival, trajectories, weights
from quayside.operators import gold
from quayside.operators.gold import PRODUCT_KEY
from quayside.operators.ranking import rank_by_value
from quayside.plans.common import (
    FIRST_YEAR,
    LAST_COMPLETE_YEAR,
    read_products,
    read_records,
    read_shipments,
)
from quayside.session import materialize

STATE_PREDICTORS = ["co_urf", "co_via", "co_ncm", "co_pais"]


def next_year_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Forecast each product's imports in ``year`` from prior years, alongside actuals where available."""
    return forecast.forecast_next_year(
        read_records(spark, data_dir, lake_dir), year - 1
    )


def partial_year_nowcast(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAST_COMPLETE_YEAR + 1,
    lake_dir: str | None = None,
) -> DataFrame:
    """Estimate each product's annual total for ``year`` from its January to March imports.

    As a backtest, the previous year is estimated the same way and returned with its actual total.
    """
    return forecast.nowcast_years(
        read_records(spark, data_dir, lake_dir), [year - 1, year]
    ).select(
        "year",
        "ncm_code",
        F.col("early_usd").alias("to_march_usd"),
        F.when(F.col("year") < year, F.col("value_usd")).alias("actual_usd"),
        "estimate_usd",
    )


def product_trajectory_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_COMPLETE_YEAR,
    clusters: int = 8,
    lake_dir: str | None = None,
) -> DataFrame:
    """Cluster products by import trajectory, independent of scale, to identify growing and declining markets."""
    years = range(first_year, last_year + 1)
    return trajectories.cluster_trajectories(
        read_records(spark, data_dir, lake_dir), years, clusters
    )


def missing_state_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Impute missing importing states from customs office, transport mode, product and country.

    Years from ``test_from`` onward are held out of training and also predicted, to measure accuracy.
    """
    source_names = {"ncm_code": "co_ncm", "country_code": "co_pais"}
    records = read_shipments(spark, data_dir, lake_dir).withColumnsRenamed(source_names)
    is_training_row = (F.col("year") < test_from) & F.col("state").isNotNull()
    model = states.fit_state_model(records.filter(is_training_row), STATE_PREDICTORS)
    return model.predict(
        gold.sum_and_count(
            records.filter(~is_training_row), "year", "state", *STATE_PREDICTORS
        )
    )


def missing_weight_imputation(
    spark: SparkSession,
    data_dir: str,
    *,
    min_records: int = weights.MIN_RECORDS_WITH_WEIGHT,
    lake_dir: str | None = None,
) -> DataFrame:
    """Impute the weight in kilograms for records with no declared weight, so that volumes aren't understated."""
    return weights.estimate_weights(
        read_shipments(spark, data_dir, lake_dir), min_records
    )


def lane_survival(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_COMPLETE_YEAR,
    lake_dir: str | None = None,
) -> DataFrame:
    """Estimate survival curves for how long each state keeps importing a product from a new country of origin."""
    return survival.compute_survival_curves(
        read_records(spark, data_dir, lake_dir), first_year, last_year
    )


def gold_anomaly_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int | None = None,
    lake_dir: str | None = None,
) -> DataFrame:
    """Rank (year, state, product) totals by audit score, with the expected value and main reason for each.

    Instead of applying a fixed spike threshold, this learns a baseline across value, growth, rank and origins.
    Returns all rows, or only the top ``count`` if given.
    """
    scored = materialize(
        anomalies.score_anomalies(read_records(spark, data_dir, lake_dir))
    )
    ranked = rank_by_value(
        scored, [], "audit_rank", ties=PRODUCT_KEY, value="audit_score"
    )
    if count is not None:
        ranked = ranked.filter(F.col("audit_rank") <= count)
    return gold.describe(ranked, read_products(spark, data_dir, lake_dir)).select(
        "audit_rank",
        *PRODUCT_KEY,
        "ncm_description",
        "value_usd",
        "usual_usd",
        "product_rank",
        "surprise",
        "main_reason",
        "audit_score",
    )
