"""Anomaly detection for Gold totals that deviate from a product's history.

Each total with a prior observation gets features measuring its deviation from its own history. A Gaussian
is fitted to those features, and a total's ``surprise`` is its Mahalanobis distance. Totals based on few
records have higher variance, so each size class gets its own Gaussian. Values are normalized to shares
of the state's annual total, so that a partial year or a general downturn does not look anomalous.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.money import sum_or_zero
from quayside.operators import gold
from quayside.operators.gold import PRODUCT_KEY, SERIES_KEY, STATE_YEAR_KEY
from quayside.operators.joins import join_on_keys
from quayside.session import materialize

FEATURES = ("value", "growth", "rank", "new_origins", "concentration")

# Each size class spans a fourfold range of record counts; the last has no upper bound.
SIZE_CLASSES = 4

# Added to every variance so that a constant feature can't produce an infinite distance.
VARIANCE_FLOOR = 0.01


def build_history_features(records: DataFrame) -> DataFrame:
    """Return the totals that have a prior observation, with ``FEATURES``, ``size_class`` and ``usual_usd``."""
    country_totals = gold.sum_and_count(records, *PRODUCT_KEY, "country_code")
    first_year = F.min("year").over(Window.partitionBy(*SERIES_KEY, "country_code"))
    totals = materialize(
        country_totals.repartition(*SERIES_KEY)
        .withColumn("is_new", F.col("year") == first_year)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum("value_usd").alias("value_usd"),
            F.sum("record_count").alias("record_count"),
            (
                sum_or_zero(F.col("value_usd"), F.col("is_new")) / F.sum("value_usd")
            ).alias("new_origins"),
            (F.sum(F.pow("value_usd", 2)) / F.pow(F.sum("value_usd"), 2)).alias(
                "herfindahl"
            ),
        )
    )
    state_totals = gold.sum_dollars(totals, *STATE_YEAR_KEY).withColumnRenamed(
        "value_usd", "state_usd"
    )
    ranked_totals = join_on_keys(
        gold.rank_products(totals), state_totals, STATE_YEAR_KEY
    )

    by_year = Window.partitionBy(*SERIES_KEY).orderBy("year")
    prior_years = by_year.rowsBetween(Window.unboundedPreceding, -1)
    log_share = F.ln(F.col("value_usd") / F.col("state_usd"))
    min_record_count = F.least("record_count", F.lag("record_count").over(by_year))
    features = ranked_totals.withColumns(
        {
            "value": log_share - F.avg(log_share).over(prior_years),
            "growth": log_share - F.lag(log_share).over(by_year),
            "rank": F.ln(F.lag("product_rank").over(by_year) / F.col("product_rank")),
            "concentration": F.col("herfindahl")
            - F.avg("herfindahl").over(prior_years),
            "size_class": F.least(
                F.floor(F.log2(min_record_count) / 2), F.lit(SIZE_CLASSES - 1)
            ).cast("int"),
            "usual_usd": F.exp(F.avg(log_share).over(prior_years)) * F.col("state_usd"),
        }
    )
    return features.dropna(subset="growth")


def _fit_gaussians(features: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the feature means and covariance matrix of each size class in a single aggregation."""
    n_features = len(FEATURES)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    moments = features.groupBy("size_class").agg(
        F.array(*map(F.avg, FEATURES)),
        F.array(*(F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in pairs)),
    )
    means = np.zeros((SIZE_CLASSES, n_features))
    covariances = np.zeros((SIZE_CLASSES, n_features, n_features))
    for size_class, mean, covariance in moments.collect():
        means[size_class] = mean
        for (i, j), value in zip(pairs, covariance, strict=True):
            covariances[size_class, i, j] = covariances[size_class, j, i] = value
    return means, covariances + VARIANCE_FLOOR * np.eye(n_features)


def score_anomalies(records: DataFrame) -> DataFrame:
    """Score totals with ``surprise``, ``main_reason`` (the feature with the largest absolute z-score) and ``audit_score``.

    The audit score weights ``surprise`` by the order of magnitude of the dollar deviation, relative
    to the average total. Anomalies with little financial impact therefore score close to zero.
    """
    features = materialize(build_history_features(records))
    means, covariances = _fit_gaussians(features)

    def lookup_by_class(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[F.col("size_class")]

    residuals = [
        F.col(name) - lookup_by_class(means[:, i]) for i, name in enumerate(FEATURES)
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariances))
    whitened = (
        sum(lookup_by_class(whitening[:, i, j]) * residuals[j] for j in range(i + 1))
        for i in range(len(FEATURES))
    )
    z_scores = (
        F.abs(residual) / lookup_by_class(np.sqrt(covariances[:, i, i]))
        for i, residual in enumerate(residuals)
    )
    deviations = (
        F.struct(z.alias("sigmas"), F.lit(name).alias("feature"))
        for z, name in zip(z_scores, FEATURES)
    )
    scored = features.withColumns(
        {
            "surprise": F.sqrt(sum(F.pow(term, 2) for term in whitened)),
            "main_reason": F.greatest(*deviations).feature,
        }
    )
    relative_impact = (
        F.abs(F.col("value_usd") - F.col("usual_usd"))
        / features.agg(F.avg("value_usd")).scalar()
    )
    return scored.withColumn(
        "audit_score", F.col("surprise") * F.log10(1 + relative_impact)
    )
