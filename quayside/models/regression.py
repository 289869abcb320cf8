"""Robust linear regression that returns its predictions as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

RIDGE_PENALTY = 0.01

# Rows whose absolute residual exceeds this threshold are down-weighted in the next iteration.
HUBER_DELTA = 0.5
FIT_ITERATIONS = 2


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, baseline: Column
) -> Column:
    """Return the fitted model as an expression over ``feature_cols``, or warn and return ``baseline`` on empty input.

    Outlier series would dominate ordinary least squares, so rows are iteratively reweighted with Huber
    weights, starting from the baseline's residuals. Each fit uses the normal equation solver, which is
    single-pass and deterministic. Smaller training sets get a stronger ridge penalty.
    """
    if not (row_count := train_df.count()):
        log.warning(
            "there is no example to learn %s from, so the baseline stands in for a model",
            label_col,
        )
        return baseline
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    reg_param = max(RIDGE_PENALTY, len(feature_cols) / row_count)
    regression = LinearRegression(
        labelCol=label_col, weightCol="weight", solver="normal", regParam=reg_param
    )
    prediction = baseline
    for _ in range(FIT_ITERATIONS):
        weight = HUBER_DELTA / F.greatest(
            F.abs(F.col(label_col) - prediction), F.lit(HUBER_DELTA)
        )
        model = regression.fit(vectors.withColumn("weight", weight))
        terms = (
            F.col(name) * float(coef)
            for name, coef in zip(feature_cols, model.coefficients, strict=True)
        )
        prediction = sum(terms, F.lit(model.intercept))
    return prediction
