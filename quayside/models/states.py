"""Naive Bayes classifier for imputing a record's missing importing state.

Training counts the states per predictor value in a single pass. Unsmoothed naive Bayes would give
a product with two records the same weight as a customs office with a million. Each value's counts
are therefore shrunk towards the state priors, by an amount estimated from the data: the more often
two records with the same value agree on the state, beyond chance, the weaker the shrinkage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import join_lookup
from quayside.session import materialize

AGREEMENT_RANGE = (1e-6, 0.99)

# The model stores a score per state and value. Brazil has 27 states, so exceeding this indicates a corrupt column.
MAX_STATES = 1_000


@dataclass(frozen=True)
class StateModel:
    """Fitted classifier. ``evidence`` holds the log-odds added to each of ``states`` per ``predictor`` and ``value``."""

    predictors: Sequence[str]
    states: Sequence[str]
    log_priors: Sequence[float]
    evidence: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_state``. Values not seen in training don't affect the scores."""
        if not self.states:
            return df.withColumn("predicted_state", F.lit(None).cast("string"))
        scored = df.withColumn("scores", F.lit(list(self.log_priors)))
        for name in self.predictors:
            odds_lookup = self.evidence.filter(F.col("predictor") == name).select(
                F.col("value").alias(name), "odds"
            )
            updated_scores = F.zip_with(
                "scores", "odds", lambda score, odds: score + odds
            )
            scored = join_lookup(
                scored, odds_lookup, name, check_unique=False, null_keys_match=True
            )
            scored = scored.withColumn(
                "scores", F.coalesce(updated_scores, "scores")
            ).drop("odds")
        best_position = F.array_position("scores", F.array_max("scores")).cast("int")
        return scored.select(
            *df.columns,
            F.element_at(F.lit(list(self.states)), best_position).alias(
                "predicted_state"
            ),
        )


def fit_state_model(train_df: DataFrame, predictors: Sequence[str]) -> StateModel:
    """Fit a model that predicts ``state`` from the string columns ``predictors``."""
    unpivoted = train_df.unpivot("state", list(predictors), "predictor", "value")
    counts = materialize(unpivoted.groupBy("predictor", "value", "state").count())
    by_state = (
        counts.filter(F.col("predictor") == predictors[0])
        .groupBy("state")
        .agg(F.sum("count"))
    )
    state_counts = dict(sorted(by_state.take(MAX_STATES + 1)))
    if len(state_counts) > MAX_STATES:
        raise ValueError(f"the records name more than {MAX_STATES} different states")
    priors = [
        state_count / sum(state_counts.values())
        for state_count in state_counts.values()
    ]

    count = F.col("count").cast("double")
    row_count = F.col("rows")
    value_stats = counts.groupBy("predictor", "value").agg(
        F.sum(count).alias("rows"),
        F.sum(count * (count - 1)).alias("agreeing_pairs"),
        F.map_from_entries(F.collect_list(F.struct("state", count))).alias("counts"),
    )
    chance_agreement = sum(prior**2 for prior in priors)
    observed_agreement = F.sum(F.col("agreeing_pairs") / (row_count - 1)) / F.sum(
        row_count
    )
    kappa = F.try_divide(
        observed_agreement - chance_agreement, F.lit(1.0 - chance_agreement)
    )
    agreements = (
        value_stats.filter(row_count > 1)
        .groupBy("predictor")
        .agg(kappa.alias("agreement"))
    )

    agreement = F.least(
        F.greatest("agreement", F.lit(AGREEMENT_RANGE[0])), F.lit(AGREEMENT_RANGE[1])
    )

    def compute_log_odds(state: Column, prior: Column) -> Column:
        observed_count = F.coalesce(F.try_element_at("counts", state), F.lit(0.0))
        return F.log1p(observed_count * F.col("trust") / prior)

    log_odds = F.zip_with(
        F.lit(list(state_counts)).cast("array<string>"),
        F.lit(priors).cast("array<double>"),
        compute_log_odds,
    )
    evidence = (
        value_stats.join(agreements, "predictor", "left")
        .withColumn("trust", agreement / (1 - agreement))
        .select("predictor", "value", log_odds.alias("odds"))
    )
    return StateModel(
        predictors,
        list(state_counts),
        [math.log(prior) for prior in priors],
        materialize(evidence),
    )
