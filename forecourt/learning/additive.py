"""A linear model on numeric features with additive group effects (vehicle model, dealer, etc.).

One-hot encoding would put a coefficient for every dealer into a single vector. Instead, each
grouping's effects are a lookup table, fitted to the residuals of earlier stages in one aggregation.
Effects for small groups are shrunk towards zero, and groups unseen in training have no effect.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import clamp
from forecourt.operators.joins import LookupTable

_RIDGE = 1e-4

# Logistic regression stops when an iteration's relative loss improvement falls below this value.
_TOLERANCE = 1e-6


def feature_array(features: Mapping[str, Column]) -> Column:
    """Assemble zero-imputed feature values and null indicators. Inputs must be finite or null."""
    values = [value.cast("double") for value in features.values()]
    imputed = (F.coalesce(value, F.lit(0.0)) for value in values)
    return F.array(*imputed, *(value.isNull().cast("double") for value in values))


def probability(score: Column) -> Column:
    """Convert a classifier's log-odds score to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-score))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model. Scoring requires a `features` array and the grouping columns."""

    intercept: float
    weights: Sequence[float] = ()
    effects: Sequence[LookupTable] = ()

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` column with the linear prediction plus group effects."""
        terms = (
            f"features[{i}] * {float(weight)!r}D"
            for i, weight in enumerate(self.weights)
        )
        scored = df.withColumn(
            "score", F.expr(" + ".join(["0D", *terms])) + self.intercept
        )
        for table in self.effects:
            adjusted_score = F.col("score") + F.coalesce("effect", F.lit(0.0))
            joined = table.join_to(scored, "left", keys_like=df)
            scored = joined.withColumn("score", adjusted_score).drop("effect")
        return scored


def fit_regression(
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    shrinkage: float,
    largest_error: float,
) -> AdditiveModel:
    """Fit a regression on `label`, clipping residuals at `largest_error` for the group effects."""
    if df.isEmpty():
        return AdditiveModel(0.0)
    linear_model = LinearRegression(solver="normal", regParam=_RIDGE).fit(
        _as_vectors(df)
    )
    residual = clamp(F.col("label") - F.col("score"), -largest_error, largest_error)
    base_model = AdditiveModel(linear_model.intercept, list(linear_model.coefficients))
    return _add_effects(
        base_model, df, groupings, F.sum(residual) / (F.count("*") + shrinkage)
    )


def fit_classifier(
    df: DataFrame, groupings: Sequence[Sequence[str]], shrinkage: float
) -> AdditiveModel:
    """Fit the log odds of `label` being 1. Each effect is one Newton step on its group's loss."""
    if df.isEmpty():
        return AdditiveModel(0.0)
    lr = LogisticRegression(
        family="binomial", regParam=_RIDGE, tol=_TOLERANCE, maxIter=1_000
    )
    linear_model = lr.fit(_as_vectors(df))
    prob = probability(F.col("score"))
    newton_step = F.sum(F.col("label") - prob) / (F.sum(prob * (1 - prob)) + shrinkage)
    base_model = AdditiveModel(linear_model.intercept, list(linear_model.coefficients))
    return _add_effects(base_model, df, groupings, newton_step)


def _as_vectors(df: DataFrame) -> DataFrame:
    return df.select("label", array_to_vector(F.col("features")).alias("features"))


def _add_effects(
    model: AdditiveModel,
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    effect: Column,
) -> AdditiveModel:
    for keys in groupings:
        table = LookupTable(
            model.score(df).groupBy(*keys).agg(effect.alias("effect")), keys
        )
        model = AdditiveModel(model.intercept, model.weights, (*model.effects, table))
    return model
