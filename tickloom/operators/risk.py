"""Logistic regression for rare events, trained with MLlib and scored as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    percentile,
    sinh,
    transform,
)

from tickloom.functions.expressions import finite_or_null
from tickloom.session import persisted

# Each feature's effect is a linear spline with knots at these quantiles, constant beyond the outermost knots.
_KNOT_QUANTILES = [0.005, 0.15, 0.3, 0.7, 0.995]
_GRID_STEPS = 200
_RIDGE = 0.003
# The loss is strictly convex, so training converges to the tolerance and needs no iteration limit.
_TOLERANCE = 1e-6
_NO_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class RiskModel:
    knots: dict[str, list[float]]
    weights: list[float]
    intercept: float
    losses: Sequence[float] = ()

    def risk(self) -> Column:
        """Return the predicted event probability, computed from each row's feature columns."""
        terms = (
            term * weight
            for term, weight in zip(_spline_basis(self.knots), self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def train_risk_model(df: DataFrame, features: Sequence[str], label: str) -> RiskModel:
    """Train on rows with a non-null boolean `label`. Null and non-finite features are treated as missing."""
    with persisted(
        df.filter(col(label).isNotNull()).select(label, *features)
    ) as labelled_df:
        n_rows, n_events, *quantiles = labelled_df.agg(
            count("*"), count_if(label), *map(_quantiles, features)
        ).first()
        knots = {
            name: sorted(set(values))
            for name, values in zip(features, quantiles)
            if values
        }
        if n_events in (0, n_rows) or not knots:
            return RiskModel(
                {}, [], math.log((n_events + 0.5) / (n_rows - n_events + 0.5))
            )
        training_df = labelled_df.select(
            array_to_vector(array(*_spline_basis(knots))).alias("features"),
            col(label).cast("double").alias("label"),
        )
        model = LogisticRegression(
            regParam=_RIDGE, tol=_TOLERANCE, maxIter=_NO_LIMIT
        ).fit(training_df)
    return RiskModel(
        knots,
        model.coefficients.toArray().tolist(),
        model.intercept,
        model.summary.objectiveHistory,
    )


def _to_finite_double(feature: str) -> Column:
    return finite_or_null(col(feature).cast("double"))


def _quantiles(feature: str) -> Column:
    """Compute exact quantiles of the values after quantising them to a logarithmic grid.

    The grid bounds memory usage, and unlike an approximate sketch, the result does not depend on row order.
    """
    quantised = (asinh(_to_finite_double(feature)) * _GRID_STEPS).cast("int")
    return transform(
        percentile(quantised, _KNOT_QUANTILES), lambda step: sinh(step / _GRID_STEPS)
    )


def _spline_basis(knots: dict[str, list[float]]) -> list[Column]:
    """Build each feature's basis: a missing-value indicator and a 0-to-1 ramp between each pair of adjacent knots."""
    terms = []
    for feature, feature_knots in knots.items():
        value = _to_finite_double(feature)
        imputed = coalesce(value, lit(feature_knots[len(feature_knots) // 2]))
        terms.append(value.isNull().cast("double"))
        terms += [
            (least(greatest(imputed, lit(a)), lit(b)) - a) / (b - a)
            for a, b in pairwise(feature_knots)
        ]
    return terms
