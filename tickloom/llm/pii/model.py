"""Train a classifier on annotated texts to decide which candidate spans to redact."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    greatest,
    inline,
    least,
    lit,
    pmod,
    xxhash64,
)

from tickloom.llm.pii import boosting
from tickloom.llm.pii.candidates import PII_TYPES, candidate_spans

MAX_CANDIDATES = 50_000

_HOLDOUT_MODULUS = 4


class SpanModel(NamedTuple):
    """Boosted `trees`, a linear calibration of their sum, and a probability threshold for each PII type."""

    trees: list[boosting.SplitNode | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability_sql(self, features: str) -> str:
        """Return a SQL expression for the calibrated probability, given the array expression `features`."""
        terms = [boosting.tree_to_sql(tree, features) for tree in self.trees]
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[start : start + 2])})"
                for start in range(0, len(terms), 2)
            ]
        return f"1 / (1 + exp(-({self.slope!r}D * {terms[0]} + {self.intercept!r}D)))"


def fit_span_model(
    annotated: DataFrame,
    miss_cost: float = 1.0,
    n_trees: int = 32,
    depth: int = 5,
    max_candidates: int = MAX_CANDIDATES,
) -> SpanModel:
    """Fit a model on rows of `text` and ground-truth `spans` (`kind`, `start`, `end`; null means no spans).

    A candidate is positive if its intersection over union with a ground-truth span of the same type exceeds 0.5.
    A quarter of the texts is held out to calibrate the trees and choose each type's threshold. Raises ValueError
    unless the training and holdout sets each contain both positive and negative candidates.

    Args:
        miss_cost: Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
        max_candidates: Maximum number of candidates, sampled by hash, to collect to the driver for fitting.
    """
    candidates = annotated.select("text", "spans", inline(candidate_spans()))
    labelled = candidates.select(
        "kind",
        "features",
        coalesce(exists("spans", _matches_true_span), lit(False)).alias("label"),
        (pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0).alias("is_held_out"),
        xxhash64("text", "start", "features").alias("draw"),
    )
    sample = labelled.orderBy("draw").limit(max_candidates).collect()
    if len({(row.label, row.is_held_out) for row in sample}) < 4:
        raise ValueError("too few annotated texts to fit and calibrate a model")
    kinds, features, labels, is_held_out, _ = map(np.array, zip(*sample))

    trees = boosting.fit_trees(
        features[~is_held_out], labels[~is_held_out], n_trees, depth
    )
    kinds, labels = kinds[is_held_out], labels[is_held_out]
    log_odds = sum(boosting.predict_tree(tree, features[is_held_out]) for tree in trees)
    slope, intercept = boosting.fit_calibration(log_odds, labels)
    probs = boosting.sigmoid(slope * log_odds + intercept)
    thresholds = {
        kind: boosting.find_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_TYPES
    }
    return SpanModel(trees, slope, intercept, thresholds)


def _matches_true_span(true: Column) -> Column:
    intersection = least(true["end"], "end") - greatest(true["start"], "start")
    union = greatest(true["end"], "end") - least(true["start"], "start")
    return (true["kind"] == col("kind")) & (2 * intersection > union)
