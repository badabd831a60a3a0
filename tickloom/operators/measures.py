"""Mergeable aggregates that can be computed from partial results. All of them ignore nulls."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


class Measure(ABC):
    def __init__(self, value: Column | str) -> None:
        self.value = col(value) if isinstance(value, str) else value

    def on(self, value: Column) -> Measure:
        """Return the same measure applied to another column."""
        return type(self)(value)

    @abstractmethod
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        """Aggregate the rows of a group, or of `window` if given."""

    def of_parts(self, partial: Column, window: WindowSpec) -> Column:
        """Merge partial aggregates over a cumulative window."""
        return self.on(partial).of_rows(window)

    @abstractmethod
    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates. A missing partial is represented by null."""


class Sum(Measure):
    """A sum that returns 0 for empty input."""

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return coalesce(_apply_window(F.sum(self.value), window), lit(0))

    def combine(self, left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)


class Max(Measure):
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.max(self.value), window)

    def combine(self, left: Column, right: Column) -> Column:
        return greatest(left, right)


class Min(Measure):
    def of_rows(self, window: WindowSpec | None = None) -> Column:
        return _apply_window(F.min(self.value), window)

    def combine(self, left: Column, right: Column) -> Column:
        return least(left, right)


class Moments(Measure):
    """A struct of the count `n`, the `mean`, and `m2`, the sum of squared deviations from that mean.

    Partials are merged using deviations (Chan, Golub and LeVeque, 1983) rather than sums of squares, which suffer
    catastrophic cancellation when the spread is small relative to the mean.
    """

    def of_rows(self, window: WindowSpec | None = None) -> Column:
        n = _apply_window(count(self.value), window)
        return _moments_struct(
            n,
            _apply_window(avg(self.value), window),
            n * _apply_window(var_pop(self.value), window),
        )

    def of_parts(self, partial: Column, window: WindowSpec) -> Column:
        # The first mean is constant across a cumulative window, so it can serve as the origin for all deviations.
        origin = coalesce(
            first(partial["mean"], ignorenulls=True).over(window), partial["mean"]
        )
        shift = partial["mean"] - origin
        n = F.sum(partial["n"]).over(window)
        mean_shift = try_divide(F.sum(partial["n"] * shift).over(window), n)
        shifted_m2 = F.sum(partial["m2"] + partial["n"] * shift * shift).over(window)
        return _moments_struct(
            coalesce(n, lit(0)),
            origin + mean_shift,
            shifted_m2 - n * mean_shift * mean_shift,
        )

    def combine(self, left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        weight = try_divide(right["n"], n)
        merged = _moments_struct(
            n,
            left["mean"] + delta * weight,
            left["m2"] + right["m2"] + delta * delta * left["n"] * weight,
        )
        return (
            when(right["mean"].isNull(), left)
            .when(left["mean"].isNull(), right)
            .otherwise(merged)
        )


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))
