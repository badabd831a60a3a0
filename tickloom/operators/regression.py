"""Least-squares regression for all series in one aggregation, without collecting any series into a single task."""

from __future__ import annotations

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    explode,
    expr,
    greatest,
    hour,
    hypot,
    least,
    lit,
    percentile,
    sequence,
    sin,
    sqrt,
    timestamp_micros,
    to_date,
    unix_micros,
)

from tickloom.functions.expressions import finite_or_null
from tickloom.functions.times import DAY, HOUR, to_epoch_micros, to_micros, time_bucket
from tickloom.operators.series import SeriesColumns

# Ridge penalties shrink the forecast coefficients towards zero, so a short history cannot cause extreme forecasts.
_FORECAST_RIDGE = {"drift": 100.0, "sine": 0.5, "cosine": 0.5}


def fit_linear(
    df: DataFrame,
    key: str,
    target: str,
    features: dict[str, Column],
    ridge: dict[str, float] | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Fit a linear model per key, returning `n_values`, `intercept`, a coefficient per feature, `rmse` and `totals`.

    Coefficient columns are named after their features, and `totals` specifies additional aggregates. Rows are
    aggregated into a covariance matrix, and the normal equations are solved with column expressions by
    Gauss-Jordan elimination. `ridge` applies an L2 penalty to the coefficients; `rmse` then includes that penalty.
    """
    names = [*features, target]
    target_idx = len(features)
    ridge, totals = ridge or {}, totals or {}
    upper_triangle = list(combinations_with_replacement(range(target_idx + 1), 2))
    matrix_df = (
        df.withColumns(features)
        .groupBy(key)
        .agg(
            count("*").alias("n_values"),
            *(avg(name).alias(f"mean{i}") for i, name in enumerate(names)),
            *(
                covar_pop(names[i], names[j]).alias(f"c{i}_{j}")
                for i, j in upper_triangle
            ),
            *(aggregate.alias(name) for name, aggregate in totals.items()),
        )
    )
    lower_triangle = {f"c{j}_{i}": f"c{i}_{j}" for i, j in upper_triangle}
    ridge_diagonal = {
        f"c{i}_{i}": f"c{i}_{i} + {ridge[name]}d / n_values"
        for i, name in enumerate(names)
        if name in ridge
    }
    for step in (
        lower_triangle | ridge_diagonal,
        *(_eliminate_pivot(pivot, target_idx) for pivot in range(target_idx)),
    ):
        matrix_df = matrix_df.withColumns(
            {cell: expr(formula) for cell, formula in step.items()}
        )
    intercept = " - ".join(
        [
            f"mean{target_idx}",
            *(f"c{i}_{target_idx} * mean{i}" for i in range(target_idx)),
        ]
    )
    return matrix_df.select(
        key,
        "n_values",
        expr(intercept).alias("intercept"),
        *(col(f"c{i}_{target_idx}").alias(name) for i, name in enumerate(features)),
        sqrt(greatest(f"c{target_idx}_{target_idx}", lit(0.0))).alias("rmse"),
        *totals,
    )


def _eliminate_pivot(pivot: int, target_idx: int) -> dict[str, str]:
    """Return SQL expressions for one elimination step, updating the cells to the right of the pivot column."""
    cells = {}
    for j in range(pivot + 1, target_idx + 1):
        scaled = f"try_divide(c{pivot}_{j}, c{pivot}_{pivot})"
        for i in range(target_idx + 1):
            cells[f"c{i}_{j}"] = (
                scaled if i == pivot else f"c{i}_{j} - c{i}_{pivot} * {scaled}"
            )
    return cells


def _days_since(timestamp: Column | str, origin: datetime) -> Column:
    return (unix_micros(timestamp) - to_epoch_micros(origin)) / to_micros(DAY)


def _trend_and_seasonal_features(days: Column) -> dict[str, Column]:
    return {"drift": days, "sine": sin(days * math.tau), "cosine": cos(days * math.tau)}


def fit_drift(
    df: DataFrame,
    cols: SeriesColumns,
    value_col: str,
    origin: datetime,
    min_days: int,
    min_hours: int,
) -> DataFrame:
    """Fit a linear trend with daily seasonality, returning `level` at `origin`, daily `drift`, `amplitude` and `rmse`.

    Series covering fewer than `min_days` days or `min_hours` hours of the day are excluded, because their trend
    and seasonality cannot be separated.
    """
    coverage = {
        "n_days": count_distinct(to_date(cols.time)),
        "n_hours": bit_count(
            bit_or(call_function("shiftleft", lit(1), hour(cols.time)))
        ),
    }
    return (
        fit_linear(
            df,
            cols.key,
            value_col,
            _trend_and_seasonal_features(_days_since(cols.time, origin)),
            totals=coverage,
        )
        .filter((col("n_days") >= min_days) & (col("n_hours") >= min_hours))
        .withColumns({"level": col("intercept"), "amplitude": hypot("sine", "cosine")})
        .select(cols.key, "n_values", "level", "drift", "amplitude", "rmse")
    )


def forecast_hourly(
    history_df: DataFrame,
    cols: SeriesColumns,
    value_col: str,
    start: datetime,
    n_hours: int,
    min_rows: int,
) -> DataFrame:
    """Return a `forecast` for each `hour` from `start`, for series with at least `min_rows` training rows (`n_train`).

    The model is a linear trend with daily seasonality, fitted to hourly means. These are first clipped to Tukey's
    fences so that outliers do not distort the fit; the window that computes the fences has only one row per hour.
    """
    mean = col("mean")
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    hourly_df = (
        history_df.groupBy(cols.key, time_bucket(cols.time, HOUR))
        .agg(
            count("*").alias("n"),
            avg(_days_since(cols.time, start)).alias("days"),
            avg(value_col).alias("mean"),
        )
        .withColumn(
            "quartiles",
            percentile(mean, [0.25, 0.75]).over(Window.partitionBy(cols.key)),
        )
        .withColumn(
            "mean", least(greatest(mean, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))
        )
    )
    fitted_df = fit_linear(
        hourly_df,
        cols.key,
        "mean",
        _trend_and_seasonal_features(col("days")),
        _FORECAST_RIDGE,
        {"n_train": F.sum("n")},
    )
    mid_hour_features = _trend_and_seasonal_features((col("ahead") + 0.5) / 24)
    predicted = sum(
        (col(name) * feature for name, feature in mid_hour_features.items()),
        col("intercept"),
    )
    return (
        fitted_df.filter(col("n_train") >= min_rows)
        .withColumn("ahead", explode(sequence(lit(0).cast("bigint"), lit(n_hours - 1))))
        .select(
            cols.key,
            timestamp_micros(
                col("ahead") * to_micros(HOUR) + to_epoch_micros(start)
            ).alias("hour"),
            "n_train",
            # Round to four decimals to mask floating-point differences caused by the order of partial sums.
            F.round(coalesce(finite_or_null(predicted), lit(0.0)), 4).alias("forecast"),
        )
    )
