"""Distinct counts, frequent values and quantiles for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    when,
    xxhash64,
)

from tickloom.operators.measures import Sum
from tickloom.operators.ordered import Series

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# This many counters keep the count error below 0.1% of the group's row count.
_TRACKED_VALUES = 4000
# A KLL sketch of this size has a rank error below 0.1%, with 99% confidence.
_KLL_SIZE = 4000


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HLL sketch of the non-null values, hashing them first because it would skip empty strings."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_BITS)


def estimate_distinct(value: Column | str) -> Column:
    return hll_sketch_estimate(distinct_sketch(value))


def estimate_rolling_distinct(
    rows: DataFrame, day_col: str, value_col: str, n_days: int
) -> DataFrame:
    """Return `n_rows` and approximate daily (`of_day`) and rolling (`of_span`) distinct counts for each day with data.

    The rolling window covers the `n_days` ending on that day. Rows are sketched once; only the daily sketches are
    replicated.
    """
    daily_sketches = rows.groupBy(day_col).agg(
        count("*").alias("n_rows"), distinct_sketch(value_col).alias("sketch")
    )
    is_current_day = col("ahead") == 0
    return (
        daily_sketches.withColumn("ahead", explode(sequence(lit(0), lit(n_days - 1))))
        .groupBy(date_add(day_col, col("ahead")).alias(day_col))
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias("of_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("of_span"),
        )
        .filter("n_rows IS NOT NULL")
    )


def estimate_frequent_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Find the values whose approximate count `n_estimate` is at least `min_share` of their group's `n_values` rows.

    Runs in a single pass and shuffles only one fixed-size sketch per group and task.
    """
    top_k = call_function(
        "approx_top_k",
        col(value_col),
        lit(math.ceil(1 / min_share)),
        lit(_TRACKED_VALUES),
    )
    groups = rows.groupBy(*keys).agg(count("*").alias("n_values"), top_k.alias("#top"))
    candidates = groups.select(
        *keys, "n_values", inline("#top").alias(value_col, "n_estimate")
    )
    return candidates.filter(col("n_estimate") >= col("n_values") * min_share)


def estimate_percentiles(value: Column, percents: Sequence[int]) -> dict[int, Column]:
    """Build approximate percentile aggregates for an integer column from a single KLL sketch.

    `percentile_approx` would lose precision on large integers.
    """
    sketch = kll_sketch_agg_bigint(value, _KLL_SIZE)
    return {
        percent: kll_sketch_get_quantile_bigint(sketch, lit(percent / 100))
        for percent in percents
    }


def exact_percentile(
    rows: DataFrame, keys: Sequence[str], value_col: str, percent: int
) -> DataFrame:
    """Return each group's smallest value with at least `percent`% of its values at or below it, ignoring nulls.

    `percentile_disc` holds a group's values in one task's memory; this uses running counts over sorted slices instead.
    """
    values = rows.select(*keys, value_col).filter(col(value_col).isNotNull())
    counts = values.groupBy(*keys, value_col).agg(count("*").alias("#n"))
    cumulative_count = col("#below") + col("#n")
    return (
        Series.of(counts, keys, [value_col], guide=values)
        .with_running(before={"#below": Sum("#n")}, after={"#above": Sum("#n")})
        .to_frame()
        .filter(cumulative_count * 100 >= (cumulative_count + col("#above")) * percent)
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )
