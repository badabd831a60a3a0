"""Operators over many time series at once. None of them shuffles all raw rows of a series to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from tickloom.functions.expressions import floor_div
from tickloom.functions.times import (
    DAY,
    to_epoch_micros,
    to_micros,
    micros_between,
    time_bucket,
)
from tickloom.operators.measures import Sum
from tickloom.operators.ordered import Series


class SeriesColumns(NamedTuple):
    """Column names for the series key, the timestamp, and the tiebreaker that orders rows with equal timestamps."""

    key: str
    time: str
    tie: str


def get_latest_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return the latest row per key by `order`, with the `totals` aggregates computed over all rows of that key.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    latest_row = max_by(struct(*value_cols), struct(*order)).alias("#winner")
    grouped = rows.groupBy(*keys).agg(
        latest_row, *(total.alias(name) for name, total in totals.items())
    )
    return grouped.select(*keys, "#winner.*", *totals)


def get_latest_rows(rows: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the latest `limit` rows by `order`, newest first, with a 1-based `position` column."""
    descending = [desc(name) for name in order]
    top_rows = rows.orderBy(*descending).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*descending)).alias("position"), "*"
    )


def bucket_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of size `width` that contains `time`."""
    return timestamp_micros(time_bucket(time, width) * to_micros(width))


def downsample(
    rows: DataFrame, cols: SeriesColumns, value_col: str, width: timedelta
) -> DataFrame:
    """Compute `n_values` and the `first`, `last`, `low`, `high` and `mean` value per series and bucket `start`."""
    sort_key = struct(cols.time, cols.tie)
    return rows.groupBy(cols.key, bucket_start(cols.time, width).alias("start")).agg(
        count(value_col).alias("n_values"),
        min_by(value_col, sort_key).alias("first"),
        max_by(value_col, sort_key).alias("last"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        avg(value_col).alias("mean"),
    )


def resample_and_fill(
    rows: DataFrame,
    cols: SeriesColumns,
    value_col: str,
    step: timedelta,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Resample to one row per series and bucket `start` in [start, end), with the bucket's `mean` and two gap fills.

    `prev_fill` forward-fills the last mean and `linear_fill` interpolates linearly between the adjacent means, which
    may lie outside the grid. The window processes only one mean per bucket, and each mean is then exploded into the
    grid points up to the next one, which avoids joining against a time grid.
    """
    first_bucket = to_epoch_micros(start) // to_micros(step)
    last_bucket = (to_epoch_micros(end) - 1) // to_micros(step)
    observed_bucket, bucket, mean = col("#known"), col("#slot"), col("#mean")
    window = Window.partitionBy(cols.key).orderBy(observed_bucket)
    fill_ranges = (
        rows.groupBy(cols.key, time_bucket(cols.time, step).alias("#known"))
        .agg(avg(value_col).alias("#mean"))
        .withColumns(
            {
                "#from": greatest(
                    when(row_number().over(window) > 1, observed_bucket),
                    lit(first_bucket),
                ),
                "#to": least(lead(observed_bucket).over(window) - 1, lit(last_bucket)),
                "#slope": (lead(mean).over(window) - mean)
                / (lead(observed_bucket).over(window) - observed_bucket),
            }
        )
        .filter(col("#from") <= col("#to"))
    )
    return fill_ranges.withColumn("#slot", explode(sequence("#from", "#to"))).select(
        cols.key,
        timestamp_micros(bucket * to_micros(step)).alias("start"),
        when(bucket == observed_bucket, mean).alias("mean"),
        when(bucket >= observed_bucket, mean).alias("prev_fill"),
        when(bucket == observed_bucket, mean)
        .when(
            bucket > observed_bucket, mean + col("#slope") * (bucket - observed_bucket)
        )
        .alias("linear_fill"),
    )


def find_gaps(rows: DataFrame, cols: SeriesColumns, threshold: timedelta) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive timestamps of each series.

    Such a gap cannot fit inside a bucket of that width, so only each bucket's first and last timestamps are shuffled.
    """
    bucket_bounds = rows.groupBy(cols.key, time_bucket(cols.time, threshold)).agg(
        F.min(cols.time).alias("silent_until"), F.max(cols.time).alias("#last")
    )
    gap_start = lag("#last").over(Window.partitionBy(cols.key).orderBy("silent_until"))
    gaps = bucket_bounds.select(
        cols.key, gap_start.alias("silent_from"), "silent_until"
    )
    gap_us = micros_between(col("silent_from"), col("silent_until"))
    return gaps.withColumn("gap_us", gap_us).filter(
        col("gap_us") > to_micros(threshold)
    )


def daily_counter_increase(
    rows: DataFrame, cols: SeriesColumns, counter_col: str
) -> DataFrame:
    """Compute `n_rows`, `n_resets` and the exact `increase` per series and `day` for a counter that resets to 0.

    Exact duplicate rows are counted once.
    """
    samples, current, previous = (
        rows.select(*cols, counter_col),
        col(counter_col),
        col("#previous"),
    )
    series = Series.of(
        samples.distinct(), [cols.key], [cols.time, cols.tie], guide=samples
    )
    increment = (
        when(previous.isNull(), 0)
        .when(current < previous, current)
        .otherwise(current - previous)
    )
    return (
        series.with_neighbours(current, previous="#previous")
        .to_frame()
        .groupBy(cols.key, to_date(cols.time).alias("day"))
        .agg(
            count("*").alias("n_rows"),
            count_if(current < previous).alias("n_resets"),
            F.sum(increment.cast("decimal(38,0)")).alias("increase"),
        )
    )


def daily_time_weighted_mean(
    rows: DataFrame, cols: SeriesColumns, value_col: str, max_hold: timedelta
) -> DataFrame:
    """Compute the time-weighted `mean` and the covered duration `covered_us` per series and `day`.

    Each value is carried forward until the next one, for at most `max_hold`. Only the last row per timestamp is used.
    An interval that crosses midnight is split between the days.
    """
    deduplicated = rows.groupBy(cols.key, cols.time).agg(
        max_by(value_col, cols.tie).alias(value_col)
    )
    series = Series.of(deduplicated, [cols.key], [cols.time], guide=rows)
    start_us, day, us_per_day = unix_micros(cols.time), col("#day"), to_micros(DAY)
    end_us = least(unix_micros("#next"), start_us + to_micros(max_hold))
    duration_us = least(end_us, (day + 1) * us_per_day) - greatest(
        start_us, day * us_per_day
    )
    return (
        series.with_neighbours(col(cols.time), following="#next")
        .to_frame()
        .withColumn(
            "#day",
            explode(
                sequence(
                    floor_div(start_us, us_per_day), floor_div(end_us - 1, us_per_day)
                )
            ),
        )
        .groupBy(cols.key, date_from_unix_date(day.cast("int")).alias("day"))
        .agg(
            F.sum(duration_us).alias("covered_us"),
            (F.sum(duration_us * col(value_col)) / F.sum(duration_us)).alias("mean"),
        )
    )


def find_state_episodes(
    rows: DataFrame, cols: SeriesColumns, state_col: str
) -> DataFrame:
    """Group each series into runs of consecutive equal states, with `episode_no`, `started`, `ended` and `n_rows`.

    An episode ends when the next one starts, so `ended` is null for the last episode.
    """
    state = col(state_col)
    start_flag = (
        col("#previous").isNull() | ~state.eqNullSafe(col("#previous")[state_col])
    ).cast("bigint")
    next_start = when(
        ~state.eqNullSafe(col("#next")[state_col]), col("#next")[cols.time]
    )
    return (
        Series.of(
            rows.select(*cols, state_col), [cols.key], [cols.time, cols.tie], eager=True
        )
        .with_neighbours(
            struct(state_col, cols.time), previous="#previous", following="#next"
        )
        .with_running(before={"#earlier": Sum(start_flag)})
        .to_frame()
        .groupBy(
            cols.key, (col("#earlier") + start_flag).alias("episode_no"), state_col
        )
        .agg(
            F.min(cols.time).alias("started"),
            F.max(next_start).alias("ended"),
            count("*").alias("n_rows"),
        )
    )


def count_out_of_order_arrivals(
    rows: DataFrame, cols: SeriesColumns, arrival_col: str, allowed_lag: timedelta
) -> DataFrame:
    """Count the rows per series that arrive out of order, more than `allowed_lag` late, or before their event time.

    Exact duplicate rows are counted once.
    """
    samples = rows.select(*cols, arrival_col)
    event_time = col(cols.time)
    lag_us = micros_between(event_time, col(arrival_col))
    return (
        Series.of(
            samples.distinct(), [cols.key], [arrival_col, cols.tie], guide=samples
        )
        .with_neighbours(event_time, previous="#previous")
        .to_frame()
        .groupBy(cols.key)
        .agg(
            count("*").alias("n_rows"),
            count_if(event_time < col("#previous")).alias("n_out_of_order"),
            count_if(lag_us > to_micros(allowed_lag)).alias("n_late"),
            count_if(lag_us < 0).alias("n_early"),
            F.max(lag_us).alias("max_lag_us"),
        )
    )
