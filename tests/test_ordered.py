"""Test sliced windows and temporal joins against brute-force results on skewed data with one hot key."""

import math
import statistics
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, count_distinct, count_if, expr, lit

from tests.comparing import collect_dicts, collect_rows
from tests.helpers import frame
from tickloom.operators import ordered
from tickloom.operators.measures import Max, Min, Moments, Sum
from tickloom.operators.ordered import Series
from tickloom.operators.series import SeriesColumns
from tickloom.operators.statistics import exact_percentile
from tickloom.operators.temporal_joins import find_outliers, aggregate_trailing_window

AXIS = SeriesColumns("key", "time", "id")
SCHEMA = "id bigint, key string, time timestamp, value double"


def generate_samples(count, seed=0, level=0.0):
    """Generate rows around the Unix epoch, a third of which share the same key and timestamp."""
    rng = Random(seed)
    return [
        (
            row_id,
            "busy" if row_id % 3 == 0 else rng.choice(["busy", "quiet", None]),
            datetime(1970, 1, 1)
            + timedelta(minutes=row_id % 3 and rng.randrange(-100, 100)),
            rng.choice([None, *[level + rng.randrange(50)] * 5]),
        )
        for row_id in range(count)
    ]


@pytest.fixture(params=["plain", "sliced"])
def slicing(request):
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


def test_hot_key_is_split_into_small_slices(spark, small_slices):
    series = Series.of(
        frame(spark, SCHEMA, generate_samples(6000)), ["key"], ["time", "id"]
    )
    assert (
        max(
            size
            for *_, size in collect_rows(series.rows.groupBy("key", "#slice").count())
        )
        < 6000 / 10
    )


def test_slice_count_scales_with_parallelism(spark, small_slices, monkeypatch):
    monkeypatch.setattr(ordered, "parallelism", lambda _: 100_000)
    series = Series.of(
        spark.range(400_000).withColumn("key", lit("busy")), ["key"], ["id"]
    )
    running_count_df = series.with_running(before={"n_before": Sum(lit(1))}).rows
    [(n_slices, n_mismatches)] = collect_rows(
        running_count_df.agg(count_distinct("#slice"), count_if(expr("n_before != id")))
    )
    assert 20_000 < n_slices <= ordered.MAX_SLICES and n_mismatches == 0


@pytest.mark.parametrize("eager", [False, True])
def test_lag_lead_and_running_aggregates(spark, slicing, eager):
    rows = generate_samples(500)
    series = Series.of(frame(spark, SCHEMA, rows), ["key"], ["time", "id"], eager=eager)
    series = series.with_neighbours(col("value"), previous="previous", following="next")
    series = series.with_running(
        {"total": Sum("value"), "high": Max("value")}, after={"low": Min("value")}
    )
    for row in collect_dicts(series.to_frame()):
        group = sorted(
            (time, row_id, value)
            for row_id, key, time, value in rows
            if key == row["key"]
        )
        position = [row_id for _, row_id, _ in group].index(row["id"])
        values = [value for *_, value in group]
        preceding, following = [None, *values[:position]], [
            *values[position + 1 :],
            None,
        ]
        assert (row["previous"], row["next"]) == (preceding[-1], following[0])
        preceding, following = (
            [value for value in window if value is not None]
            for window in (preceding, following)
        )
        assert (row["total"], row["high"]) == (
            sum(preceding),
            max(preceding, default=None),
        )
        assert row["low"] == min(following, default=None)


@pytest.mark.parametrize("include_end", [False, True])
def test_trailing_moments_are_numerically_stable_for_large_values(
    spark, slicing, include_end
):
    rows = generate_samples(600, level=1e9)
    probes = generate_samples(60, seed=1)
    window_duration = timedelta(minutes=30)
    probes_df = frame(spark, SCHEMA, probes)
    duplicated_df = frame(spark, SCHEMA, rows * 2)
    aggregated_df = aggregate_trailing_window(
        probes_df,
        AXIS,
        duplicated_df,
        AXIS,
        window_duration,
        {"m": Moments("value")},
        include_end,
    )
    excluded_age = window_duration if include_end else timedelta()
    assert len(results := collect_dicts(aggregated_df)) == len(probes)
    for probe in results:
        ages = (
            (probe["time"] - time, value)
            for _, key, time, value in rows
            if key == probe["key"]
        )
        values = [
            value
            for age, value in ages
            if timedelta() <= age <= window_duration
            and age != excluded_age
            and value is not None
        ]
        assert probe["m"]["n"] == len(values)
        if values:
            assert probe["m"]["mean"] == pytest.approx(
                statistics.fmean(values), abs=1e-5
            )
            assert probe["m"]["m2"] == pytest.approx(
                len(values) * statistics.pvariance(values), rel=1e-6
            )


def test_constant_history_has_no_outliers(spark, slicing):
    rows = [
        (
            n,
            "a",
            datetime(2024, 1, 1) + timedelta(minutes=7 * n),
            0.1 if n < 300 else 50.0,
        )
        for n in range(301)
    ]
    assert find_outliers(
        frame(spark, SCHEMA, rows),
        AXIS,
        "value",
        timedelta(hours=24),
        min_history=5,
        limit=3,
    ).isEmpty()


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile(spark, slicing, percent):
    rows = generate_samples(400)
    actual = dict(
        collect_rows(
            exact_percentile(frame(spark, SCHEMA, rows), ["key"], "value", percent)
        )
    )
    for group_key in ("busy", "quiet", None):
        values = sorted(
            value for _, key, _, value in rows if key == group_key and value is not None
        )
        assert actual[group_key] == values[math.ceil(len(values) * percent / 100) - 1]
