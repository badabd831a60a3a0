"""Jobs that analyse device readings and status reports as time series.

Readings that share a `reading_id` are exact duplicates, so `distinct` on any projection including it deduplicates them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from tickloom.functions.expressions import finite_or_null, null_if_empty
from tickloom.functions.times import (
    DAY,
    HOUR,
    event_time,
    null_if_zero_time,
    to_micros,
    micros_between,
    time_literal,
)
from tickloom.jobs.delivery import InputDataset, received_before, split_by_arrival
from tickloom.model import Model, column
from tickloom.operators import series
from tickloom.operators.measures import Max, Sum
from tickloom.operators.regression import fit_drift, forecast_hourly
from tickloom.operators.risk import train_risk_model
from tickloom.operators.series import SeriesColumns
from tickloom.operators.temporal_joins import (
    asof_join,
    prune_to_probe_windows,
    find_outliers,
    aggregate_trailing_window,
)
from tickloom.plans.append import append_records
from tickloom.sources.store import Store

READING_AXIS = SeriesColumns("device", "ts", "reading_id")
REPORT_AXIS = SeriesColumns("device", "reported_at", "report_id")

HOURLY_READING = Model(
    "HourlyReading",
    (
        column("device", "symbol", indexed=True),
        column("start", "timestamp", "hour", designated=True),
        column("n_values", "long", keep_zero=True),
        column("first", "double", "first_temp", keep_zero=True),
        column("last", "double", "last_temp", keep_zero=True),
        column("low", "double", "min_temp", keep_zero=True),
        column("high", "double", "max_temp", keep_zero=True),
        column("mean", "double", "mean_temp", keep_zero=True),
    ),
    partition_by="MONTH",
)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, setting `ts` to the event time and replacing empty sites with null."""
    readings = InputDataset(spark, data_dir).read("sensor_readings")
    return readings.withColumns(
        {
            "ts": event_time(col("ts"), col("received_at")),
            "site": null_if_empty(col("site")),
        }
    )


def _load_timestamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings that have both a device ID and a device timestamp."""
    readings = (
        InputDataset(spark, data_dir)
        .read("sensor_readings")
        .withColumn("ts", null_if_zero_time(col("ts")))
    )
    return readings.filter("device != '' AND ts IS NOT NULL")


def _load_readings_within_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings whose device timestamp is within seven days of their arrival time."""
    clock_skew = micros_between(col("ts"), col("received_at"))
    return _load_timestamped_readings(spark, data_dir).filter(
        F.abs(clock_skew) <= to_micros(7 * DAY)
    )


def _select_valid_temperatures(readings: DataFrame) -> DataFrame:
    is_valid = (col("device") != "") & finite_or_null(col("temperature")).isNotNull()
    return readings.filter(is_valid).select(*READING_AXIS, "temperature")


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = (
        InputDataset(spark, data_dir).read("status_reports").filter("device != ''")
    )
    return reports.withColumn("reported_at", col("received_at").cast("timestamp"))


def newest_readings(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest `count` readings in descending event time order."""
    device = null_if_empty(col("device")).alias("device")
    readings = _load_readings(spark, data_dir).select(
        "reading_id", device, "site", "ts", "temperature"
    )
    return series.get_latest_rows(readings, ["ts", "reading_id"], count)


def latest_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device."""
    readings = _load_readings(spark, data_dir).filter("device != ''")
    projected = readings.select(
        "device", "reading_id", "ts", "site", "temperature", "pulses"
    )
    return series.get_latest_by_key(projected, ["device"], ["ts", "reading_id"])


def hourly_downsample(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write each device's hourly first, last, min, max and mean temperature to a table, and return it."""
    dataset = InputDataset(spark, data_dir, store)
    hourly = series.downsample(
        _select_valid_temperatures(_load_readings(spark, data_dir)).distinct(),
        READING_AXIS,
        "temperature",
        HOUR,
    )
    return append_records(
        dataset.store, hourly, HOURLY_READING, arrival="start", load=dataset.load()
    ).read()


def hourly_gap_fill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 25),
    end: datetime = datetime(2024, 1, 8),
) -> DataFrame:
    """Resample each device's temperature to hourly means over [start, end), filling gaps with two methods."""
    temperatures = _select_valid_temperatures(
        _load_readings(spark, data_dir)
    ).distinct()
    resampled = series.resample_and_fill(
        temperatures, READING_AXIS, "temperature", HOUR, start, end
    )
    return resampled.withColumnsRenamed({"start": "hour", "mean": "mean_temp"})


def time_weighted_temperature(
    spark: SparkSession, data_dir: str, max_hold: timedelta = HOUR
) -> DataFrame:
    """Compute each device's daily time-weighted mean temperature from irregularly spaced readings."""
    temperatures = _select_valid_temperatures(_load_readings(spark, data_dir))
    daily_means = series.daily_time_weighted_mean(
        temperatures, READING_AXIS, "temperature", max_hold
    )
    return daily_means.withColumnRenamed("mean", "mean_temp")


def device_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = 2 * HOUR
) -> DataFrame:
    """Find gaps between a device's consecutive readings that exceed `longer_than`."""
    return series.find_gaps(
        _load_readings(spark, data_dir).filter("device != ''"),
        READING_AXIS,
        longer_than,
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily increase in each device's pulse counter, accounting for resets on reboot."""
    readings = _load_timestamped_readings(spark, data_dir).filter("pulses >= 0")
    return series.daily_counter_increase(readings, READING_AXIS, "pulses")


def commit_lag_audit(
    spark: SparkSession, data_dir: str, commit_lag: timedelta = timedelta(seconds=240)
) -> DataFrame:
    """Count each device's readings that arrive out of order or later than the commit lag allows."""
    return series.count_out_of_order_arrivals(
        _load_timestamped_readings(spark, data_dir),
        READING_AXIS,
        "received_at",
        commit_lag,
    )


def mode_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each device's consecutive status reports with the same mode into episodes."""
    episodes = series.find_state_episodes(
        _load_reports(spark, data_dir).filter("mode != ''"), REPORT_AXIS, "mode"
    )
    return episodes.withColumnRenamed("n_rows", "n_reports")


def readings_asof_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its device's latest status report, and apply the reported temperature offset."""
    readings = _load_readings(spark, data_dir).select(*READING_AXIS, "temperature")
    reports = _load_reports(spark, data_dir).select(
        *REPORT_AXIS, null_if_empty(col("mode")).alias("mode"), "temp_offset"
    )
    corrected = col("temperature") + coalesce("status.temp_offset", lit(0.0))
    joined = asof_join(readings, READING_AXIS, reports, REPORT_AXIS, "status")
    return joined.select(
        "reading_id",
        "ts",
        "status.report_id",
        "status.mode",
        corrected.alias("corrected"),
    )


def readings_before_faults(
    spark: SparkSession, data_dir: str, lookback: timedelta = 2 * HOUR
) -> DataFrame:
    """For each fault report, aggregate the device's readings over the preceding `lookback` window."""
    faults = (
        _load_reports(spark, data_dir).filter("mode = 'fault'").select(*REPORT_AXIS)
    )
    readings = _load_readings(spark, data_dir).select(
        *READING_AXIS, "alarm", "temperature"
    )
    temperature = finite_or_null(col("temperature"))
    measures = {
        "n_readings": Sum(lit(1)),
        "n_alarms": Sum(col("alarm").cast("int")),
        "n_temperatures": Sum(temperature.isNotNull().cast("int")),
        "temperature_sum": Sum(temperature),
        "max_temp": Max(temperature),
    }
    candidates = prune_to_probe_windows(
        readings, READING_AXIS, faults, REPORT_AXIS, lookback
    )
    summaries = aggregate_trailing_window(
        faults,
        REPORT_AXIS,
        candidates,
        READING_AXIS,
        lookback,
        measures,
        include_end=True,
    )
    mean = try_divide("temperature_sum", "n_temperatures")
    return summaries.select(
        "report_id",
        "device",
        "n_readings",
        "n_alarms",
        "max_temp",
        mean.alias("mean_temp"),
    )


def rolling_outliers(
    spark: SparkSession, data_dir: str, history: timedelta = DAY, limit: float = 3.0
) -> DataFrame:
    """Find readings more than `limit` standard deviations from their device's rolling mean temperature."""
    temperatures = _select_valid_temperatures(_load_readings(spark, data_dir))
    outliers = find_outliers(
        temperatures, READING_AXIS, "temperature", history, min_history=5, limit=limit
    )
    return outliers.select(
        "reading_id",
        "device",
        "ts",
        "temperature",
        "n_history",
        col("mean").alias("mean_temp"),
        "z",
    )


def device_drift_fit(
    spark: SparkSession, data_dir: str, origin: datetime = datetime(2023, 12, 25)
) -> DataFrame:
    """Fit each device's long-term temperature drift per day, controlling for daily seasonality."""
    temperatures = _select_valid_temperatures(
        _load_readings_within_clock_skew(spark, data_dir)
    ).distinct()
    return fit_drift(
        temperatures, READING_AXIS, "temperature", origin, min_days=3, min_hours=12
    )


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 5),
    n_hours: int = 72,
) -> DataFrame:
    """Forecast each device's hourly temperature, using only readings measured and received before `start`."""
    is_before_start = received_before(start) & (col("ts") < time_literal(start))
    history = _select_valid_temperatures(
        _load_readings_within_clock_skew(spark, data_dir).filter(is_before_start)
    ).distinct()
    return forecast_hourly(
        history, READING_AXIS, "temperature", start, n_hours, min_rows=30
    )


def alarm_risk_model(
    spark: SparkSession, data_dir: str, score_from: datetime = datetime(2024, 1, 5)
) -> DataFrame:
    """Train an alarm risk model on readings received before `score_from`, and score the remaining readings."""
    features = ["temperature", "humidity", "rpm", "battery", "rssi"]
    splits = split_by_arrival(
        InputDataset(spark, data_dir).read("sensor_readings"), score_from
    )
    train_df, score_df = (
        df.select("reading_id", "alarm", *features).distinct() for df in splits.values()
    )
    return score_df.select(
        "reading_id",
        "alarm",
        train_risk_model(train_df, features, "alarm").risk().alias("risk"),
    )
