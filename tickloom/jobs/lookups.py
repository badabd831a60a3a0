"""Jobs that partition, index and query tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    from_json,
    inline,
    lit,
)

from tickloom.jobs.delivery import InputDataset, time_range_aggs, union_all
from tickloom.jobs.models import DEVICE_STATUS, READING, READING_EXTRA, USER
from tickloom.jobs.records import load_requests
from tickloom.model import PARTITION_UNITS, Model, column
from tickloom.plans.append import append_batch
from tickloom.plans.lookup import query_records, symbol_lookup
from tickloom.session import run_concurrently
from tickloom.sources.layout import PERIOD
from tickloom.sources.store import Store

# High-volume, low-volume and nonexistent devices, plus a site name that needs escaping in line protocol.
SYMBOL_LOOKUPS = (
    ("device", "dev-000000"),
    ("device", "dev-000007"),
    ("device", "dev-none"),
    ("site", "hall a,bay 3"),
)

FAULTY_DEVICES_STATEMENT = """
    WITH faults AS (
        SELECT device, count(*) AS n_reports
        FROM device_statuss
        WHERE mode = :mode AND `timestamp` >= :since AND device IS NOT NULL
        GROUP BY device
    ), activity AS (
        SELECT device, count(*) AS n_readings, count_if(alarm) AS n_alarms, max(ts) FILTER (WHERE alarm) AS last_alarm
        FROM readings
        WHERE ts >= :since
        GROUP BY device
    )
    SELECT device, n_reports, coalesce(n_readings, 0) AS n_readings, coalesce(n_alarms, 0) AS n_alarms, last_alarm
    FROM faults LEFT JOIN activity USING (device)
"""
FAULTY_DEVICES_ARGS = {
    "mode": "fault",
    "since": datetime(2024, 1, 1, tzinfo=timezone.utc),
}

DAILY_ACTIVITY_STATEMENT = """
    SELECT origin, date_trunc('DAY', ts), count(*), count(DISTINCT series), count_if(is_trouble)
    FROM (
        SELECT 'readings' AS origin, ts, device AS series, alarm AS is_trouble FROM readings
        UNION ALL SELECT 'device_statuss', `timestamp`, device, mode = 'fault' FROM device_statuss
        UNION ALL SELECT 'users', ts, email, email IS NULL FROM users
        UNION ALL SELECT 'http_requests', ts, host, status >= 500 FROM http_requests
    )
    GROUP BY 1, 2
"""
DAILY_ACTIVITY = Model(
    "DailyActivity",
    (
        column("table_name", "symbol"),
        column("day", "timestamp", designated=True),
        column("n_rows", "long"),
        column("n_series", "long"),
        column("n_troubled", "long"),
    ),
)


def partition_by_time(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the readings once per partition granularity, and list the resulting partitions."""
    dataset = InputDataset(spark, data_dir, store)
    readings = dataset.read("sensor_readings")
    batch = [
        (readings, replace(READING, table=f"readings_by_{unit}", partition_by=unit))
        for unit in PARTITION_UNITS
    ]
    timestamps = (
        table.scan().select(
            lit(table.model.partition_by).alias("unit"),
            col(PERIOD).alias("label"),
            "ts",
        )
        for table in append_batch(
            dataset.store, batch, arrival="received_at", load=dataset.load()
        )
    )
    all_timestamps = union_all(
        spark, timestamps, "unit string, label string, ts timestamp"
    )
    return all_timestamps.groupBy("unit", "label").agg(
        count("*").alias("n_rows"), *time_range_aggs("ts")
    )


def time_range_read(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    start: datetime = datetime(2023, 12, 30, 18, 30),
    end: datetime = datetime(2024, 1, 2, 6),
) -> DataFrame:
    """Write the readings partitioned by day, then read [start, end) with partition pruning."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("sensor_readings"), READING)
    return table.read(start, end).select(
        "reading_id", "device", "ts", "temperature", "pulses"
    )


def indexed_symbol_lookup(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    lookups: Sequence[tuple[str, str]] = SYMBOL_LOOKUPS,
) -> DataFrame:
    """Write the readings with indexes on device and site, then look up each (symbol, value) pair."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("sensor_readings"), READING)
    matches = (
        symbol_lookup(table, **{symbol: value}).select(
            lit(symbol).alias("symbol"),
            lit(value).alias("wanted"),
            "reading_id",
            "ts",
            "temperature",
        )
        for symbol, value in lookups
    )
    schema = "symbol string, wanted string, reading_id bigint, ts timestamp, temperature double"
    return union_all(spark, matches, schema)


def json_flag_report(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write the readings, then count readings, devices and alarms by the firmware and flags in their JSON column."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("sensor_readings"), READING)
    readings = (
        table.read()
        .filter("extra IS NOT NULL")
        .select("reading_id", "device", "alarm", "extra")
        .distinct()
    )
    return (
        readings.select(
            "device", "alarm", inline(array(from_json("extra", READING_EXTRA)))
        )
        .withColumns(
            {"fw": coalesce("fw", lit("")), "flag": explode(array_distinct("flags"))}
        )
        .filter("flag IS NOT NULL")
        .groupBy("fw", "flag")
        .agg(
            count("*").alias("n_readings"),
            count_distinct("device").alias("n_devices"),
            count_if("alarm").alias("n_alarms"),
            F.max("retries").alias("max_retries"),
        )
    )


def _loads(dataset: InputDataset, **models: Model) -> list[partial]:
    return [
        partial(dataset.append, dataset.read(source), model)
        for source, model in models.items()
    ]


def sql_with_parameters(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    statement: str = FAULTY_DEVICES_STATEMENT,
    args: dict[str, Any] | None = None,
) -> DataFrame:
    """Load readings and status reports, then run a parameterized SQL statement over their tables.

    A `since` argument also filters the tables to rows at or after that time, so older partitions are pruned. The
    default query counts readings and alarms for devices that have reported a fault since 2024.
    """
    dataset = InputDataset(spark, data_dir, store)
    store = dataset.store
    run_concurrently(
        spark, _loads(dataset, sensor_readings=READING, status_reports=DEVICE_STATUS)
    )
    args = FAULTY_DEVICES_ARGS if args is None else args
    return store.sql(statement, args, start=args.get("since"))


def caller_sql(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    statement: str = DAILY_ACTIVITY_STATEMENT,
    model: Model = DAILY_ACTIVITY,
    args: dict[str, Any] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Load all four record tables, run a SQL statement over them, and map its columns to `model` by position.

    The tables are restricted to partitions and rows in [start, end). The default query counts rows, distinct series
    and rows with an error condition per table and day.
    """
    dataset = InputDataset(spark, data_dir, store)
    store = dataset.store
    load_tasks = _loads(
        dataset,
        sensor_readings=READING,
        status_reports=DEVICE_STATUS,
        user_records=USER,
    )
    run_concurrently(
        spark, [*load_tasks, partial(load_requests, dataset, on_error="quarantine")]
    )
    return query_records(store, statement, model, args, start, end)
