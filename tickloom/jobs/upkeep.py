"""Table maintenance jobs: upserts, backfills, retention and compaction."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    lit,
    to_date,
)

from tickloom.functions.times import to_epoch_micros, event_time
from tickloom.jobs.delivery import InputDataset, split_by_arrival, time_range_aggs
from tickloom.jobs.models import DEVICE_STATUS, READING, USER
from tickloom.model import Model, Upsert, column
from tickloom.operators.records import to_stored_form
from tickloom.plans.append import append_rows
from tickloom.plans.merge import upsert_rows
from tickloom.plans.retention import compact, expire_partitions, read_archive
from tickloom.session import run_concurrently
from tickloom.sources.folders import staged_by
from tickloom.sources.layout import LOAD, PERIOD
from tickloom.sources.store import Store

MERGED_READING = READING.extended(
    [column("received_at", "timestamp", keep_zero=True)]
).into("merged_readings")
CURRENT_USER = Model(
    "CurrentUser",
    (
        column("email", "symbol", indexed=True),
        column("origin", "symbol"),
        column("record_id", "long", keep_zero=True),
        column("ts", "timestamp", designated=True),
        column("name", "string"),
        column("age", "short"),
        column("max_age", "long"),
        column("n_versions", "long"),
    ),
    upsert=Upsert(
        keys=("email",),
        order=("ts", "origin = 'user_records'", "record_id", "name", "age", "max_age"),
        summed=("n_versions",),
    ),
)


def readings_upsert(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    second_run_from: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Upsert readings in two runs, keeping the most recently received row per device and event time."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.store.create_table(MERGED_READING)
    for run_name, records in split_by_arrival(
        dataset.read("sensor_readings"), second_run_from
    ).items():
        updates = to_stored_form(records, MERGED_READING, "received_at")
        upsert_rows(
            table,
            updates,
            ["device", "ts"],
            ["received_at", "reading_id"],
            load=dataset.load(run_name),
        )
    table.vacuum()
    return table.read().select(
        "reading_id", "device", "ts", "received_at", "temperature", "pulses"
    )


def users_current_merge(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Seed a table with each user's latest version from the legacy store, then upsert the new records."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.store.create_table(CURRENT_USER)

    def upsert_source(source: str, max_age_col: str, arrival_col: str) -> None:
        common_cols = {
            "origin": lit(source),
            "max_age": col(max_age_col),
            "n_versions": lit(1),
        }
        records = dataset.read(source).filter("email != ''").withColumns(common_cols)
        table.append(
            to_stored_form(records, CURRENT_USER, arrival_col), dataset.load(source)
        )

    upsert_source("stored_users", max_age_col="opts_max_age", arrival_col="ts")
    upsert_source(
        "user_records", max_age_col="options.max_age", arrival_col="received_at"
    )
    return table.read()


def late_rows_backfill(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Load readings received by their event date, backfill late arrivals, and summarize the affected days."""
    dataset = InputDataset(spark, data_dir, store)
    readings = dataset.read("sensor_readings")
    day = to_date(event_time(col("ts"), col("received_at")))
    days_late = datediff(to_date("received_at"), day)
    late_readings = readings.filter(days_late > 0)
    dataset.append(readings.filter(days_late <= 0), READING, "on-time")
    table = dataset.append(late_readings, READING, "backfill")

    backfill_load_id = dataset.load("backfill")
    backfilled_periods = [
        partition.period
        for partition in table.partitions()
        if partition.load == backfill_load_id
    ]
    is_late = col(LOAD) == backfill_load_id
    return (
        table.scan()
        .filter(col(PERIOD).isin(backfilled_periods))
        .groupBy(to_date("ts").alias("day"))
        .agg(
            count_if(~is_late).alias("n_before"),
            count_if(is_late).alias("n_late"),
            count("*").alias("n_after"),
        )
        .join(
            late_readings.groupBy(day.alias("day")).agg(
                F.max(days_late).alias("max_days_late")
            ),
            "day",
        )
    )


def expire_old_partitions(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load status reports, archive days older than `before` as line files, and summarize by day and location."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("status_reports"), DEVICE_STATUS)
    expire_partitions(dataset.store, table, before)
    table.vacuum()
    archived = read_archive(dataset.store, table).withColumn("location", lit("archive"))
    return (
        archived.unionByName(table.read().withColumn("location", lit("table")))
        .groupBy(to_date("timestamp").alias("day"), "location")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("device").alias("n_devices"),
            *time_range_aggs("timestamp"),
        )
    )


def archive_restore(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    expire_before: datetime = datetime(2024, 1, 1),
    start: datetime = datetime(2023, 12, 27, 12),
    end: datetime = datetime(2023, 12, 30),
) -> DataFrame:
    """Restore expired status reports in [start, end) from archived line files into a separate table."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("status_reports"), DEVICE_STATUS)
    expire_partitions(dataset.store, table, expire_before)
    df = read_archive(dataset.store, table, start, end)
    load_id = f"from{to_epoch_micros(start)}to{to_epoch_micros(end)}"
    return append_rows(
        dataset.store, df, table.model.into("restored_statuses"), dataset.load(load_id)
    ).read()


def compact_daily_appends(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Append user records in daily loads, then compact the small partitions into time-sorted monthly partitions."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.store.create_table(USER)
    records = dataset.read("user_records").withColumn(
        "day", date_format("received_at", "yyyy-MM-dd")
    )
    with staged_by(records, "day") as staged:
        run_concurrently(
            spark,
            (
                partial(dataset.append, staged.only([day]), USER, day)
                for day in staged.keys()
            ),
        )
    compact(table, "MONTH")
    table.vacuum()
    return (
        table.scan()
        .groupBy(col(PERIOD).alias("label"))
        .agg(
            count("*").alias("n_rows"),
            count_distinct(to_date("ts")).alias("n_days"),
            *time_range_aggs("ts"),
            count_distinct("_metadata.file_path").alias("n_files"),
        )
    )
