"""Streaming ingestion jobs.

Each job processes the available files, stops, and returns the state of its tables. Rerunning it on the same store
processes only new files. With `follow`, it runs continuously until its query is stopped. Jobs that
depend on row order accept `files_per_batch`; see `InputDataset.stream`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    try_divide,
)

from tickloom.functions.expressions import finite_or_null
from tickloom.functions.times import HOUR, event_time
from tickloom.jobs.delivery import InputDataset, time_range_aggs, union_all
from tickloom.jobs.lines import UNDECLARED_TABLE_RULES, unpivot_tables
from tickloom.jobs.models import ARRIVAL_ORDER, DEVICE_STATUS, FEED_MODELS, USER
from tickloom.model import Model, Upsert, column
from tickloom.operators.parsing import extract_line_value, parse_lines
from tickloom.operators.record_types import resolve_record_types
from tickloom.operators.series import bucket_start
from tickloom.plans.ingest import FeedRules
from tickloom.sources.line_files import read_line_files
from tickloom.sources.store import Store
from tickloom.streaming.feeds import (
    stream_batches,
    stream_export,
    stream_lines,
    stream_records,
)
from tickloom.streaming.receiver import (
    DEDUPLICATED_LINE,
    SPOOL_CONNECTION,
    SPOOL_LINE,
    stream_spool,
    stream_deduplicated_lines,
)
from tickloom.streaming.summaries import stream_rollup

CURRENT_STATUS = Model(
    "CurrentStatus",
    (
        *DEVICE_STATUS.select("device", "report_id").fields,
        column("received_at", "timestamp", "reported_at", designated=True),
        *DEVICE_STATUS.select("mode", "uptime_s", "peer_address").fields,
        column("n_reports", "long"),
    ),
    table="current_statuses",
    upsert=Upsert(
        keys=("device",), order=("reported_at", "report_id"), summed=("n_reports",)
    ),
)
SITE_HOUR = Model(
    "SiteHour",
    (
        column("site", "symbol", keep_zero=True),
        column("hour", "timestamp", designated=True),
        *(
            column(name, "long", keep_zero=True)
            for name in ("n_rows", "n_alarms", "n_temps")
        ),
        *(
            column(name, "double", keep_zero=True)
            for name in ("min_temp", "max_temp", "temp_sum")
        ),
    ),
    partition_by="DAY",
)


def _stream_feed(
    dataset: InputDataset, name: str, lines: DataFrame, rules: FeedRules, follow: bool
) -> None:
    options = {
        "arrival": "received_at",
        "arrival_order": ARRIVAL_ORDER,
        "follow": follow,
    }
    stream_lines(dataset.store, name, lines, rules, **options).awaitTermination()


def stream_lines_ingest(
    spark: SparkSession, data_dir: str, store: Store | None = None, follow: bool = False
) -> DataFrame:
    """Append feed lines to the two declared tables, quarantine invalid lines, and return the stored rows."""
    dataset = InputDataset(spark, data_dir, store)
    lines = dataset.stream("feed_lines", any_order=True)
    _stream_feed(dataset, "declared_lines", lines, FeedRules(FEED_MODELS), follow)
    return dataset.store.sql("""
        SELECT 'readings' AS table_name, reading_id AS id, device AS series, ts, temperature AS measure FROM readings
        UNION ALL
        SELECT 'http_requests', row_id, host, ts, latency_ms FROM http_requests
        """)


def stream_inferred_tables(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the feed's undeclared tables with schema inference and evolution, and return per-column statistics."""
    dataset = InputDataset(spark, data_dir, store)
    lines = dataset.stream("feed_lines", files_per_batch=files_per_batch)
    _stream_feed(dataset, "inferred_lines", lines, UNDECLARED_TABLE_RULES, follow)
    tables = map(
        dataset.store.table,
        filter(UNDECLARED_TABLE_RULES.is_open, dataset.store.table_names()),
    )
    by_column = unpivot_tables(spark, tables).groupBy(
        "table_name", "column_name", "column_type"
    )
    return by_column.agg(count("*").alias("n_values"), *time_range_aggs("event_time"))


def stream_users_commit_policy(
    spark: SparkSession, data_dir: str, store: Store | None = None, follow: bool = False
) -> DataFrame:
    """Append user records using the model's commit lag and row limit, and return the table."""
    dataset = InputDataset(spark, data_dir, store)
    records = dataset.stream("user_records", any_order=True)
    stream_records(
        dataset.store, "users", records, USER, arrival="received_at", follow=follow
    ).awaitTermination()
    users = dataset.store.table(USER.table).read()
    return users.select(
        "record_id", "email", "age", "long_num", "opts_max_age", "json_field", "ts"
    )


def stream_mixed_batches(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route mixed batches to their tables, applying each once or not at all, and return row counts per table."""
    dataset = InputDataset(spark, data_dir, store)
    store, record_types = dataset.store, resolve_record_types(
        dataset.read("record_types")
    )
    records = dataset.stream("batch_records", files_per_batch=files_per_batch)
    stream_batches(store, "batches", records, record_types, follow).awaitTermination()
    timestamp_dfs = (
        table.read().select(
            lit(table.name).alias("table_name"),
            col(table.model.time_column).alias("ts"),
        )
        for table in map(store.table, store.table_names())
    )
    timestamps = union_all(spark, timestamp_dfs, "table_name string, ts timestamp")
    return timestamps.groupBy("table_name").agg(
        count("*").alias("n_rows"), *time_range_aggs("ts")
    )


def stream_status_export(
    spark: SparkSession, data_dir: str, store: Store | None = None, follow: bool = False
) -> DataFrame:
    """Incrementally export status reports to a directory of line files, and return all exported lines."""
    dataset = InputDataset(spark, data_dir, store)
    reports = dataset.stream("status_reports", any_order=True)
    stream_export(
        dataset.store, "status_export", reports, DEVICE_STATUS, follow
    ).awaitTermination()
    lines = parse_lines(
        read_line_files(spark, dataset.store.exports(DEVICE_STATUS.table).paths())
    )
    return lines.select(extract_line_value(DEVICE_STATUS.field("report_id")), "line")


def stream_spool_split(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Reassemble chunks into a table of complete lines, and return line stats and buffered bytes per connection."""
    dataset = InputDataset(spark, data_dir, store)
    chunks = dataset.stream("spool_chunks", files_per_batch=files_per_batch)
    stream_spool(dataset.store, "spool", chunks, follow).awaitTermination()
    connections = dataset.store.table(SPOOL_CONNECTION.table).read()
    buffer_sizes = connections.selectExpr(
        "conn_id", "bigint(octet_length(tail)) AS tail_bytes"
    )
    return (
        dataset.store.table(SPOOL_LINE.table)
        .read()
        .groupBy("conn_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("line").contains("\n")).alias("n_multiline"),
            F.sum(octet_length("line")).alias("n_bytes"),
        )
        .join(buffer_sizes, "conn_id", "right")
        .fillna(0)
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, store: Store | None = None, follow: bool = False
) -> DataFrame:
    """Upsert the latest status report and the report count for each device, and return the table."""
    dataset = InputDataset(spark, data_dir, store)
    reports = dataset.stream("status_reports", any_order=True).filter("device != ''")
    updates = reports.withColumn("n_reports", lit(1))
    options = {"arrival": "received_at", "follow": follow}
    stream_records(
        dataset.store, "latest_status", updates, CURRENT_STATUS, **options
    ).awaitTermination()
    return dataset.store.table(CURRENT_STATUS.table).read()


def stream_window_rollup(
    spark: SparkSession, data_dir: str, store: Store | None = None, follow: bool = False
) -> DataFrame:
    """Maintain and return hourly aggregates per site, updating past windows when late readings arrive."""
    dataset = InputDataset(spark, data_dir, store)
    temperature = finite_or_null(col("temperature"))
    partial_aggs = dataset.stream("sensor_readings", any_order=True).select(
        coalesce("site", lit("")).alias("site"),
        bucket_start(event_time(col("ts"), col("received_at")), HOUR).alias("hour"),
        lit(1).cast("bigint").alias("n_rows"),
        col("alarm").eqNullSafe(True).cast("bigint").alias("n_alarms"),
        temperature.isNotNull().cast("bigint").alias("n_temps"),
        *(temperature.alias(name) for name in ("min_temp", "max_temp", "temp_sum")),
    )
    aggs = dict.fromkeys(["n_rows", "n_alarms", "n_temps", "temp_sum"], F.sum)
    aggs |= {"min_temp": F.min, "max_temp": F.max}
    stream_rollup(
        dataset.store,
        "site_hours",
        partial_aggs,
        SITE_HOUR,
        ["site", "hour"],
        aggs,
        follow,
    ).awaitTermination()
    hourly_stats = dataset.store.table(SITE_HOUR.table).read()
    return hourly_stats.withColumn("mean_temp", try_divide("temp_sum", "n_temps")).drop(
        "n_temps", "temp_sum"
    )


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
    within: timedelta = HOUR,
) -> DataFrame:
    """Deduplicate feed lines per sender over the `within` interval, write them to a table, and return it."""
    dataset = InputDataset(spark, data_dir, store)
    lines = dataset.stream("feed_lines", files_per_batch=files_per_batch)
    stream_deduplicated_lines(
        dataset.store, "resends", lines, within, follow
    ).awaitTermination()
    return dataset.store.table(DEDUPLICATED_LINE.table).read()
