"""Jobs that audit the data and profile the raw feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    to_date,
)

from tickloom.functions.expressions import finite_or_null
from tickloom.functions.times import event_time, from_nanos, micros_between
from tickloom.jobs.delivery import InputDataset
from tickloom.jobs.models import HTTP_REQUEST, READING, USER
from tickloom.operators import statistics
from tickloom.operators.advice import recommend_layout
from tickloom.operators.audits import audit_feed, audit_precision, audit_zeros
from tickloom.operators.parsing import extract_symbol_values, parse_valid_lines
from tickloom.operators.payloads import inspect_payloads
from tickloom.plans.ingest import FeedRules
from tickloom.sources.store import Store


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputDataset(spark, data_dir).read_spread("feed_lines")


def zero_suppression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid zero values in each column that the readings model would silently drop."""
    return audit_zeros(InputDataset(spark, data_dir).read("sensor_readings"), READING)


def line_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings' precision loss in line protocol, where floats keep six decimals and dates milliseconds."""
    return audit_precision(
        InputDataset(spark, data_dir).read("sensor_readings"), READING
    )


def stored_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy store's binary and JSON payloads by day, column and decoding outcome."""
    payloads = inspect_payloads(
        InputDataset(spark, data_dir).read_spread("stored_users"), USER
    )
    by_outcome = payloads.groupBy(to_date("ts").alias("day"), "column_name", "outcome")
    return by_outcome.agg(count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))


def feed_health(
    spark: SparkSession, data_dir: str, commit_lag: timedelta = timedelta(seconds=240)
) -> DataFrame:
    """Count total, malformed, untimestamped, late and resent lines per sender and day.

    The feed has no acknowledgements, so senders are not notified of these problems.
    """
    return audit_feed(_read_feed(spark, data_dir), commit_lag)


def request_rollup(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest the HTTP requests, and roll up errors, hosts and p95 latency by day and route, by day, and overall."""
    dataset = InputDataset(spark, data_dir, store)
    [table] = dataset.ingest(
        dataset.read("feed_lines"), FeedRules([HTTP_REQUEST]), HTTP_REQUEST.table
    ).tables
    levels = expr(
        "stack(3, 'route', to_date(ts), route, 'day', to_date(ts), NULL, 'total', NULL, NULL)"
    )
    requests = (
        table.read()
        .select(
            levels.alias("level", "day", "route"),
            "host",
            "status",
            finite_or_null(col("latency_ms")).alias("p95_ms"),
        )
        .withColumn("group", struct("level", "day", "route"))
    )
    counts = requests.groupBy("group").agg(
        count("*").alias("n_requests"),
        count_if(col("status") >= 500).alias("n_errors"),
        count_distinct("host").alias("n_hosts"),
    )
    p95_latency = statistics.exact_percentile(requests, ["group"], "p95_ms", 95)
    return counts.join(p95_latency, "group", "left").select(
        "group.*", "n_requests", "n_errors", "n_hosts", "p95_ms"
    )


def symbol_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol column's cardinality, to decide which to index and which to store as strings."""
    by_column = extract_symbol_values(
        parse_valid_lines(_read_feed(spark, data_dir))
    ).groupBy("table_name", "column_name")
    return by_column.agg(
        count("*").alias("n_values"),
        statistics.estimate_distinct("value").alias("n_distinct"),
    )


def hot_symbol_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.045
) -> DataFrame:
    """Find high-frequency symbol values that would skew a table's partitions and lookups."""
    values = extract_symbol_values(parse_valid_lines(_read_feed(spark, data_dir)))
    frequent_values = statistics.estimate_frequent_values(
        values, ["table_name", "column_name"], "value", min_share
    )
    return frequent_values.select(
        "table_name", "column_name", "value", "n_values", "n_estimate"
    )


def arrival_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily arrival lag percentiles for each table, to help choose its commit lag."""
    timestamped_lines = parse_valid_lines(_read_feed(spark, data_dir)).filter(
        "nanos IS NOT NULL"
    )
    lag = micros_between(from_nanos(col("nanos")), col("received_at"))
    estimates = statistics.estimate_percentiles(lag, [50, 95, 99])
    return timestamped_lines.groupBy(
        "table_name", to_date("received_at").alias("day")
    ).agg(
        count("*").alias("n_lines"),
        F.max(lag).alias("max_lag_us"),
        *(
            estimate.alias(f"p{percentile}_us")
            for percentile, estimate in estimates.items()
        ),
    )


def active_users_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active users across legacy and new records."""
    dataset = InputDataset(spark, data_dir)
    legacy = dataset.read("stored_users").select("email", to_date("ts").alias("day"))
    day = to_date(event_time(col("ts"), col("received_at")))
    activity = legacy.unionByName(
        dataset.read("user_records").select("email", day.alias("day"))
    ).filter("email != ''")
    daily_counts = statistics.estimate_rolling_distinct(
        activity, "day", "email", n_days=7
    )
    return daily_counts.withColumnsRenamed(
        {"of_day": "users_day", "of_span": "users_week"}
    )


def layout_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a model for each feed table: narrowest types, indexes, partition granularity and commit options."""
    return recommend_layout(
        parse_valid_lines(_read_feed(spark, data_dir)), "received_at"
    )
