"""Jobs that load a table and then repair its data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, when

from tickloom.jobs.delivery import InputDataset
from tickloom.jobs.models import FEED_MODELS, HTTP_REQUEST, READING, USER
from tickloom.model import Model, column
from tickloom.operators.records import to_stored_form
from tickloom.plans.ingest import LINE_QUARANTINE, FeedRules, replay_quarantine
from tickloom.plans.repair import erase_rows, reconcile, repair_clock_faults
from tickloom.sources.layout import LOAD
from tickloom.sources.loads import DRAIN_PREFIX
from tickloom.sources.store import Store

_LOG = logging.getLogger(__name__)

CLOCKED_READING = READING.extended(
    [
        column("ts", "timestamp", "device_ts"),
        column("received_at", "timestamp", keep_zero=True),
    ]
)
CORRECTED_MODELS = (
    READING.retyped(battery="int", rssi="double", trace="string"),
    HTTP_REQUEST.retyped(retries="double"),
)


def clock_fault_repair(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    max_lag: timedelta = timedelta(days=7),
) -> DataFrame:
    """Write the readings, then replace timestamps from reset or heavily skewed device clocks with plausible ones.

    Returns the repaired table, with each replaced timestamp in `old_ts`.
    """
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("sensor_readings"), CLOCKED_READING)
    repair_clock_faults(
        table, key="device", clock="device_ts", arrival="received_at", max_lag=max_lag
    )
    return table.read().select(
        "reading_id",
        "device",
        "ts",
        nullif("device_ts", "ts").alias("old_ts"),
        "temperature",
    )


def dormant_users_erase(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    silent_since: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Write the user records, delete all versions of users inactive since `silent_since`, and return the rest."""
    dataset = InputDataset(spark, data_dir, store)
    table = dataset.append(dataset.read("user_records"), USER)
    users = (
        table.read()
        .filter("email IS NOT NULL")
        .groupBy("email")
        .agg(F.max("ts").alias("last_ts"))
    )
    if leftover_dirs := erase_rows(
        table, users.filter(col("last_ts") < silent_since.isoformat()).select("email")
    ):
        _LOG.warning(
            "an earlier run wrote these folders of erased rows, which are yours to delete: %s",
            leftover_dirs,
        )
    return table.read().select("record_id", "email", "name", "age", "json_field", "ts")


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    corrected: Sequence[Model] = CORRECTED_MODELS,
) -> DataFrame:
    """Ingest the declared tables, replay the quarantine with the `corrected` models, and report each line's outcome."""
    dataset = InputDataset(spark, data_dir, store)
    store, passthrough_fields = dataset.store, [
        column("line_id", "long", keep_zero=True)
    ]
    lines = dataset.read("feed_lines")
    quarantine = store.quarantine(LINE_QUARANTINE)
    # Once a replay has started, the initial load is complete and the tables no longer have their original types.
    if not quarantine.has_drained():
        dataset.ingest(lines, FeedRules(FEED_MODELS, carried=passthrough_fields))
    replay_quarantine(
        store, FeedRules(corrected, carried=passthrough_fields), arrival="received_at"
    )

    def read_outcomes(model: Model, id_column: str, *value_columns: str) -> DataFrame:
        outcome = (
            when(col(LOAD).startswith(DRAIN_PREFIX), "replayed")
            .otherwise("loaded")
            .alias("outcome")
        )
        metadata_columns = [
            lit(model.table).alias("table_name"),
            outcome,
            col(id_column).alias("id"),
        ]
        return (
            store.table(model.table)
            .scan()
            .select("line_id", *metadata_columns, "ts", *value_columns)
        )

    quarantined = quarantine.read().select(
        "line_id", "table_name", lit("quarantined").alias("outcome")
    )
    return (
        read_outcomes(READING, "reading_id", "battery", "rssi", "trace")
        .unionByName(
            read_outcomes(HTTP_REQUEST, "row_id", "retries", "trace"),
            allowMissingColumns=True,
        )
        .unionByName(quarantined, allowMissingColumns=True)
        .select(
            "line_id",
            "table_name",
            "outcome",
            "id",
            "ts",
            "battery",
            "rssi",
            "retries",
            "trace",
        )
    )


def reconcile_readings(
    store: Store, sender_log: DataFrame, load: str | None = None
) -> DataFrame:
    """Backfill readings in `sender_log` that are missing from the store, and report missing and duplicate readings."""
    table = store.create_table(READING)
    discrepancies = reconcile(
        store,
        table,
        to_stored_form(sender_log, READING, "received_at"),
        ["reading_id"],
        load,
    )
    finding = (
        when(col("n_before") == 0, "missing").otherwise("doubled").alias("finding")
    )
    value_aggs = (F.min(name).alias(name) for name in ("device", "ts", "temperature"))
    repaired = table.read().join(discrepancies, "reading_id")
    return repaired.groupBy("reading_id", finding, "n_before").agg(
        count("*").alias("n_after"), *value_aggs
    )
