"""Jobs that export records as line protocol and ingest raw lines into tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tickloom.jobs.delivery import InputDataset, split_by_arrival, union_all
from tickloom.jobs.models import (
    ARRIVAL_ORDER,
    DOCUMENT,
    FEED_MODELS,
    HTTP_REQUEST,
    READING,
    USER,
)
from tickloom.jobs.records import with_frame_as_hex
from tickloom.model import STORAGE_TYPES, Field
from tickloom.operators.advice import recommend_layout, build_recommended_models
from tickloom.operators.inference import infer_schema
from tickloom.operators.parsing import parse_lines, parse_valid_lines
from tickloom.operators.records import select_model_columns
from tickloom.operators.spool import split_spool
from tickloom.plans.export import export_records, forward_by_table
from tickloom.plans.ingest import FeedRules, ingest_lines, screen_lines
from tickloom.plans.lookup import symbol_lookup
from tickloom.sources.line_files import read_line_files
from tickloom.sources.store import Store
from tickloom.sources.table import Table

UNDECLARED_TABLE_RULES = FeedRules(
    infer=True, skip=[model.table for model in FEED_MODELS]
)


def _has_column(table: Table, name: str, column_type: str) -> bool:
    return any(
        (field.name, field.type) == (name, column_type) for field in table.model.fields
    )


def _inferred_column(table: Table, name: str, column_type: str) -> Column:
    """Return the named column, or a typed null if it is missing or was inferred with a different type."""
    value = (
        col(name)
        if _has_column(table, name, column_type)
        else lit(None).cast(STORAGE_TYPES[column_type])
    )
    return value.alias(name)


def readings_export_lines(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export sensor readings as line files, quarantining records that would produce a corrupt line."""
    dataset = InputDataset(spark, data_dir, store)
    records = dataset.read_spread("sensor_readings")
    return export_records(
        dataset.store, records, READING, dataset.load(), receipt=["reading_id"]
    ).accepted


def users_export_lines(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    overrides: Sequence[str] = ("users_old", "users_copy", ""),
) -> DataFrame:
    """Export nested user records as line files, using the last non-empty override as the table name."""
    dataset = InputDataset(spark, data_dir, store)
    records = dataset.read_spread("user_records")
    model = USER.into(*overrides)
    return export_records(
        dataset.store, records, model, dataset.load(), receipt=["record_id"]
    ).accepted


def documents_line_round_trip(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export long multiline documents as line files, ingest them into a new table, and return that table."""
    dataset = InputDataset(spark, data_dir, store)
    export_records(
        dataset.store, dataset.read_spread("documents"), DOCUMENT, dataset.load()
    )
    lines = read_line_files(
        spark, dataset.store.exports(DOCUMENT.table).find(dataset.load()).path
    )
    [table] = ingest_lines(
        dataset.store, lines, FeedRules([DOCUMENT]), load=dataset.load()
    ).tables
    return select_model_columns(table.read(), DOCUMENT)


def lines_split_by_table(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Route the raw feed to one directory of line files per table, using arrival time for missing timestamps."""
    dataset = InputDataset(spark, data_dir, store)
    lines = dataset.read_spread("feed_lines")
    forwarded = forward_by_table(
        dataset.store,
        lines,
        "feed",
        arrival="received_at",
        load=dataset.load("forwarded"),
    )
    return forwarded.accepted.select("line_id", "table_name", "stamped", "line")


def spool_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete lines from arbitrarily split connection chunks, respecting escaped newlines."""
    return split_spool(InputDataset(spark, data_dir).read("spool_chunks"))


def lines_ingest_declared(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest the `readings` lines using the declared model, quarantine invalid lines, and return the table."""
    dataset = InputDataset(spark, data_dir, store)
    [table] = dataset.ingest(
        dataset.read("feed_lines"), FeedRules([READING]), READING.table
    ).tables
    return with_frame_as_hex(select_model_columns(table.read(), READING))


def lines_ingest_inferred(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest each undeclared table in the feed with an inferred schema, and return one row per stored value."""
    dataset = InputDataset(spark, data_dir, store)
    return unpivot_tables(
        spark,
        dataset.ingest(
            dataset.read("feed_lines"), UNDECLARED_TABLE_RULES, "undeclared"
        ).tables,
    )


def unpivot_tables(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """Unpivot tables with inferred schemas to one row per non-null value. Booleans and timestamps become longs."""
    schema = (
        "table_name string, event_time timestamp, column_name string, column_type string,"
        " text_value string, long_value bigint, double_value double"
    )
    return union_all(spark, map(_unpivot_table, tables), schema)


def _unpivot_table(table: Table) -> DataFrame:
    def build_stack_args(field: Field) -> str:
        quoted = f"`{field.name}`"
        text_expr = quoted if field.storage_type == "string" else "NULL"
        long_expr = {
            "long": quoted,
            "boolean": quoted,
            "timestamp": f"unix_micros({quoted})",
        }.get(field.type, "NULL")
        double_expr = quoted if field.type == "double" else "NULL"
        return f"'{field.name}', '{field.type}', string({text_expr}), bigint({long_expr}), double({double_expr})"

    fields = table.model.fields
    unpivoted = table.read().selectExpr(
        f"'{table.name}' AS table_name",
        f"`{table.model.time_column}` AS event_time",
        f"stack({len(fields)}, {', '.join(map(build_stack_args, fields))})"
        " AS (column_name, column_type, text_value, long_value, double_value)",
    )
    return unpivoted.filter(
        "text_value IS NOT NULL OR long_value IS NOT NULL OR double_value IS NOT NULL"
    )


def raw_write_symbol_lookup(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    queue: str = "mail out",
) -> DataFrame:
    """Ingest the lines for the undeclared `queue_stats` table, and look up the depths of the given queue."""
    dataset = InputDataset(spark, data_dir, store)
    tables = dataset.ingest(
        dataset.read("feed_lines"), FeedRules(infer=["queue_stats"]), "queue_stats"
    ).tables
    depths = (
        symbol_lookup(table, queue=queue).select(
            "timestamp", _inferred_column(table, "depth", "long")
        )
        for table in tables
        if _has_column(table, "queue", "symbol")
    )
    return union_all(spark, depths, "timestamp timestamp, depth bigint").toDF(
        "event_time", "depth"
    )


def lines_widen_table(
    spark: SparkSession,
    data_dir: str,
    store: Store | None = None,
    second_run_from: datetime = datetime(2023, 12, 30),
) -> DataFrame:
    """Ingest the `http_requests` lines in two runs, evolving the schema to add columns missing from the model."""
    dataset = InputDataset(spark, data_dir, store)
    for batch_name, lines in split_by_arrival(
        dataset.read("feed_lines"), second_run_from
    ).items():
        dataset.ingest(lines, FeedRules([HTTP_REQUEST], widen=True), batch_name)
    table = dataset.store.table(HTTP_REQUEST.table)
    added_columns = [
        _inferred_column(table, "zone", "symbol"),
        _inferred_column(table, "upstream_ms", "double"),
    ]
    return table.read().select(
        "row_id", "ts", "host", "route", "status", "latency_ms", *added_columns
    )


def lines_ingest_advised(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Ingest the feed using the narrowest recommended types, and count stored and rejected lines per table.

    Unlike with schema inference, an atypical first line cannot lock in a wrong type, and all fifteen types are used.
    """
    dataset = InputDataset(spark, data_dir, store)
    models = build_recommended_models(
        recommend_layout(
            parse_valid_lines(dataset.read_spread("feed_lines")), "received_at"
        )
    )
    tables, rejected = dataset.ingest(
        dataset.read("feed_lines"), FeedRules(models), "advised"
    )
    stored = (
        table.read().select(lit(table.name).alias("table_name")) for table in tables
    )
    return (
        union_all(spark, stored, "table_name string")
        .unionByName(
            rejected.filter("reason = 'misfit'").select("table_name", "reason"),
            allowMissingColumns=True,
        )
        .groupBy("table_name")
        .agg(
            count_if(isnull("reason")).alias("n_rows"),
            count("reason").alias("n_rejected"),
        )
    )


def lines_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's schema from the raw feed alone, and count values with conflicting types."""
    lines = InputDataset(spark, data_dir).read_spread("feed_lines")
    first_seen = col("first.received_at").cast("timestamp").alias("first_seen")
    columns = infer_schema(parse_lines(lines), ARRIVAL_ORDER)
    return columns.select(
        "table_name",
        "column_name",
        "position",
        "column_type",
        "n_values",
        "n_conflicts",
        first_seen,
    )


def lines_quarantine(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Quarantine feed lines that fail validation, recording the reason and the offending column."""
    dataset = InputDataset(spark, data_dir, store)
    lines = dataset.read_spread("feed_lines")
    rules = FeedRules(FEED_MODELS, infer=True)
    rejected = screen_lines(
        dataset.store,
        lines,
        rules,
        arrival_order=ARRIVAL_ORDER,
        load=dataset.load("screened"),
    )
    return rejected.select("line_id", "reason", "table_name", "column_name")
