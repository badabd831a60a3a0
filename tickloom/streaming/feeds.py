"""Streaming queries that append records, lines and mixed batches to tables or line files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.model import Model
from tickloom.operators.record_types import RecordType
from tickloom.operators.records import to_stored_form
from tickloom.plans.append import append_rows, prepare_table
from tickloom.plans.export import export_records
from tickloom.plans.ingest import INFER_ALL, FeedRules, ingest_lines
from tickloom.plans.routing import route_batches
from tickloom.session import spread
from tickloom.sources.line_files import lines_of_files, list_files
from tickloom.sources.store import Store
from tickloom.streaming.micro_batches import MicroBatch, start_stream


def stream_records(
    store: Store,
    name: str,
    records_df: DataFrame,
    model: Model,
    *,
    arrival: Column | str | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Append a stream of typed records using the model's table options.

    Pending rows are committed at least once per `commit_lag`, with at most `max_uncommitted_rows` rows per file.
    """
    storage_df = to_stored_form(records_df, model, arrival)
    prepare_table(store, model)

    def append_batch(batch: MicroBatch) -> None:
        append_rows(store, batch.rows, model, batch.load, capped=True)

    return start_stream(
        store, name, storage_df, append_batch, follow, model.commit_interval
    )


def stream_lines(
    store: Store,
    name: str,
    lines_df: DataFrame,
    rules: FeedRules = INFER_ALL,
    *,
    arrival: Column | str | None = None,
    arrival_order: Sequence[str] = ("line",),
    follow: bool = False,
) -> StreamingQuery:
    """Ingest a stream of lines with `ingest_lines`, committing at the shortest `commit_lag` of the declared tables.

    Inferred types are persisted in the table schemas, so they stay consistent across batches and restarts.
    """
    return _start_feed_stream(
        store, name, lines_df, spread, rules, arrival, arrival_order, follow
    )


def stream_line_folder(
    store: Store,
    name: str,
    path: str,
    rules: FeedRules = INFER_ALL,
    *,
    arrival: Column | None = None,
    max_bytes_per_batch: int | None = None,
    follow: bool = False,
) -> StreamingQuery:
    """Ingest each line file under `path` once. Unterminated trailing text is quarantined as `unfinished`."""
    # By default Spark ignores files more than a week older than the newest, such as those from a restored archive.
    reader = store.spark.readStream.option("maxFileAge", "36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    files_df = list_files(reader, path)
    return _start_feed_stream(
        store,
        name,
        files_df,
        lines_of_files,
        rules,
        arrival,
        ("file", "offset"),
        follow,
    )


def _start_feed_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    rules: FeedRules,
    arrival: Column | str | None,
    arrival_order: Sequence[str],
    follow: bool,
) -> StreamingQuery:
    for model in rules.models:
        prepare_table(store, model)
    trigger_interval = min(
        (model.commit_interval for model in rules.models if model.commit_lag),
        default=None,
    )

    def ingest_batch(batch: MicroBatch) -> None:
        lines_df = to_lines(batch.rows)
        ingest_lines(
            store,
            lines_df,
            rules,
            arrival=arrival,
            arrival_order=arrival_order,
            load=batch.load,
            capped=True,
        )

    return start_stream(store, name, stream_df, ingest_batch, follow, trigger_interval)


def stream_batches(
    store: Store,
    name: str,
    records_df: DataFrame,
    record_types: list[RecordType],
    follow: bool = False,
) -> StreamingQuery:
    """Route mixed batches with `route_batches`. All records of a batch must arrive in the same micro-batch."""

    def route_micro_batch(batch: MicroBatch) -> None:
        route_batches(store, spread(batch.rows), record_types, batch.load, capped=True)

    return start_stream(store, name, records_df, route_micro_batch, follow)


def stream_export(
    store: Store, name: str, records_df: DataFrame, model: Model, follow: bool = False
) -> StreamingQuery:
    """Export a stream of typed records as line files to `store.exports(model.table)`."""

    def export_batch(batch: MicroBatch) -> None:
        export_records(store, spread(batch.rows), model, batch.load)

    return start_stream(
        store, name, records_df, export_batch, follow, model.commit_interval
    )
