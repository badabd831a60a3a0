"""Stateful streaming stages that preprocess connection data before parsing."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.model import Model, Upsert, column
from tickloom.operators.resends import (
    deduplicate_resends,
    group_occurrences,
    get_recent_occurrences,
)
from tickloom.operators.spool import split_spool
from tickloom.session import run_concurrently
from tickloom.sources.folders import scratch_tables
from tickloom.sources.layout import deduplicate_by_upsert_key
from tickloom.sources.store import Store
from tickloom.streaming.micro_batches import MicroBatchState, MicroBatch, start_stream

SPOOL_LINE = Model(
    "SpoolLine",
    (
        column("conn_id", "long", keep_zero=True),
        column("line_no", "long"),
        column("line", "string"),
    ),
    partition_by="DAY",
)
DEDUPLICATED_LINE = Model(
    "KeptLine",
    (
        column("line_id", "long", keep_zero=True),
        column("sender", "symbol", keep_zero=True),
        column("received_at", "timestamp", designated=True),
        column("line", "string", keep_zero=True),
    ),
    partition_by="DAY",
)
SPOOL_CONNECTION = Model(
    "SpoolConnection",
    (
        *(column(name, "long") for name in ("conn_id", "chunk_id", "n_lines")),
        column("tail", "string"),
    ),
    upsert=Upsert(keys=("conn_id",), order=("chunk_id",), summed=("n_lines",)),
)
_DEDUP_STATE_DDL = "sender string, line string, last_seen timestamp"


def stream_spool(
    store: Store, name: str, chunks: DataFrame, follow: bool = False
) -> StreamingQuery:
    """Append each connection's complete lines to the `spool_lines` table. Chunks must arrive in `chunk_id` order.

    The `spool_connections` table tracks each connection's last `chunk_id`, `n_lines` and incomplete `tail`, which is
    prepended to its next batch as the first chunk. A batch writes state rows only for the connections it contains.
    """
    lines_table = store.create_table(SPOOL_LINE)
    connections_table = store.create_table(SPOOL_CONNECTION)

    def split_batch(batch: MicroBatch) -> None:
        # Connection state is written last, so a replayed batch either sees the same state or is already committed.
        connections_table.catch_up()
        if connections_table.has_load(batch.load):
            return
        now = current_timestamp().alias("timestamp")
        with scratch_tables(store.spark) as materialize:
            versions = connections_table.scan().join(
                batch.rows.select("conn_id").distinct(), "conn_id", "semi"
            )
            state = materialize(
                deduplicate_by_upsert_key(
                    versions.select(*SPOOL_CONNECTION.columns), SPOOL_CONNECTION
                )
            )
            tails = state.select("conn_id", "chunk_id", col("tail").alias("content"))
            lines = materialize(split_spool(tails.unionByName(batch.rows), materialize))
            line_no = col("line_no") + coalesce("n_lines", lit(0))
            complete_lines = lines.filter("complete").join(
                state.select("conn_id", "n_lines"), "conn_id", "left"
            )
            lines_table.append(
                complete_lines.select("conn_id", line_no.alias("line_no"), "line", now),
                batch.load,
            )
            connections_table.append(
                _summarize_connection_progress(batch.rows, lines).select("*", now),
                batch.load,
            )

    return start_stream(
        store,
        name,
        chunks.select("conn_id", "chunk_id", "content"),
        split_batch,
        follow,
    )


def _summarize_connection_progress(chunks: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the last chunk ID, completed line count and new tail for each connection in a batch."""
    return (
        lines.selectExpr(
            "conn_id", "bigint(complete) AS n_lines", "if(complete, NULL, line) AS tail"
        )
        .unionByName(chunks.drop("content"), allowMissingColumns=True)
        .groupBy("conn_id")
        .agg(
            F.max("chunk_id").alias("chunk_id"),
            F.sum("n_lines").alias("n_lines"),
            F.max("tail").alias("tail"),
        )
        .fillna({"n_lines": 0, "tail": ""})
    )


def stream_deduplicated_lines(
    store: Store, name: str, lines: DataFrame, window: timedelta, follow: bool = False
) -> StreamingQuery:
    """Append lines to the `kept_lines` table, dropping any whose sender sent the same text in the preceding `window`.

    Lines must be in arrival order. The state between batches retains only the lines seen in the last `window`.
    """
    table = store.create_table(DEDUPLICATED_LINE)
    state = MicroBatchState(store, name, _DEDUP_STATE_DDL)

    def deduplicate_batch(batch: MicroBatch) -> None:
        with scratch_tables(store.spark) as materialize:
            occurrences = materialize(
                group_occurrences(batch.rows, window, state.before(batch))
            )
            append = partial(
                table.append, deduplicate_resends(occurrences, window), batch.load
            )
            run_concurrently(
                store.spark,
                [
                    append,
                    partial(
                        state.save, batch, get_recent_occurrences(occurrences, window)
                    ),
                ],
            )

    return start_stream(
        store, name, lines.select(*DEDUPLICATED_LINE.columns), deduplicate_batch, follow
    )
