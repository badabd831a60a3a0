"""Run a batch workflow on each micro-batch with effectively exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import create_literal_df
from tickloom.sources.folders import UniqueFolder
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store


class MicroBatch(NamedTuple):
    """A single micro-batch of a streaming query.

    `load` is the idempotency key for the batch's writes. It is stable across replays and differs for a new checkpoint.
    """

    rows: DataFrame
    number: int
    load: str


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    follow: bool = False,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `handler` for each micro-batch.

    With `follow`, a micro-batch is triggered every `trigger_interval`, or as soon as possible if none is given.
    """
    checkpoint = store.checkpoint(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = checkpoint.read_json("metadata")["id"]
        handler(MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint.path
    )
    if not follow:
        return writer.trigger(availableNow=True).start()
    interval_ms = (trigger_interval or timedelta()) // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


class MicroBatchState:
    """State with schema `schema_ddl` that is persisted between micro-batches of the stream `name`.

    Spark's keyed state would send all new rows for a key to a single task. Saving the state as a DataFrame alongside
    the checkpoint lets it use the same skew-resistant operators as batch jobs.
    """

    def __init__(self, store: Store, name: str, schema_ddl: str) -> None:
        self._spark, self._ddl = store.spark, schema_ddl
        self._versions = LoadFolder(store.checkpoint(name) / "carried")
        self._saved_here: list[UniqueFolder] = []

    def save(self, batch: MicroBatch, state_df: DataFrame) -> None:
        """Save the state after `batch`. Retain only this run's last two versions, which are all a replay needs."""
        version = f"{batch.number:010d}"
        if self._versions.find(version) is None:
            attempt = self._versions.begin(version)
            self._versions.finish(
                attempt, state_df.hint("rebalance").write.format("parquet")
            )
            self._saved_here.append(attempt)
            if len(self._saved_here) > 2:
                self._saved_here.pop(0).remove()

    def before(self, batch: MicroBatch) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame for the first batch."""
        if batch.number == 0:
            return self._read([])
        state_folder = self._versions.find(f"{batch.number - 1:010d}")
        if state_folder is None:
            raise FileNotFoundError(
                f"{self._versions.folder.path} lacks the state before batch {batch.number}"
            )
        return self._read([state_folder.path])

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(self._ddl).parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], self._ddl)
        )
