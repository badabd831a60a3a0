"""Aggregate tables maintained incrementally by a stream.

The table is the only state. A state store could never evict a key here, because updates can arrive arbitrarily late;
in the table, time partitions that a batch does not touch stay on disk and need no processing. To keep the latest row
per key, give the model an `Upsert` and use `stream_records`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.model import Model
from tickloom.plans.merge import merge_rows
from tickloom.sources.store import Store
from tickloom.streaming.micro_batches import MicroBatch, start_stream


def stream_rollup(
    store: Store,
    name: str,
    source_df: DataFrame,
    model: Model,
    keys: Sequence[str],
    aggregations: dict[str, Callable[[str], Column]],
    follow: bool = False,
) -> StreamingQuery:
    """Maintain one row per key, aggregating each column in `aggregations` with its function, such as `sum` or `max`."""
    table = store.create_table(model)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(
                aggregate(column).alias(column)
                for column, aggregate in aggregations.items()
            )
        )

    def merge_batch(batch: MicroBatch) -> None:
        merge_rows(table, batch.rows, keys, aggregate_by_key, batch.load)

    return start_stream(
        store, name, source_df, merge_batch, follow, model.commit_interval
    )
