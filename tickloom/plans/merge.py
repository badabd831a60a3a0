"""Copy-on-write merges that maintain one row per key by rewriting partitions.

Best suited to keys that include the event time, since new rows then affect few periods. For other keys, configure an
`Upsert` on the model and append instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickloom.functions.periods import find_overlapping_labels
from tickloom.operators.series import get_latest_by_key
from tickloom.session import collect_bounded
from tickloom.sources.layout import LOAD, PERIOD, partition_period
from tickloom.sources.table import MAX_PARTITIONS, Partition, Table


def merge_rows(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    load: str | None = None,
) -> None:
    """Merge `source_df` into the table, using `combine` to reduce existing and new rows to one row per key.

    Only partitions that may contain an incoming key are rewritten. Their files are replaced atomically and a named
    `load` is applied only once, so `combine` can safely sum counts.
    """
    partitions = table.committed_partitions()
    if load and table.has_load(load):
        return
    affected_partitions = (
        _find_affected_partitions(table, partitions, source_df, keys)
        if len(partitions) > 1
        else partitions
    )
    union_df = table.read_partitions(affected_partitions).unionByName(
        source_df, allowMissingColumns=True
    )
    table.append(combine(union_df), load, affected_partitions)


def _find_affected_partitions(
    table: Table, partitions: list[Partition], source_df: DataFrame, keys: Sequence[str]
) -> list[Partition]:
    """Find the partitions to rewrite: by period if the event time is a key, otherwise by a semi join on the keys."""
    if table.model.time_column in keys:
        periods_df = source_df.select(partition_period(table.model)).distinct()
        source_periods = {
            row[0] for row in collect_bounded(periods_df, MAX_PARTITIONS, "periods")
        }
        affected_periods = find_overlapping_labels(
            {partition.period for partition in partitions}, source_periods
        )
        return [
            partition
            for partition in partitions
            if partition.period in affected_periods
        ]
    join_key = struct(*keys).alias("key")
    matched_df = (
        table.scan()
        .select(join_key, PERIOD, LOAD)
        .join(source_df.select(join_key).distinct(), "key", "semi")
    )
    return table.partitions_of(matched_df)


def upsert_rows(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    summed: Sequence[str] = (),
    load: str | None = None,
) -> None:
    """Upsert `source_df`, keeping the latest row per key by `order_by` and summing the `summed` columns per key."""
    totals = {name: F.sum(name) for name in summed}
    merge_rows(
        table,
        source_df,
        keys,
        lambda df: get_latest_by_key(df, keys, order_by, **totals),
        load,
    )
