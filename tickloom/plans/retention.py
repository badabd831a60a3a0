"""Table maintenance: compact small loads and archive expired partitions."""

from __future__ import annotations

import hashlib
from collections import Counter
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickloom.functions.periods import (
    ends_by,
    has_unit,
    find_overlapping_labels,
    starts_before,
)
from tickloom.functions.times import in_range
from tickloom.operators.encoding import encode_rows
from tickloom.operators.inference import classify_lines
from tickloom.operators.parsing import parse_with_fast_path, to_typed_rows
from tickloom.operators.validation import ValidationError, is_quarantining
from tickloom.plans.export import get_export_quarantine
from tickloom.sources.layout import LOAD, PERIOD
from tickloom.sources.line_files import line_writer, read_line_files
from tickloom.sources.loads import LoadFolder
from tickloom.sources.store import Store
from tickloom.sources.table import Partition, Table


def compact(table: Table, unit: str | None = None) -> None:
    """Compact periods written by multiple loads into fewer files, optionally changing the partition unit.

    Rows are sorted by any indexed symbols, then by event time. Row versions superseded by an upsert are dropped. The
    table's name and query results stay the same throughout, and the operation is idempotent.
    """
    unit = unit or table.model.partition_by
    table.set_partition_unit(unit)
    partitions = table.committed_partitions()
    loads_per_period = Counter(partition.period for partition in partitions)
    if table.has_moving_keys and len({partition.load for partition in partitions}) > 1:
        table.rewrite(partitions)
    elif periods_to_compact := {
        period
        for period, count in loads_per_period.items()
        if count > 1 or not has_unit(period, unit)
    }:
        affected_periods = find_overlapping_labels(
            set(loads_per_period), periods_to_compact
        )
        table.rewrite(
            [
                partition
                for partition in partitions
                if partition.period in affected_periods
            ]
        )


def expire_partitions(store: Store, table: Table, before: datetime) -> list[Partition]:
    """Move partitions ending no later than `before` to line files in `store.archive(table.name)`, and return them.

    A partition is dropped only after its lines are written. Partitions that are already archived are not written again.
    """
    if table.model.upsert:
        compact(table)
    archive = store.archive(table.name)
    expired = {
        partition
        for partition in table.committed_partitions()
        if ends_by(partition.period, before)
    }
    if unarchived := sorted(expired - _list_archived_partitions(archive).keys()):
        load = hashlib.sha256(repr(unarchived).encode()).hexdigest()[:32]
        encoded = encode_rows(table.scan(unarchived), table.model)
        # Write the quarantine first: committed line files must imply that all of a partition's rows are persisted.
        get_export_quarantine(store, table.name).append(encoded.rejected, load)
        archive.write(line_writer(encoded.accepted, PERIOD, LOAD), load)
    table.drop_partitions(expired)
    return sorted(expired)


def read_archive(
    store: Store,
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    on_error: Literal["fail", "quarantine"] = "fail",
) -> DataFrame:
    """Read a table's archived rows with an event time in [start, end). Only files for those periods are parsed.

    Args:
        on_error: How to handle a corrupt line: one that is truncated, malformed or missing its timestamp, or has a
            type mismatch or an unexpected table or column name. `fail` raises a `ValidationError`. `quarantine` writes
            the line to the `<table>_damaged` quarantine.
    """
    paths = [
        path
        for (period, _), path in _list_archived_partitions(
            store.archive(table.name)
        ).items()
        if not (start and ends_by(period, start))
        and (not end or starts_before(period, end))
    ]
    parsed_df = parse_with_fast_path(read_line_files(store.spark, paths), [table.model])
    classified_df = classify_lines(
        parsed_df, {table.name: list(table.model.fields)}, is_open=lit(True)
    )
    matches_schema = expr(
        "complete AND nanos IS NOT NULL AND misfit IS NULL AND signature = ''"
    )
    is_valid = (matches_schema & (col("table_name") == table.name)).eqNullSafe(True)
    corrupt_df = classified_df.filter(~is_valid).select("file", "offset", "line")
    if is_quarantining(on_error):
        store.quarantine(f"{table.name}_damaged").append(corrupt_df)
    elif example := corrupt_df.first():
        raise ValidationError(
            f"{example.file} has a damaged line at byte {example.offset}"
        )
    typed_df = to_typed_rows(
        classified_df.filter(is_valid),
        table.model,
        arrival=lit(None),
        expected=table.model,
    )
    return typed_df.filter(in_range(col(table.model.time_column), start, end))


def _list_archived_partitions(archive: LoadFolder) -> dict[Partition, str]:
    """Map each archived partition to the folder containing its line files."""
    committed_attempts = set(archive.finished().values())
    partition_paths = {}
    for path in archive.folder.glob(f"*/*/{PERIOD}=*/{LOAD}=*"):
        load, attempt, partition = path.split("/", 2)
        if f"{load}/{attempt}" in committed_attempts:
            partition_paths[Partition.parse(partition)] = (
                f"{archive.folder.path}/{path}"
            )
    return partition_paths
