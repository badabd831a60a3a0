"""Write line-protocol files. Rows are encoded within their input partitions, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tickloom.model import Model
from tickloom.operators.encoding import encode_records, encode_rows
from tickloom.operators.parsing import parse_lines, fill_missing_timestamps
from tickloom.operators.records import ValidationResult, arrival_time
from tickloom.plans.ingest import LINE_QUARANTINE
from tickloom.session import run_concurrently
from tickloom.sources.folders import materialised, short_name_column
from tickloom.sources.line_files import line_writer
from tickloom.sources.loads import LoadFolder, RowLog
from tickloom.sources.store import Store
from tickloom.sources.table import Table


def get_export_quarantine(store: Store, table_name: str) -> RowLog:
    """Return the quarantine for a table's rows that cannot be encoded as valid line protocol."""
    return store.quarantine(f"{table_name}_unwritable")


def write_lines(
    lines: ValidationResult,
    destination: LoadFolder,
    quarantine: RowLog,
    load: str | None,
    *partition_by: str,
) -> ValidationResult:
    """Concurrently write the accepted lines as text files and the rejected rows to `quarantine`."""
    writes = [
        partial(quarantine.append, lines.rejected, load),
        partial(destination.write, line_writer(lines.accepted, *partition_by), load),
    ]
    return lines._replace(
        rejected=run_concurrently(destination.folder.spark, writes)[0]
    )


def export_records(
    store: Store,
    records: DataFrame,
    model: Model,
    load: str | None = None,
    receipt: Sequence[str] = (),
) -> ValidationResult:
    """Write typed records as line-protocol files to `store.exports(model.table)`, and return them with their `line`.

    Args:
        receipt: The columns the caller will read from the accepted records. If given, they are materialised along
            with `line`, so reading the result does not re-encode the records.
    """
    lines = encode_records(records, model)
    if receipt:
        lines = lines._replace(
            accepted=materialised(lines.accepted.select(*receipt, "line"))
        )
    return write_lines(
        lines,
        store.exports(model.table),
        get_export_quarantine(store, model.table),
        load,
    )


def export_table(
    store: Store,
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    load: str | None = None,
) -> ValidationResult:
    """Write a table's rows in [start, end) as line-protocol files, including all stored values and event times."""
    lines = encode_rows(table.read(start, end), table.model)
    return write_lines(
        lines, store.exports(table.name), get_export_quarantine(store, table.name), load
    )


def forward_by_table(
    store: Store,
    lines: DataFrame,
    export_name: str,
    *,
    arrival: Column | str | None = None,
    load: str | None = None,
) -> ValidationResult:
    """Copy a feed's well-formed lines to `store.exports(export_name)`, partitioned by table.

    Missing timestamps are filled with the arrival time, so replaying the files produces the same rows. Each partition
    directory is named `table_name=` followed by the table's `short_name`.
    """
    is_well_formed = col("table_name").isNotNull()
    timestamped = fill_missing_timestamps(parse_lines(lines), arrival_time(arrival))
    parsed = materialised(timestamped.select(*lines.columns, "table_name", "stamped"))
    accepted = parsed.filter(is_well_formed)
    rejected = parsed.filter(~is_well_formed).select(
        *lines.columns, lit("malformed").alias("reason")
    )
    output_lines = ValidationResult(
        accepted.withColumn("table_name", short_name_column(col("table_name"))),
        rejected,
    )
    write_result = write_lines(
        output_lines,
        store.exports(export_name),
        store.quarantine(LINE_QUARANTINE),
        load,
        "table_name",
    )
    return ValidationResult(accepted, write_result.rejected)
