"""Write batches of mixed record types, rejecting an entire batch if any of its records is invalid."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from tickloom.model import Model
from tickloom.operators.batches import (
    TARGET,
    summarise_batch_validation,
    bind_records,
    check_records,
    nullify_zeros,
    encode_batch_records,
    to_stored_batch_rows,
)
from tickloom.operators.record_types import RecordType
from tickloom.operators.records import ValidationResult
from tickloom.plans.append import prepare_table
from tickloom.plans.export import write_lines
from tickloom.session import collect_bounded, run_concurrently
from tickloom.sources.folders import materialised, staged_by
from tickloom.sources.store import Store
from tickloom.sources.table import Table, append_to_tables

BATCH_QUARANTINE = "batches"
BATCH_EXPORTS = "batches"
# Maximum number of (record type, target table) pairs per call.
MAX_ROUTES = 100_000
# Columns added to quarantined records. They are dropped when those records are replayed.
_REJECTION_COLUMNS = ("first_bad_id", "reason", "path")


def create_declared_tables(store: Store, models: Iterable[Model]) -> list[Table]:
    """Create each model's table if it does not exist. If several models share a table, the first one defines it."""
    return list(dict.fromkeys(map(store.create_table, models)))


def _split_by_batch_validity(
    store: Store, records: DataFrame, record_types: list[RecordType], load: str | None
) -> ValidationResult:
    """Split `records` into accepted and rejected rows based on their batch's validation result.

    Only the results for rejected batches are joined back. They are written first so Spark knows their actual size: it
    uses a broadcast join if they are small, and otherwise shuffles and splits skewed batches.
    """
    records = records.drop(*_REJECTION_COLUMNS)
    batch_results_df = summarise_batch_validation(
        check_records(bind_records(records, record_types))
    )
    rejected_batches_df = store.row_log("batch_verdicts").append(
        batch_results_df.filter("NOT accepted"), load
    )
    joined_df = records.join(rejected_batches_df, "batch_id", "left")
    return ValidationResult(
        accepted=joined_df.filter("reason IS NULL").select(*records.columns),
        rejected=joined_df.filter("reason IS NOT NULL").select(
            *records.columns, *_REJECTION_COLUMNS
        ),
    )


def route_batches(
    store: Store,
    records: DataFrame,
    record_types: list[RecordType],
    load: str | None = None,
    capped: bool = False,
) -> list[Table]:
    """Append records from accepted batches to their target tables, and quarantine rejected batches in full.

    Record types routed to the same table share its time column and any columns with the same name. A column with a
    conflicting data type is stored as `<name>__<type>`. Tables with the same schema and record types share one write.
    """
    models = {record_type.name: record_type.model for record_type in record_types}
    accepted_df, rejected_df = _split_by_batch_validity(
        store, records, record_types, load
    )
    normalised_df = nullify_zeros(bind_records(accepted_df, record_types)).select(
        "type_name", "texts", "received_at", "target"
    )
    with staged_by(normalised_df, "target") as staged:
        routes = collect_bounded(
            staged.rows.select("target", "type_name").distinct(), MAX_ROUTES, "routes"
        )
        target_columns: dict[Table, dict[str, list[str]]] = {}
        write_groups: dict[tuple, list[Table]] = defaultdict(list)
        for target, target_routes in groupby(
            sorted(routes), key=lambda route: route.target
        ):
            target_models = [
                models[route.type_name].into(target) for route in target_routes
            ]
            table, column_mappings = prepare_table(
                store, *target_models, keep_clashes=True
            )
            target_columns[table] = {
                model.name: [mapping[name] for name in model.columns]
                for model, mapping in zip(target_models, column_mappings)
            }
            write_groups[table.model.anonymous(), tuple(target_columns[table])].append(
                table
            )

        def append_group(tables: list[Table]) -> None:
            group_df = staged.only([table.name for table in tables])
            append_to_tables(
                tables,
                to_stored_batch_rows(
                    group_df, tables[0].model, target_columns[tables[0]]
                ),
                TARGET,
                load,
                capped,
            )

        write_quarantine = partial(
            store.quarantine(BATCH_QUARANTINE).append, rejected_df, load
        )
        run_concurrently(
            store.spark,
            [
                write_quarantine,
                *(partial(append_group, tables) for tables in write_groups.values()),
            ],
        )
        return list(target_columns)


def export_batches(
    store: Store,
    records: DataFrame,
    record_types: list[RecordType],
    load: str | None = None,
) -> ValidationResult:
    """Export accepted batches as line files, keeping each batch in a single file sorted by `record_id`.

    Accepted records are returned with the columns `record_id`, `batch_id` and `line`.
    """
    accepted_df, rejected_df = _split_by_batch_validity(
        store, records, record_types, load
    )
    lines = materialised(
        encode_batch_records(bind_records(accepted_df, record_types)).select(
            "record_id", "batch_id", "line"
        )
    )
    sorted_df = lines.repartition("batch_id").sortWithinPartitions(
        "batch_id", "record_id"
    )
    export_folder = store.exports(BATCH_EXPORTS)
    quarantine = store.quarantine(BATCH_QUARANTINE)
    return ValidationResult(
        lines,
        write_lines(
            ValidationResult(sorted_df, rejected_df), export_folder, quarantine, load
        ).rejected,
    )
