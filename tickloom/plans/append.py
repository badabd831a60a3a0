"""Append records to the tables defined by their models."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame

from tickloom.model import Codec, Model, ModelError
from tickloom.operators.records import (
    FAILED_COLUMNS,
    flatten_records,
    validate_json_values,
    to_stored_form,
)
from tickloom.operators.validation import (
    ValidationError,
    convert_text_rows,
    is_quarantining,
    split_converted,
)
from tickloom.session import persisted, run_concurrently
from tickloom.sources.store import Store
from tickloom.sources.table import Table


def _place(
    model: Model, table_model: Model, keep_clashes: bool
) -> tuple[Model, dict[str, str]]:
    """Merge `model` into `table_model`, and return the merged model with a model-to-table column name mapping."""
    table_fields = {field.name: field for field in table_model.fields}
    column_mapping = {model.time_column: table_model.time_column}
    new_fields = []
    for field in model.fields:
        if field.designated:
            continue
        name = field.name
        while (
            name in column_mapping.values()
            or table_fields.get(name, field).type != field.type
        ):
            if not keep_clashes:
                raise ModelError(
                    f"{field.source}: {table_model.table} already has another kind of column {name}"
                )
            name += f"__{field.type}"
        column_mapping[field.name] = name
        if name not in table_fields:
            new_fields.append(replace(field, path=(name,), name=name, codec=Codec()))
    return table_model.extended(new_fields), column_mapping


def prepare_table(
    store: Store, *models: Model, keep_clashes: bool = False
) -> tuple[Table, list[dict[str, str]]]:
    """Create the table shared by `models` or evolve its schema, and return it with a column mapping for each model.

    The models share the table's time column and any columns with the same name and type. A column whose name already
    exists with a different type raises an error, or is added as `<name>__<type>` if `keep_clashes` is set.
    """
    table = store.create_table(models[0])
    table_model, column_mappings = table.model, []
    for model in models:
        table_model, column_mapping = _place(model, table_model, keep_clashes)
        column_mappings.append(column_mapping)
    table.add_columns(table_model.fields[len(table.model.fields) :])
    return table, column_mappings


def append_rows(
    store: Store,
    rows: DataFrame,
    model: Model,
    load: str | None = None,
    capped: bool = False,
) -> Table:
    """Append rows that are already in stored form, creating the table if it is missing; see `Table.append`."""
    table, [column_mapping] = prepare_table(store, model)
    table.append(
        rows.toDF(*(column_mapping.get(name, name) for name in rows.columns)),
        load,
        capped=capped,
    )
    return table


def append_records(
    store: Store,
    records: DataFrame,
    model: Model,
    *,
    on_error: Literal["fail", "quarantine"] = "fail",
    arrival: Column | str | None = None,
    load: str | None = None,
) -> Table:
    """Append typed records, creating the table if it is missing. Types are validated before anything is created.

    Args:
        on_error: How to handle JSON values containing NaN or infinity. `fail` aborts the write and stores nothing.
            `quarantine` writes the record unchanged to the `<table>_no_json` quarantine; see `validate_json_values`.
        arrival: The event time to use for records that have none. Defaults to the current time.
    """
    if not is_quarantining(on_error):
        return append_rows(store, to_stored_form(records, model, arrival), model, load)
    accepted, rejected = validate_json_values(records, model)
    write_accepted = partial(
        append_rows, store, to_stored_form(accepted, model, arrival), model, load
    )
    write_rejected = partial(
        store.quarantine(f"{model.table}_no_json").append, rejected, load
    )
    return run_concurrently(store.spark, [write_accepted, write_rejected])[0]


def append_batch(
    store: Store,
    batch: Iterable[tuple[DataFrame, Model]],
    *table_overrides: str | None,
    arrival: Column | str | None = None,
    load: str | None = None,
) -> list[Table]:
    """Append records of several types concurrently, each to its own table or all to the last table override.

    All types are validated before any record is written.
    """
    parts = [
        (to_stored_form(records, model, arrival), model.into(*table_overrides))
        for records, model in batch
    ]
    for _, model in parts:
        prepare_table(store, model)
    writes = (
        partial(append_rows, store, *part, load and f"{load}-{index}")
        for index, part in enumerate(parts)
    )
    return run_concurrently(store.spark, writes)


def append_text_rows(
    store: Store,
    rows: DataFrame,
    model: Model,
    *,
    on_error: Literal["fail", "quarantine"] = "fail",
    arrival: Column | str | None = None,
    load: str | None = None,
) -> Table:
    """Validate rows with string values, convert them to the model's types and append them.

    Args:
        on_error: With `fail`, any invalid value raises a `ValidationError` and nothing is stored. With `quarantine`,
            invalid rows are written unchanged to the quarantine named after the table.
    """
    should_quarantine = is_quarantining(on_error)
    with persisted(convert_text_rows(rows, model, arrival)) as converted:
        accepted, rejected = split_converted(converted, model)
        writes = [partial(append_rows, store, accepted, model, load)]
        if should_quarantine:
            writes.append(partial(store.quarantine(model.table).append, rejected, load))
        elif invalid_row := flatten_records(
            rejected, model, {"#failed": rejected[FAILED_COLUMNS][0]}
        ).first():
            field = model.field(invalid_row["#failed"])
            raise ValidationError(
                f"{field.source}: {invalid_row[field.name]!r} does not fit a {field.type} column"
            )
        return run_concurrently(store.spark, writes)[0]
