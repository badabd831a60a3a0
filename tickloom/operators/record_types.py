"""Build models from a table of record type declarations.

The table has one row per type: `type_name`, `declared_table`, `partition_by`, `max_uncommitted_rows`, `commit_lag`
and `fields`, a list of (`field`, `name`, `type`, `embeds`, `prefix`, `designated`, `keep_zero`, `indexed`).
Batch jobs need the models to build their query plans, so the declarations are collected to the driver, subject to
a row limit. `type_checks` validates any number of declarations on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tickloom.model import (
    PARTITION_UNITS,
    Field,
    Model,
    ModelError,
    column,
    default_table_name,
    embedded,
    require_unique_names,
)
from tickloom.session import collect_bounded, create_literal_df

MAX_RECORD_TYPES = 10_000
IGNORED = "-"


@dataclass(frozen=True)
class RecordType:
    """A declared type, with a `model` and embedding `depth` if valid, or an error message in `problem` if not."""

    name: str
    table: str
    model: Model | None = None
    depth: int | None = None
    problem: str | None = None


@dataclass(frozen=True)
class _Layout:
    """A type's flattened fields and embedding depth, used to resolve the types that embed it."""

    fields: list[Field]
    depth: int


def resolve_record_types(declarations_df: DataFrame) -> list[RecordType]:
    """Validate every declared type, resolving embedded types to any depth. The result is sorted by name."""
    rows = {
        row.type_name: row
        for row in collect_bounded(declarations_df, MAX_RECORD_TYPES, "record types")
    }
    pending = {name: _embedded_types(row) for name, row in rows.items()}
    layouts: dict[str, _Layout | ModelError] = {}
    while ready := [
        name
        for name, dependencies in pending.items()
        if pending.keys().isdisjoint(dependencies)
    ]:
        for name in ready:
            del pending[name]
            try:
                layouts[name] = _resolve_layout(rows[name], layouts)
            except ModelError as error:
                layouts[name] = error
    layouts.update(
        dict.fromkeys(pending, ModelError("its embedded types lead into a cycle"))
    )
    return [_build_record_type(rows[name], layouts[name]) for name in sorted(rows)]


def _stored_fields(declaration: Row) -> list[Row | None]:
    return [
        field
        for field in declaration.fields
        if field is None or field["name"] != IGNORED
    ]


def _embedded_types(declaration: Row) -> set[str]:
    return {
        field.embeds
        for field in _stored_fields(declaration)
        if field and field.type == "embedded"
    }


def _resolve_layout(
    declaration: Row, layouts: dict[str, _Layout | ModelError]
) -> _Layout:
    fields, depth = [], 0
    for field_spec in _stored_fields(declaration):
        if field_spec is None:
            raise ModelError("a field has no declaration")
        source = field_spec.field or ""
        flags = {
            flag: bool(field_spec[flag])
            for flag in ("keep_zero", "designated", "indexed")
        }
        if field_spec.type != "embedded":
            if field_spec["name"] is None:
                raise ModelError(f"{source}: no column is declared")
            fields.append(column(source, field_spec.type, field_spec["name"], **flags))
            continue
        child_layout = layouts.get(
            field_spec.embeds, ModelError("the type is not declared")
        )
        if isinstance(child_layout, ModelError):
            raise ModelError(f"{source} embeds {field_spec.embeds}: {child_layout}")
        if flags["designated"] or flags["indexed"]:
            raise ModelError(
                f"{source}: an embedded struct cannot be designated or indexed"
            )
        fields.extend(embedded(source, field_spec.prefix, child_layout.fields))
        depth = max(depth, child_layout.depth + 1)
    # Embedded column names are final. Reject duplicates early so they cannot double at every nesting level.
    require_unique_names(field.name for field in fields if len(field.path) > 1)
    return _Layout(fields, depth)


def _build_record_type(declaration: Row, layout: _Layout | ModelError) -> RecordType:
    name = declaration.type_name
    table = declaration.declared_table or default_table_name(name)
    if isinstance(layout, ModelError):
        return RecordType(name, table.lower(), problem=str(layout))
    partition_unit = (
        declaration.partition_by
        if declaration.partition_by in PARTITION_UNITS
        else "NONE"
    )
    row_limit = max(declaration.max_uncommitted_rows or 0, 0) or None
    try:
        model = Model(
            name,
            tuple(layout.fields),
            table,
            partition_unit,
            row_limit,
            declaration.commit_lag or None,
        )
    except ModelError as error:
        return RecordType(name, table.lower(), problem=str(error))
    return RecordType(name, model.table, model, layout.depth)


def describe_record_types(spark: SparkSession, types: list[RecordType]) -> DataFrame:
    """Return one row per type: `type_name`, `table_name`, `depth`, `problem` and flat `columns` (null if invalid)."""

    def describe_columns(model: Model | None) -> list[dict] | None:
        return model and [
            {**field.to_dict(), "path": field.source} for field in model.fields
        ]

    return create_literal_df(
        spark,
        (
            (
                rtype.name,
                rtype.table,
                rtype.depth,
                rtype.problem,
                describe_columns(rtype.model),
            )
            for rtype in types
        ),
        "type_name string, table_name string, depth int, problem string,"
        " columns array<struct<path string, name string, type string, keep_zero boolean, designated boolean>>",
    )
