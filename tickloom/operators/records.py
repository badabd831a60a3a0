"""Convert between nested records and flat rows in storage format.

Every step is a single projection, so the whole conversion runs in the scan stage, for both batch and streaming.
Temporary column names start with `#`, which is not allowed in model column names.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    raise_error,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from tickloom.functions.expressions import evaluate_once, matching_condition_names
from tickloom.functions.json_text import from_json_text, matches_json_schema, is_json
from tickloom.functions.json_writing import contains_float_type, find_non_finite_path
from tickloom.functions.times import event_time
from tickloom.functions.values import (
    accepts_input_type,
    is_zero,
    to_storage_value,
    fill_nulls_with_zero,
)
from tickloom.model import Field, Model, ModelError

ARRIVAL = "#arrival"
RECORD = "#record"
FAILED_COLUMNS = "failed_columns"

# Building an expression takes many JVM calls, and a streaming query needs the same ones for every micro-batch.
cached_expression = lru_cache(maxsize=4096)


class ValidationResult(NamedTuple):
    """Input split into valid and invalid rows. `rejected` has the original input columns plus `failed_columns`."""

    accepted: DataFrame
    rejected: DataFrame


def quote_column_path(*path: str) -> str:
    """Quote a column name or nested field path so that it can safely contain any character."""
    return ".".join("`" + segment.replace("`", "``") + "`" for segment in path)


def arrival_time(arrival: Column | str | None) -> Column:
    """Resolve the arrival time from a column or column name, defaulting to the current timestamp."""
    if arrival is None:
        return current_timestamp()
    return (col(arrival) if isinstance(arrival, str) else arrival).cast("timestamp")


def to_stored_form(
    records_df: DataFrame, model: Model, arrival: Column | str | None = None
) -> DataFrame:
    """Convert nested records to the storage format of the model's table."""
    return to_stored_rows(
        flatten_records(records_df, model, {ARRIVAL: arrival_time(arrival)}), model
    )


def to_stored_rows(flat_df: DataFrame, model: Model) -> DataFrame:
    """Convert flattened records with an arrival time column to storage format."""
    conformed_df = conform_to_model(suppress_zeros(flat_df, model), model)
    return designate_timestamp(conformed_df, model, col(ARRIVAL)).drop(ARRIVAL)


def flatten_records(
    records_df: DataFrame, model: Model, extra_cols: dict[str, Column] | None = None
) -> DataFrame:
    """Select the model's fields as flat columns, applying their write hooks, and append `extra_cols`."""
    for field in model.fields:
        _require_source_field(records_df.schema, field)
    return records_df.select(
        *map(_source_column, model.fields),
        *(value.alias(name) for name, value in (extra_cols or {}).items()),
    )


def validate_json_values(records_df: DataFrame, model: Model) -> ValidationResult:
    """Reject records with NaN or infinity in a JSON value, reporting the first offending path in `bad_member`."""
    flat_schema = flatten_records(records_df, model).schema
    invalid_paths = {
        field.name: find_non_finite_path(
            _source_column(field), flat_schema[field.name].dataType
        )
        for field in model.fields
        if field.type == "json"
    }
    bad_member = coalesce(*invalid_paths.values(), lit(None).cast("string"))
    failed_cols = matching_condition_names(
        {name: path.isNotNull() for name, path in invalid_paths.items()}
    )
    rejected_df = records_df.filter(bad_member.isNotNull()).withColumns(
        {FAILED_COLUMNS: failed_cols, "bad_member": bad_member}
    )
    return ValidationResult(records_df.filter(bad_member.isNull()), rejected_df)


def suppress_zeros(flat_df: DataFrame, model: Model) -> DataFrame:
    """Replace zero values with null unless `keep_zero` is set. Zero depends on the input type, so run this first."""
    target_cols = (field.name for field in model.fields if not field.keep_zero)
    return flat_df.withColumns(
        {
            name: _nullify_zero(name, flat_df.schema[name].dataType)
            for name in target_cols
        }
    )


def conform_to_model(flat_df: DataFrame, model: Model) -> DataFrame:
    """Convert each column to its storage type. Incompatible types and narrowing conversions raise `ModelError`."""
    return flat_df.withColumns(
        {
            field.name: _to_stored_value(field, flat_df.schema[field.name].dataType)
            for field in model.fields
        }
    )


def designate_timestamp(df: DataFrame, model: Model, arrival: Column) -> DataFrame:
    """Set the time column to the event time, adding that column if the model has none."""
    timestamp = (
        event_time(col(model.time_column), arrival)
        if model.designated
        else arrival.cast("timestamp")
    )
    return df.withColumn(model.time_column, timestamp)


def select_model_columns(df: DataFrame, model: Model) -> DataFrame:
    """Select the model's columns in model order. All other columns are pruned from the scan."""
    return df.select(*model.columns)


def nest_records(df: DataFrame, model: Model, fill_zeros: bool = False) -> DataFrame:
    """Rebuild nested records from flat rows whose columns match the model's by position.

    JSON columns with a declared schema are decoded and read hooks are applied. An embedded struct is built even if
    all its values are null. A row that `screen_rows` would reject fails the job with an error naming the column.

    Args:
        fill_zeros: Replace nulls with the type's zero value, restoring the zeros suppressed on write.
    """
    if len(df.columns) != len(model.fields):
        raise ModelError(
            f"{model.name} has {len(model.fields)} columns, but the rows have {len(df.columns)}"
        )
    flat_df = df.toDF(*model.columns)
    for name, is_invalid in _build_failure_conditions(flat_df, model).items():
        flat_df = flat_df.filter(
            assert_true(
                ~is_invalid, f"{model.name}: cannot read the column {name}"
            ).isNull()
        )
    return _rebuild_records(flat_df, model, fill_zeros)


def screen_rows(
    df: DataFrame, model: Model, fill_zeros: bool = False
) -> ValidationResult:
    """Rebuild nested records, matching the model's columns by name, and reject unreadable rows.

    A row is unreadable if it meets a read hook's `fails` condition, or if stored JSON does not match its schema.
    """
    checked_df = df.select(
        "*",
        evaluate_once(
            {"#failed": matching_condition_names(_build_failure_conditions(df, model))}
        ),
    )
    is_valid = size("#failed") == 0
    records_df = _rebuild_records(
        select_model_columns(checked_df.filter(is_valid), model), model, fill_zeros
    )
    return ValidationResult(
        records_df,
        checked_df.filter(~is_valid).withColumnRenamed("#failed", FAILED_COLUMNS),
    )


def _build_failure_conditions(flat_df: DataFrame, model: Model) -> dict[str, Column]:
    """Return a failure condition for each column that can fail to decode."""
    fields_to_check = (
        field for field in model.fields if field.shape is not None or field.codec.fails
    )
    return {
        field.name: _is_unreadable(field, flat_df.schema[field.name].dataType)
        for field in fields_to_check
    }


def _rebuild_records(flat_df: DataFrame, model: Model, fill_zeros: bool) -> DataFrame:
    field_pairs = zip(model.fields, flat_df.schema)
    decoded_df = flat_df.withColumns(
        {
            field.name: _decode_field(field, column.dataType)
            for field, column in field_pairs
        }
    )
    leaves = []
    for field in model.fields:
        value = col(field.name)
        if fill_zeros:
            value = fill_nulls_with_zero(value, decoded_df.schema[field.name].dataType)
        leaves.append(
            (field.path, field.codec.decode(value) if field.codec.decode else value)
        )
    return decoded_df.select(*_nest_columns(leaves))


def _nest_columns(leaves: list[tuple[tuple[str, ...], Column]]) -> list[Column]:
    columns = []
    for (name, is_struct), group in groupby(
        leaves, key=lambda leaf: (leaf[0][0], len(leaf[0]) > 1)
    ):
        if is_struct:
            columns.append(
                struct(
                    *_nest_columns([(path[1:], value) for path, value in group])
                ).alias(name)
            )
        else:
            columns.extend(value.alias(name) for _, value in group)
    return columns


def _require_source_field(schema: DataType, field: Field) -> None:
    for segment in field.path:
        children = schema.fields if isinstance(schema, StructType) else []
        schema = next(
            (
                child.dataType
                for child in children
                if child.name.lower() == segment.lower()
            ),
            None,
        )
        if schema is None:
            raise ModelError(f"{field.source}: the records have no such field")


@cached_expression
def _source_column(field: Field) -> Column:
    value = col(quote_column_path(*field.path))
    return (field.codec.encode(value) if field.codec.encode else value).alias(
        field.name
    )


@cached_expression
def _nullify_zero(name: str, input_type: DataType) -> Column:
    value = col(name)
    return when(~is_zero(value, input_type), value)


@cached_expression
def _to_stored_value(field: Field, input_type: DataType) -> Column:
    if not accepts_input_type(field.type, input_type):
        raise ModelError(
            f"{field.source}: the type {field.type} does not take {input_type.simpleString()}"
        )
    stored = to_storage_value(col(field.name), input_type, field.type)
    if field.type == "json" and contains_float_type(input_type):
        invalid_path = find_non_finite_path(col(field.name), input_type, field.path)
        return when(invalid_path.isNull(), stored).otherwise(
            raise_error(concat(invalid_path, lit(" is not finite")))
        )
    return stored


def _ensure_stored_value(field: Field, given_type: DataType) -> Column:
    is_json_text = field.type == "json" and given_type.simpleString() == "string"
    return col(field.name) if is_json_text else _to_stored_value(field, given_type)


@cached_expression
def _decode_field(field: Field, given_type: DataType) -> Column:
    stored = _ensure_stored_value(field, given_type)
    return stored if field.shape is None else from_json_text(stored, field.shape)


@cached_expression
def _is_unreadable(field: Field, given_type: DataType) -> Column:
    hook_failed = (
        field.codec.fails(_decode_field(field, given_type)).eqNullSafe(True)
        if field.codec.fails
        else lit(False)
    )
    if field.shape is None:
        return hook_failed
    text = _ensure_stored_value(field, given_type)
    return when(
        text.isNull() | (is_json(text) & matches_json_schema(text, field.shape)),
        hook_failed,
    ).otherwise(True)
