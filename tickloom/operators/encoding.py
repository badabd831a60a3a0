"""Encode rows as line protocol: `table[,symbol=value...][ field=token[,field=token...]][ nanos]`."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    struct,
)

from tickloom.functions.expressions import matches, matching_condition_names
from tickloom.functions.json_writing import contains_float_type
from tickloom.functions.text_form import CHARACTER, UUID
from tickloom.functions.times import fits_nanos, null_if_zero_time, format_epoch_nanos
from tickloom.functions.tokens import integer_token, to_token
from tickloom.functions.values import is_epoch_count
from tickloom.model import Field, Model
from tickloom.operators.records import (
    FAILED_COLUMNS,
    RECORD,
    ValidationResult,
    cached_expression,
    conform_to_model,
    flatten_records,
    quote_column_path,
    validate_json_values,
    suppress_zeros,
)


def encode_records(records_df: DataFrame, model: Model) -> ValidationResult:
    """Add each record's encoded `line`, without the trailing LF. Missing values and unset timestamps are omitted.

    A record is rejected if its line would be corrupt: a char is a delimiter, a uuid is invalid, a json value contains
    NaN or infinity, or the designated timestamp overflows epoch nanoseconds.
    """
    schema = flatten_records(records_df, model).schema
    if not any(
        field.type == "json" and contains_float_type(schema[field.name].dataType)
        for field in model.fields
    ):
        return _encode_writable(records_df, model)
    valid_json_df, invalid_json_df = validate_json_values(records_df, model)
    accepted_df, rejected_df = _encode_writable(valid_json_df, model)
    return ValidationResult(
        accepted_df, rejected_df.unionByName(invalid_json_df, allowMissingColumns=True)
    )


def _encode_writable(records_df: DataFrame, model: Model) -> ValidationResult:
    flat_df = suppress_zeros(
        flatten_records(records_df, model, {RECORD: struct("*")}), model
    )
    epoch_columns = [
        field.name
        for field in model.fields
        if not field.designated
        and is_epoch_count(field.type, flat_df.schema[field.name].dataType)
    ]
    # Times given as epoch integers are written unchanged, even outside the range that a table can store.
    with_epochs_df = flat_df.withColumns(
        {_count_column_name(name): col(name) for name in epoch_columns}
    )
    return _encode(
        conform_to_model(with_epochs_df, model), model, frozenset(epoch_columns)
    )


def encode_rows(stored_df: DataFrame, model: Model) -> ValidationResult:
    """Encode rows in stored form. Like `encode_records`, but writes every stored value, including zeros."""
    return _encode(
        stored_df.select(*model.columns, struct("*").alias(RECORD)), model, frozenset()
    )


def assemble_line(
    table: Column, symbols: Column, fields: Column, nanos: Column
) -> Column:
    """Concatenate the parts of a line. `symbols` and `fields` are arrays of `name=token`; nulls are skipped."""
    # Replacing the leading comma of `,a=1,b=2` by regex keeps an empty section empty and references `fields` only once.
    field_section = regexp_replace(concat_ws(",", lit(""), fields), r"\A,", " ")
    return concat_ws(" ", concat(concat_ws(",", table, symbols), field_section), nanos)


def _encode(df: DataFrame, model: Model, counted: frozenset[str]) -> ValidationResult:
    errors = _build_error_conditions(model)
    has_error = reduce(operator.or_, errors.values(), lit(False)).eqNullSafe(True)
    record_columns = [
        quote_column_path(RECORD, name)
        for name in df.schema[RECORD].dataType.names
        if name != "line"
    ]
    return ValidationResult(
        accepted=df.filter(~has_error).select(
            *record_columns, _build_line(model, counted).alias("line")
        ),
        rejected=df.filter(has_error).select(
            f"{RECORD}.*", matching_condition_names(errors).alias(FAILED_COLUMNS)
        ),
    )


def _count_column_name(name: str) -> str:
    return f"#count_{name}"


@cached_expression
def _build_error_conditions(model: Model) -> dict[str, Column]:
    errors = {}
    for field in model.fields:
        if field.designated:
            errors[field.name] = ~fits_nanos(null_if_zero_time(col(field.name)))
        elif field.type == "char":
            errors[field.name] = ~matches(col(field.name), CHARACTER)
        elif field.type == "uuid":
            errors[field.name] = ~matches(col(field.name), f"(?:{UUID})?")
    return errors


@cached_expression
def _build_line(model: Model, counted: frozenset[str]) -> Column:
    def encode_pair(field: Field) -> Column:
        if field.name in counted:
            token = integer_token(col(_count_column_name(field.name)), field.type)
        else:
            token = to_token(col(field.name), field.type)
        return concat(lit(f"{field.name}="), token)

    symbols = [encode_pair(field) for field in model.fields if field.type == "symbol"]
    fields = [
        encode_pair(field)
        for field in model.fields
        if field.type != "symbol" and not field.designated
    ]
    nanos = (
        format_epoch_nanos(null_if_zero_time(col(model.time_column)))
        if model.designated
        else lit(None)
    )
    return assemble_line(lit(model.table), array(*symbols), array(*fields), nanos)
