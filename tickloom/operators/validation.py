"""Validate loosely typed rows with string values against a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, size, struct, when

from tickloom.functions.expressions import evaluate_once, matching_condition_names
from tickloom.functions.text_form import CHECKED_TYPES, from_text, is_parse_failure
from tickloom.model import Field, Model
from tickloom.operators.records import (
    ARRIVAL,
    FAILED_COLUMNS,
    RECORD,
    ValidationResult,
    arrival_time,
    cached_expression,
    flatten_records,
    to_stored_rows,
)

_FAILED = "#failed"


class ValidationError(ValueError):
    """Raised when a strict write finds a value that is invalid for its column type. Nothing is written."""


def is_quarantining(on_error: str) -> bool:
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error is 'fail' or 'quarantine', not {on_error!r}")
    return on_error == "quarantine"


@cached_expression
def typed_text(name: str, column_type: str) -> Column:
    """Parse the string column `name` as `column_type`."""
    return from_text(col(name), column_type)


def _text_fields(flattened: DataFrame, model: Model) -> list[Field]:
    dtypes = dict(flattened.dtypes)
    return [field for field in model.fields if dtypes[field.name] == "string"]


def _failed_column_names(fields: list[Field]) -> Column:
    """Return the names of the string columns that `_with_typed_values` failed to parse."""
    checked_names = (field.name for field in fields if field.type in CHECKED_TYPES)
    return matching_condition_names(
        {
            name: is_parse_failure(col(name), col(f"#value_{name}"))
            for name in checked_names
        }
    )


def _with_typed_values(flattened: DataFrame, fields: list[Field]) -> DataFrame:
    return flattened.withColumns(
        {f"#value_{field.name}": typed_text(field.name, field.type) for field in fields}
    )


def convert_text_rows(
    rows: DataFrame, model: Model, arrival: Column | str | None = None
) -> DataFrame:
    """Parse and validate all string fields in a single pass. Fields that are already typed pass through.

    Pass the result to `split_converted`, and consider persisting it if both the accepted and rejected rows are used.
    """
    flattened = flatten_records(
        rows, model, {ARRIVAL: arrival_time(arrival), RECORD: struct("*")}
    )
    fields = _text_fields(flattened, model)
    return (
        _with_typed_values(flattened, fields)
        .select("*", evaluate_once({_FAILED: _failed_column_names(fields)}))
        .drop(*(field.name for field in fields))
        .withColumnsRenamed({f"#value_{field.name}": field.name for field in fields})
        .withColumn(RECORD, when(size(_FAILED) > 0, col(RECORD)))
    )


def split_converted(converted: DataFrame, model: Model) -> ValidationResult:
    """Split converted rows into valid rows in stored form and invalid rows in their original form."""
    is_valid = size(_FAILED) == 0
    return ValidationResult(
        accepted=to_stored_rows(
            converted.filter(is_valid).select(*model.columns, ARRIVAL), model
        ),
        rejected=converted.filter(~is_valid).select(
            f"{RECORD}.*", col(_FAILED).alias(FAILED_COLUMNS)
        ),
    )


def find_field_errors(rows: DataFrame, model: Model, id_col: str) -> DataFrame:
    """Return one row per invalid value, with the row's id, `column_name`, `column_type`, `value` and `is_first`."""
    flattened = flatten_records(rows, model, {"#id": col(id_col)})
    fields = _text_fields(flattened, model)
    name, null_string = col("#name"), lit(None).cast("string")
    failures = _with_typed_values(flattened, fields).select(
        "*", posexplode(_failed_column_names(fields)).alias("#rank", "#name")
    )
    return failures.select(
        col("#id").alias(id_col),
        name.alias("column_name"),
        coalesce(
            *(when(name == field.name, field.type) for field in fields), null_string
        ).alias("column_type"),
        coalesce(
            *(when(name == field.name, col(field.name)) for field in fields),
            null_string,
        ).alias("value"),
        (col("#rank") == 0).alias("is_first"),
    )
