"""Input type compatibility, zero values and conversion to storage types."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    char,
    coalesce,
    format_string,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.json_writing import to_json_text
from tickloom.functions.times import from_epoch, zero_time
from tickloom.model import STORAGE_TYPES

# Spark types accepted by each column type. Numeric types may be widened but never narrowed; json accepts any type.
_INPUT_TYPES = {
    "boolean": {"boolean"},
    "byte": {"tinyint"},
    "short": {"tinyint", "smallint"},
    "int": {"tinyint", "smallint", "int"},
    "long": {"tinyint", "smallint", "int", "bigint"},
    "float": {"float"},
    "double": {"float", "double"},
    "char": {"int", "string"},
    "symbol": {"string"},
    "string": {"string"},
    "uuid": {"string"},
    "binary": {"binary", "string"},
    "date": {"bigint", "timestamp", "timestamp_ntz"},
    "timestamp": {"bigint", "timestamp", "timestamp_ntz"},
}
EPOCH_UNIT_MICROS = {"date": 1000, "timestamp": 1}
_TIME_TYPES = (TimestampType, TimestampNTZType, DateType)


def accepts_input_type(column_type: str, input_type: DataType) -> bool:
    return (
        column_type == "json" or input_type.simpleString() in _INPUT_TYPES[column_type]
    )


def is_epoch_count(column_type: str, input_type: DataType) -> bool:
    """Return whether the input is an epoch offset: milliseconds for a date, microseconds for a timestamp."""
    return column_type in EPOCH_UNIT_MICROS and isinstance(input_type, LongType)


def zero_value(data_type: DataType) -> Column:
    """Return the default value for an unset field of `data_type`. Binary, array and map types default to null."""
    if isinstance(data_type, StructType):
        return struct(
            *(zero_value(field.dataType).alias(field.name) for field in data_type)
        )
    if isinstance(data_type, StringType):
        return lit("")
    if isinstance(data_type, _TIME_TYPES):
        return zero_time().cast(data_type.simpleString())
    if isinstance(data_type, (NumericType, BooleanType)):
        return lit(0).cast(data_type.simpleString())
    return lit(None).cast(data_type)


def is_zero(value: Column, data_type: DataType) -> Column:
    """Return whether a value is 0, false, an empty string, the zero time, or a struct of only such values and nulls.

    NaN, the Unix epoch, empty binary values and empty arrays do not count as zero.
    """
    if isinstance(data_type, StructType):
        unset_checks = (
            value[field.name].isNull() | is_zero(value[field.name], field.dataType)
            for field in data_type
        )
        return reduce(operator.and_, unset_checks, value.isNotNull())
    if isinstance(data_type, (StringType, NumericType, BooleanType, *_TIME_TYPES)):
        return value == zero_value(data_type)
    return lit(False)


def fill_nulls_with_zero(value: Column, data_type: DataType) -> Column:
    """Replace nulls with the type's zero value, recursing into struct fields."""
    if isinstance(data_type, StructType):
        return struct(
            *(
                fill_nulls_with_zero(value[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        )
    return coalesce(value, zero_value(data_type))


def to_storage_value(value: Column, input_type: DataType, column_type: str) -> Column:
    """Convert an accepted input value to the storage representation of `column_type`."""
    if column_type == "json":
        return to_json_text(value, input_type)
    if column_type == "char" and isinstance(input_type, IntegerType):
        return _code_point_to_char(value)
    if is_epoch_count(column_type, input_type):
        return from_epoch(value, EPOCH_UNIT_MICROS[column_type])
    storage_value = value.cast(STORAGE_TYPES[column_type])
    return (
        timestamp_millis(unix_millis(storage_value))
        if column_type == "date"
        else storage_value
    )


def _code_point_to_char(code_point: Column) -> Column:
    is_unicode_scalar = code_point.between(0, 0x10FFFF) & ~code_point.between(
        0xD800, 0xDFFF
    )
    return (
        when(code_point.between(0, 0x7F), char(code_point))
        .when(is_unicode_scalar, format_string("%c", code_point))
        .when(code_point.isNotNull(), "\ufffd")
    )
