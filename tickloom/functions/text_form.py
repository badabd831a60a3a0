"""Parsing of loosely typed input in which every value is a string. Values are not trimmed or case-folded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampType,
)

from tickloom.functions.expressions import matches, null_if_empty

INTEGER = "-?[0-9]+"
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
UUID = "-".join(rf"\p{{XDigit}}{{{length}}}" for length in (8, 4, 4, 4, 12))
# Any single character except a line protocol delimiter.
CHARACTER = r'[^ ,="\\\r\n]'
# A timestamp in the years 1678 to 2261 (the range of line protocol nanosecond timestamps), or the zero time.
_UTC_TIMESTAMP_PATTERN = (
    r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])-\d\d-\d\d"
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?Z"
    r"|0001-01-01T00:00:00(?:\.0{1,6})?Z"
)

# Maps each column type that needs validation to its regex and target Spark type.
_TEXT_FORMATS = {
    "boolean": ("true|false", BooleanType()),
    "byte": (INTEGER, ByteType()),
    "short": (INTEGER, ShortType()),
    "int": (INTEGER, IntegerType()),
    "long": (INTEGER, LongType()),
    "float": (NUMBER, FloatType()),
    "double": (NUMBER, DoubleType()),
    "char": (CHARACTER, StringType()),
    "uuid": (UUID, StringType()),
    "date": (_UTC_TIMESTAMP_PATTERN, TimestampType()),
    "timestamp": (_UTC_TIMESTAMP_PATTERN, TimestampType()),
}
CHECKED_TYPES = tuple(_TEXT_FORMATS)


def get_parsed_type(column_type: str) -> DataType:
    """Return the Spark type that `from_text` produces for `column_type`."""
    return (
        _TEXT_FORMATS[column_type][1] if column_type in _TEXT_FORMATS else StringType()
    )


def from_text(text: Column, column_type: str) -> Column:
    """Parse `text` into a typed input value. Return null if it is null, empty or invalid for `column_type`."""
    if column_type not in _TEXT_FORMATS:
        return null_if_empty(text)
    pattern, data_type = _TEXT_FORMATS[column_type]
    return when(matches(text, pattern), text).try_cast(data_type.simpleString())


def is_parse_failure(text: Column, parsed_value: Column) -> Column:
    """Return whether `from_text` produced null for a non-empty `text`."""
    return null_if_empty(text).isNotNull() & parsed_value.isNull()
