"""Canonical JSON serialization, so that tables, packed columns and lines contain byte-identical JSON."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    date_format,
    forall,
    format_string,
    get,
    java_method,
    length,
    lit,
    map_keys,
    map_values,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rpad,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.functions.expressions import finite_or_null, let, matches

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FLOAT_TYPES = (FloatType, DoubleType)
_TIME_TYPES = (TimestampType, TimestampNTZType)

# Maps `to_json` output to the lowercase, HTML-safe escape sequences used in stored JSON.
_ESCAPE_REPLACEMENTS = {
    "\\b": "\\u0008",
    "\\f": "\\u000c",
    **{f"\\u{code:04X}": f"\\u{code:04x}" for code in range(0x20) if code % 16 > 9},
    **{character: f"\\u{ord(character):04x}" for character in "&<>\u2028\u2029"},
}
_NO_ESCAPES_PATTERN = r"[^\\&<>\u2028\u2029]*"


def to_json_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value as compact JSON. Return null if it is null or contains NaN or infinity.

    Struct fields, including nulls, are written in schema order, and map keys are sorted by code point. Binary values
    are base64-encoded, timestamps end in `Z` without trailing fractional zeros, and floats use the shortest decimal
    that round-trips at their own precision.
    """
    return when(value.isNotNull(), let(_written(value, data_type), _normalize_escapes))


def contains_float_type(data_type: DataType) -> bool:
    return any(isinstance(dtype, _FLOAT_TYPES) for dtype in _walk_types(data_type))


def find_non_finite_path(
    value: Column, data_type: DataType, path: tuple[str, ...] = ()
) -> Column:
    """Return the dotted field path of the first NaN or infinity in a value, or null if there is none."""
    if not contains_float_type(data_type):
        return lit(None).cast("string")
    if isinstance(data_type, StructType):
        return coalesce(
            *(
                find_non_finite_path(
                    value[field.name], field.dataType, (*path, field.name)
                )
                for field in data_type
            )
        )
    if isinstance(data_type, MapType):
        return find_non_finite_path(
            map_values(value), ArrayType(data_type.valueType), path
        )
    if isinstance(data_type, ArrayType):
        item_paths = transform(
            value, lambda item: find_non_finite_path(item, data_type.elementType, path)
        )
        return get(array_compact(item_paths), 0)
    return when(value.isNotNull() & finite_or_null(value).isNull(), ".".join(path))


def _walk_types(data_type: DataType) -> Iterator[DataType]:
    yield data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_types(field.dataType)
    elif isinstance(data_type, (ArrayType, MapType)):
        yield from _walk_types(
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )


def _written(value: Column, data_type: DataType) -> Column:
    """Serialize a value recursively, delegating to `to_json` unless it contains floats, timestamps or maps."""
    if not any(
        isinstance(dtype, (*_FLOAT_TYPES, *_TIME_TYPES, MapType))
        for dtype in _walk_types(data_type)
    ):
        return _serialize_with_spark(value)
    if isinstance(data_type, StructType):
        text = _join_in_brackets(
            "{}",
            array(
                *(
                    _serialize_member(
                        lit(field.name), value[field.name], field.dataType
                    )
                    for field in data_type
                )
            ),
        )
    elif isinstance(data_type, MapType):
        keys = sort_array(
            transform(
                map_keys(value),
                lambda key: struct(key.cast("string"), key.alias("key")),
            )
        )
        members = transform(
            keys["key"],
            lambda key: _serialize_member(
                key.cast("string"), value[key], data_type.valueType
            ),
        )
        text = _join_in_brackets("{}", members)
    elif isinstance(data_type, ArrayType):
        text = _join_in_brackets(
            "[]", transform(value, lambda item: _written(item, data_type.elementType))
        )
    elif isinstance(data_type, _TIME_TYPES):
        text = regexp_replace(
            date_format(value, _TIME_FORMAT),
            r"\A(.*:\d\d(?:\.\d*[1-9])?)[.0]*\z",
            '"$1Z"',
        )
    else:
        text = _serialize_float(value, is_single=isinstance(data_type, FloatType))
    return when(value.isNull(), "null").otherwise(text)


def _serialize_with_spark(value: Column) -> Column:
    # `to_json` does not support scalars or null, so wrap the value in an array and strip the brackets afterwards.
    array_json = to_json(array(value), {"ignoreNullFields": "false"})
    return let(array_json, lambda text: substring(text, 2, length(text) - 2))


def _serialize_member(name: Column, value: Column, data_type: DataType) -> Column:
    return concat(_serialize_with_spark(name), lit(":"), _written(value, data_type))


def _join_in_brackets(brackets: str, items: Column) -> Column:
    def join_items(serialized_items: Column) -> Column:
        text = concat(
            lit(brackets[0]), array_join(serialized_items, ","), lit(brackets[1])
        )
        return when(forall(serialized_items, lambda item: item.isNotNull()), text)

    return let(items, join_items)


def _serialize_float(value: Column, is_single: bool) -> Column:
    """Format a float with Spark's bundled Jackson, since casting can produce extra digits before Java 19."""
    formatter_class = f"com.fasterxml.jackson.core.io.schubfach.{'Float' if is_single else 'Double'}ToDecimal"
    shortest = java_method(lit(formatter_class), lit("toString"), value)
    # Jackson always emits at least two digits, although one is enough for some subnormal numbers.
    one_digit = format_string("%.0E", value.cast("double"))
    is_tiny = F.abs(value) < (1e-42 if is_single else 1e-321)
    use_one_digit = is_tiny & (
        one_digit.cast("float" if is_single else "double") == value
    )
    return when(
        finite_or_null(value).isNotNull(),
        let(
            when(use_one_digit, one_digit).otherwise(shortest),
            _normalize_float_notation,
        ),
    )


def _normalize_float_notation(java_text: Column) -> Column:
    """Reformat a number like `-1.50E7`, using scientific notation only for magnitudes below 1e-6 or at least 1e21."""
    sign = when(java_text.startswith("-"), "-").otherwise("")
    mantissa = regexp_replace(java_text, r"\A-|(?:\.0)?(?:E.*)?\z", "")
    exponent = regexp_extract(java_text, "E(.*)", 1).try_cast("int")
    digits = replace(mantissa, lit("."))
    zero = lit("0")
    unsigned = (
        when(exponent.isNull(), mantissa)
        .when(exponent >= 21, concat(mantissa, lit("e+"), exponent.cast("string")))
        .when(exponent < -6, concat(mantissa, lit("e"), exponent.cast("string")))
        .when(exponent < 0, concat(lit("0."), repeat(zero, -exponent - 1), digits))
        .when(length(digits) <= exponent + 1, rpad(digits, exponent + 1, zero))
        .otherwise(overlay(digits, lit("."), exponent + 2, 0))
    )
    return concat(sign, unsigned)


def _normalize_escapes(text: Column) -> Column:
    # Temporarily replace escaped backslashes with a raw NUL (never valid in JSON) so `\\b` is not mistaken for `\b`.
    replacements = [("\\\\", "\0"), *_ESCAPE_REPLACEMENTS.items(), ("\0", "\\\\")]
    normalized = reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), replacements, text
    )
    return when(matches(text, _NO_ESCAPES_PATTERN), text).otherwise(normalized)
