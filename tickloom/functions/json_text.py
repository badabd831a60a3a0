"""Strict validation and schema-based decoding of the JSON text stored in json columns."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    concat,
    forall,
    from_json,
    get,
    is_valid_utf8,
    json_array_length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
)

from tickloom.functions.base64_text import from_base64
from tickloom.functions.expressions import let, matches

_STRING_BODY = r'(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRICT_TOKENS = rf'(?:[-+.0-9eE:,{{}}\[\] \t\r\n]+|true|false|null|"{_STRING_BODY}")*+'
_STRING_MARKER = "s"


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one strict JSON value in valid UTF-8.

    Spark's JSON parser accepts single quotes, raw control characters and trailing content after the first value. The
    regex rejects the first two. Input that closes the wrapping array early cannot pass both length checks.
    """

    def has_array_length(suffix: str, length: int) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix))).eqNullSafe(length)

    return (
        is_valid_utf8(text)
        & matches(text, _STRICT_TOKENS)
        & has_array_length("]", 1)
        & has_array_length(",0]", 2)
    )


def matches_json_schema(text: Column, schema: DataType) -> Column:
    """Return whether the valid JSON `text` is null or matches `schema`, including duplicates of declared fields."""
    return let(_parse_root(text), lambda node: _matches_type(node, schema))


def from_json_text(text: Column, schema: DataType) -> Column:
    """Decode JSON using `schema`.

    Unlike `from_json`, this matches field names case-insensitively, takes the last non-null value of a duplicate
    field, and returns null on a JSON type mismatch instead of coercing the value.
    """
    return let(_parse_root(text), lambda node: _decode(node, schema))


# A node is a JSON value parsed as a string by `from_json`: null, the contents of a string, or the JSON text of any
# other value. To distinguish 5 from "5", every string is prefixed with a marker before parsing.
def _parse_root(text: Column) -> Column:
    marked = regexp_replace(text, f'"({_STRING_BODY})"', f'"{_STRING_MARKER}$1"')
    return get(_parse_array(concat(lit("["), marked, lit("]"))), 0)


def _parse_array(node: Column) -> Column:
    return from_json(node, "array<string>")


def _parse_object(node: Column) -> Column:
    return map_entries(from_json(node, "map<string,string>"))


def _parse_string(node: Column) -> Column:
    return when(node.startswith(_STRING_MARKER), substr(node, lit(2)))


def _get_member_values(members: Column, name: str) -> Column:
    key_pattern = rf"(?iu){_STRING_MARKER}\Q{name}\E"
    return F.filter(
        members,
        lambda member: member["value"].isNotNull()
        & matches(member["key"], key_pattern),
    )["value"]


def _all_match_type(nodes: Column, schema: DataType) -> Column:
    return forall(nodes, lambda node: _matches_type(node, schema))


def _matches_type(node: Column, schema: DataType) -> Column:
    def all_fields_match(members: Column) -> Column:
        checks = (
            _all_match_type(_get_member_values(members, field.name), field.dataType)
            for field in schema
        )
        return reduce(operator.and_, checks, lit(True))

    if isinstance(schema, StructType):
        is_match = node.startswith("{") & let(_parse_object(node), all_fields_match)
    elif isinstance(schema, MapType):
        is_match = node.startswith("{") & _all_match_type(
            _parse_object(node)["value"], schema.valueType
        )
    elif isinstance(schema, ArrayType):
        is_match = node.startswith("[") & _all_match_type(
            _parse_array(node), schema.elementType
        )
    else:
        is_match = _decode_scalar(node, schema).isNotNull()
    return node.isNull() | is_match


def _decode(node: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        return when(
            node.startswith("{"),
            let(_parse_object(node), lambda members: _decode_struct(members, schema)),
        )
    if isinstance(schema, MapType):
        return when(
            node.startswith("{"),
            let(
                reverse(_parse_object(node)),
                lambda members: _decode_map(members, schema),
            ),
        )
    if isinstance(schema, ArrayType):
        return when(
            node.startswith("["),
            transform(
                _parse_array(node), lambda item: _decode(item, schema.elementType)
            ),
        )
    return _decode_scalar(node, schema)


def _decode_struct(members: Column, schema: StructType) -> Column:
    def decode_field(field: StructField) -> Column:
        last_value = try_element_at(_get_member_values(members, field.name), lit(-1))
        return let(last_value, lambda node: _decode(node, field.dataType)).alias(
            field.name
        )

    return struct(*map(decode_field, schema))


def _decode_map(reversed_members: Column, schema: MapType) -> Column:
    def decode_entry(key: Column) -> Column:
        node = get(
            reversed_members,
            (array_position(reversed_members["key"], key) - 1).cast("int"),
        )["value"]
        return struct(
            _parse_string(key).cast(schema.keyType), _decode(node, schema.valueType)
        )

    return map_from_entries(
        transform(array_distinct(reversed_members["key"]), decode_entry)
    )


def _decode_scalar(node: Column, schema: DataType) -> Column:
    if isinstance(schema, BinaryType):
        return from_base64(_parse_string(node))
    if isinstance(schema, BooleanType):
        text = when(node.isin("true", "false"), node)
    elif isinstance(schema, NumericType):
        text = when(
            matches(
                node, "-?[0-9]+" if isinstance(schema, IntegralType) else "-?[0-9].*"
            ),
            node,
        )
    else:
        text = _parse_string(node)
    return text.try_cast(schema)
