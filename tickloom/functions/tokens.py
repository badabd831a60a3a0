"""Encoding, decoding and validation of line protocol value tokens.

| Type             | Token                                     |
| ---------------- | ----------------------------------------- |
| boolean          | `true`, `false`; also `t` and `f` on read |
| byte             | `7`                                       |
| short, int, long | `7i`                                      |
| float, double    | `1.500000`, `NaN`, `+Inf`, `-Inf`         |
| char             | unquoted character                        |
| symbol           | escaped text                              |
| string, uuid     | quoted, escaped text                      |
| binary, json     | quoted base64                             |
| date             | epoch milliseconds                        |
| timestamp        | epoch microseconds with a `t` suffix      |
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    isnan,
    java_method,
    length,
    lit,
    regexp_replace,
    substring_index,
    unbase64,
    unix_micros,
    unix_millis,
    when,
)

from tickloom.functions.base64_text import from_base64, to_base64
from tickloom.functions.expressions import let, matches
from tickloom.functions.json_text import is_json
from tickloom.functions.text_form import CHARACTER, INTEGER, NUMBER, UUID
from tickloom.functions.times import from_epoch
from tickloom.functions.values import EPOCH_UNIT_MICROS
from tickloom.model import STORAGE_TYPES

# Types that can be inferred from a field token alone, without a model.
FIELD_KINDS = ("string", "long", "timestamp", "boolean", "double")

# Token suffix for each type that is encoded as an integer.
_INTEGER_SUFFIXES = {
    "byte": "",
    "short": "i",
    "int": "i",
    "long": "i",
    "date": "",
    "timestamp": "t",
}
# Characters that must be escaped with a backslash.
_SYMBOL_ESCAPE_PATTERN = r"[\n\r ,=\\]"
_STRING_ESCAPE_PATTERN = r'[\n\r"\\]'

# Patterns for common tokens that contain no LF and are known to be valid for their type without being parsed.
# JSON is omitted because it cannot be validated with a regex.
SAFE_TOKEN_PATTERNS = {
    "boolean": "true|false|t|f",
    "byte": r"-?(?:1[01]\d|\d{1,2})",
    "short": r"-?\d{1,4}i",
    "int": r"-?\d{1,9}i",
    "long": r"-?\d{1,18}i",
    "float": NUMBER,
    "double": NUMBER,
    "char": CHARACTER,
    "symbol": r"(?:[^\\, \n]+|\\[^\n])++",
    "string": r'"(?:[^\\"\n]+|\\[^\n])*+"',
    "uuid": f'"{UUID}"',
    "binary": r'"(?:[\p{Alnum}+/]{4})*+(?:[\p{Alnum}+/]{2}[\p{Alnum}+/=]=)?"',
    "date": r"\d{1,14}",
    "timestamp": r"\d{1,17}t",
}


def to_token(value: Column, column_type: str) -> Column:
    """Encode a stored value as a token, preserving nulls."""
    if column_type in EPOCH_UNIT_MICROS:
        return integer_token(
            unix_millis(value) if column_type == "date" else unix_micros(value),
            column_type,
        )
    if column_type in _INTEGER_SUFFIXES:
        return integer_token(value, column_type)
    if column_type in ("float", "double"):
        return _format_six_decimals(value.cast("double"))
    if column_type == "symbol":
        return regexp_replace(value, _SYMBOL_ESCAPE_PATTERN, r"\\$0")
    if column_type in ("string", "uuid"):
        return _quote(regexp_replace(value, _STRING_ESCAPE_PATTERN, r"\\$0"))
    if column_type in ("binary", "json"):
        return _quote(to_base64(value))
    return value.cast("string")


def integer_token(value: Column, column_type: str) -> Column:
    return concat(value.cast("string"), lit(_INTEGER_SUFFIXES[column_type]))


def _quote(text: Column) -> Column:
    quote = lit('"')
    return concat(quote, text, quote)


def _format_six_decimals(number: Column) -> Column:
    """Format a double to six decimal places, rounding its exact binary value half to even.

    `format_number` is exact only when the shortest decimal representation of a double extends past six decimal
    places. Larger numbers, which are rare, are formatted from the full expansion of the binary value.
    """
    magnitude = F.abs(number)
    exact_decimal = java_method(lit("scala.math.BigDecimal"), lit("exact"), number)
    return (
        when(magnitude < 1e9, call_function("format_number", number, lit("0.000000")))
        .when(
            magnitude < 1e16,
            bround(exact_decimal.cast("decimal(38,22)"), 6).cast("string"),
        )
        .when(magnitude < float("inf"), concat(exact_decimal, lit(".000000")))
        .when(isnan(number), "NaN")
        .when(number > 0, "+Inf")
        .when(number < 0, "-Inf")
    )


def unescape(text: Column) -> Column:
    return when(
        text.contains("\\"), regexp_replace(text, r"(?s)\\(.)", "$1")
    ).otherwise(text)


def _unquote(token: Column) -> Column:
    return unescape(token.substr(lit(2), length(token) - 2))


def from_token(token: Column, column_type: str) -> Column:
    """Decode a token to its storage type. The token must be valid for `column_type`."""
    if column_type in _INTEGER_SUFFIXES:
        suffix = _INTEGER_SUFFIXES[column_type]
        digits = substring_index(token, suffix, 1) if suffix else token
        if column_type in EPOCH_UNIT_MICROS:
            return from_epoch(digits.try_cast("bigint"), EPOCH_UNIT_MICROS[column_type])
        return digits.try_cast(STORAGE_TYPES[column_type])
    if column_type == "symbol":
        return unescape(token)
    if column_type in ("string", "uuid"):
        return _unquote(token)
    if column_type in ("binary", "json"):
        return unbase64(_unquote(token)).cast(STORAGE_TYPES[column_type])
    return token.try_cast(STORAGE_TYPES[column_type])


def token_matches_type(token: Column, column_type: str) -> Column:
    """Return whether a field token from a well-formed line matches `column_type` and is within its range."""
    if column_type in _INTEGER_SUFFIXES:
        suffix = _INTEGER_SUFFIXES[column_type]
        return (
            token.endswith(suffix)
            & matches(token, INTEGER + suffix)
            & from_token(token, column_type).isNotNull()
        )
    if column_type in ("float", "double"):
        return matches(token, NUMBER + "|NaN|[-+]Inf")
    if column_type == "boolean":
        return token.isin("t", "f", "true", "false")
    if column_type == "char":
        return length(token) == 1
    if column_type == "symbol":
        return lit(False)
    is_quoted = token.startswith('"')
    if column_type == "string":
        return is_quoted
    if column_type == "uuid":
        return is_quoted & matches(_unquote(token), UUID)
    decoded = let(_unquote(token), from_base64)
    if column_type == "binary":
        return is_quoted & decoded.isNotNull()
    return is_quoted & let(
        decoded.cast("string"), lambda text: text.isNotNull() & is_json(text)
    )


def token_kind(token: Column) -> Column:
    """Infer a field token's type from `FIELD_KINDS`, or return null if none matches."""
    return coalesce(
        *(when(token_matches_type(token, kind), kind) for kind in FIELD_KINDS)
    )
