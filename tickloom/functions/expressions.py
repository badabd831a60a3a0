"""Helpers for composing column expressions."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    call_function,
    from_json,
    inline,
    lit,
    struct,
    transform,
    translate,
    when,
)


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def lower_name(name: Column) -> Column:
    """Lowercase ASCII names, avoiding the Unicode case tables that `lower` loads on every executor."""
    lowered = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return when(name.rlike("[A-Z]"), lowered).otherwise(name)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(number) < float("inf"), number)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative dividends."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def lower_hex(data: Column) -> Column:
    return translate(F.hex(data), "ABCDEF", "abcdef")


def typed_literal(value: Any, ddl: str) -> Column:
    """Build a literal of type `ddl` from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), ddl, {"mode": "FAILFAST"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once regardless of how often `body` references it."""
    return transform(array(value), body)[0]


def evaluate_once(columns: dict[str, Column]) -> Column:
    """Wrap named columns in a generator so that they are evaluated only in the enclosing `select`.

    Catalyst pushes filters and join keys through a projection by inlining the projected expressions, which repeats
    expensive work for every reference. A generator blocks this pushdown, even if it yields a single row.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    names_or_nulls = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return array_except(names_or_nulls, array(lit(None).cast("string")))
