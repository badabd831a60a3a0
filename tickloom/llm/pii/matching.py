"""Find regex matches with their offsets and validate their digits."""

from __future__ import annotations

import operator

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    conv,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tickloom.functions.expressions import let
from tickloom.llm.frames import prefix_scan

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 8


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches: `start`, `end` (code points), `value`, and `before`/`after` context.

    Spark has no function that returns all match offsets, so they are derived from the match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -_CONTEXT_BEFORE, _CONTEXT_BEFORE).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_AFTER).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def digit_count(value: Column) -> Column:
    return length(regexp_replace(value, "[^0-9]+", ""))


def passes_luhn(value: Column) -> Column:
    return call_function("luhn_check", regexp_replace(value, "[^0-9]+", ""))


def has_only_octets(value: Column) -> Column:
    """Check that no number in `value` exceeds 255, ignoring leading zeros."""
    return ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]")


def passes_iban_check(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with its first four characters moved to the end, the number is 1 modulo 97."""
    rotated = concat(substring(value, 5, 64), substring(value, 1, 4))
    characters = regexp_extract_all(rotated, lit("[0-9A-Z]"), 0)
    numbers = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )
