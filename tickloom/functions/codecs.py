"""Built-in codecs, which also serve as examples for custom ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    concat_ws,
    get,
    lit,
    shiftright,
    split,
    when,
)

from tickloom.functions.expressions import matches
from tickloom.model import Codec

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_OCTET_SHIFTS = (24, 16, 8, 0)


def _ipv4_to_long(address: Column) -> Column:
    octets = when(
        matches(address, rf"{_OCTET}(?:\.{_OCTET}){{3}}"), split(address, r"\.")
    )
    return aggregate(
        octets,
        lit(0).cast("bigint"),
        lambda number, octet: number * 256 + octet.cast("bigint"),
    )


def _long_to_ipv4(number: Column) -> Column:
    octets = (
        shiftright(number, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    )
    return when(number.isNotNull(), concat_ws(".", *octets))


# Encodes a dotted-quad IPv4 address as a long. Invalid addresses are stored as null.
IPV4 = Codec(_ipv4_to_long, _long_to_ipv4)


def enum_codec(values: Sequence[str], fallback: str) -> Codec:
    """Build a codec that stores `values` as 1-based byte codes. Unknown values encode to -1 and decode to `fallback`."""
    if len(values) > 127:
        raise ValueError("a byte holds at most 127 codes")

    def encode(text: Column) -> Column:
        code = array_position(lit(list(values)), text)
        return when(code > 0, code).when(text != "", -1).cast("tinyint")

    def decode(code: Column) -> Column:
        return when(code < 0, fallback).otherwise(
            get(lit(list(values)), code.cast("int") - 1)
        )

    return Codec(encode, decode)
