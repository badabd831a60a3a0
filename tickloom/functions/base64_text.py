"""Standard padded base64 without line breaks. Spark's encoder wraps lines and its decoder accepts malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import base64, lit, octet_length, replace, unbase64, when

from tickloom.functions.expressions import matches


def to_base64(data: Column) -> Column:
    """Base64-encode a binary column, or the UTF-8 bytes of a string column."""
    return replace(base64(data.cast("binary")), lit("\r\n"))


def from_base64(text: Column) -> Column:
    """Decode `text` to bytes, ignoring CR and LF. Return null if it is not standard padded base64."""
    stripped = replace(replace(text, lit("\r")), lit("\n"))
    is_base64 = (octet_length(stripped) % 4 == 0) & matches(
        stripped, "[A-Za-z0-9+/]*={0,2}"
    )
    return when(is_base64, unbase64(stripped))
