"""Parse raw line protocol: `table[,symbol=value...][ field=token[,field=token...]][ nanos]`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    is_valid_utf8,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

from tickloom.functions.expressions import (
    evaluate_once,
    lower_name,
    matches,
    null_if_empty,
)
from tickloom.functions.text_form import INTEGER
from tickloom.functions.times import from_nanos, format_epoch_nanos
from tickloom.functions.tokens import SAFE_TOKEN_PATTERNS, from_token, unescape
from tickloom.model import DEFAULT_TIME_COLUMN, Field, Model
from tickloom.operators.records import cached_expression

# Groups use possessive quantifiers to avoid a stack overflow on long values. Character classes use greedy
# quantifiers, which the JVM runs as a tight loop at more than twice the speed.
_NAME = r"(?!\d)\w+"
_SYMBOL = r"(?:[^\\, \n]+|\\.)*+"
_TOKEN = r'(?>[^\\", \n]+|"(?:[^\\"\n]+|\\.)*+")'
_LINE = rf"(?s)\A({_NAME}(?:,{_NAME}={_SYMBOL})*+)(?: {_NAME}={_TOKEN}(?:,{_NAME}={_TOKEN})*+)?(?: {INTEGER})?\z"
_SAFE_NANOS = r"[1-8]\d{18}|\d{1,18}"
# The regex engine recurses once per column in a pattern. Lines with columns past this limit use the general parser.
_MAX_SLOTS = 200


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column into the columns below. Columns that a query does not use are not computed.

    - `table_name`: lowercased; null if the line is malformed, in which case the other columns are undefined.
    - `names`: the lowercased column names in line order, so symbols come first.
    - `tokens`: their values, still escaped and quoted.
    - `symbols`: the leading `tokens` that belong to the symbol section.
    - `nanos`: the timestamp, if present.

    A line is well-formed only if it fully matches the grammar, its names are valid, no column is duplicated or
    named `timestamp`, and its nanos fit in 64 bits.
    """
    return _parse(lines_df.withColumn("#text", col("line")))


def parse_with_fast_path(lines_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Parse like `parse_lines`, with a 4x faster path for lines in the canonical format of one of `models`.

    These lines use common token formats in model order, so one regex match validates both syntax and schema.
    Their `names` is null, and `tokens` has one slot per model column. `to_typed_rows` accepts both representations.
    """
    if not models:
        return parse_lines(lines_df)
    slots = col("#slots")
    matched_df = lines_df.withColumn(
        "#rewritten", coalesce(*map(_rewrite_for_fast_path, models))
    ).select(
        "*",
        evaluate_once(
            {
                "#slots": when(
                    col("#rewritten").startswith("\n"), split("#rewritten", "\n")
                )
            }
        ),
    )
    parsed_cols = {
        "table_name": coalesce(slots[1], "table_name"),
        "nanos": coalesce(null_if_empty(slots[2]).cast("bigint"), "nanos"),
        "tokens": coalesce(F.slice(slots, 4, size(slots)), "tokens"),
    }
    parsed_df = _parse(
        matched_df.withColumn("#text", when(slots.isNull(), col("line")))
    )
    return parsed_df.withColumns(parsed_cols).drop("#rewritten", "#slots")


def _fast_path_fields(model: Model) -> list[Field]:
    """Return the fields that the fast path reads, in serialisation order."""
    fields = (
        field
        for field in model.fields
        if field.type in SAFE_TOKEN_PATTERNS and not field.designated
    )
    return sorted(fields, key=lambda field: field.type != "symbol")[:_MAX_SLOTS]


@cached_expression
def _rewrite_for_fast_path(model: Model) -> Column:
    """Rewrite lines matching `model` as table, nanos and tokens, each prefixed with LF. Others are not rewritten."""
    line = col("line")
    slots = _fast_path_fields(model)
    symbols_pattern = "".join(
        f"(?:,{field.name}=({SAFE_TOKEN_PATTERNS['symbol']}))?+"
        for field in slots
        if field.type == "symbol"
    )
    fields_pattern = "".join(
        rf"(?:{field.name}=({SAFE_TOKEN_PATTERNS[field.type]})(?:,|(?= )|\z))?+"
        for field in slots
        if field.type != "symbol"
    )
    pattern = rf"\A{model.table}{symbols_pattern}(?: {fields_pattern}(?<![ ,]))?+(?: ({_SAFE_NANOS}))?\z"
    group_refs = "".join(
        f"\n${index}" for index in (len(slots) + 1, *range(1, len(slots) + 1))
    )
    matches_table = line.startswith(f"{model.table},") | line.startswith(
        f"{model.table} "
    )
    return when(
        matches_table & is_valid_utf8(line),
        regexp_replace(line, pattern, f"\n{model.table}{group_refs}"),
    )


def _parse(lines_df: DataFrame) -> DataFrame:
    for name, value in _line_structure_columns().items():
        lines_df = lines_df.withColumn(name, value)
    return (
        lines_df.select("*", _parse_line_structure())
        .withColumn("symbols", regexp_extract_all("#head", lit(f"(?s)=({_SYMBOL})")))
        .withColumn(
            "tokens",
            concat("symbols", regexp_extract_all("#rest", lit(f"(?s)=({_TOKEN})"))),
        )
        .drop("#text", *_line_structure_columns())
    )


@cached_expression
def _line_structure_columns() -> dict[str, Column]:
    """Build the temporary columns that strip the values from the line in `#text`. Each depends on earlier ones."""
    head_names = regexp_replace("#head", f"(?s)={_SYMBOL}", "")
    field_names = regexp_replace("#rest", f"(?s)={_TOKEN}", "")
    last_word = element_at("#words", -1)
    return {
        # The table name and symbols. If the line does not match the grammar, this is empty and the rest are null.
        "#head": regexp_extract("#text", _LINE, 1),
        "#rest": substr("line", length(null_if_empty(col("#head"))) + 1),
        "#outline": concat(head_names, replace(field_names, lit(" "), lit(","))),
        "#words": split(lower_name(col("#outline")), ","),
        "#digits": when(matches(last_word, INTEGER), last_word),
    }


@cached_expression
def _parse_line_structure() -> Column:
    words, digits = col("#words"), col("#digits")
    n_names = size(words) - when(digits.isNull(), 1).otherwise(2)
    names = F.slice(words, 2, n_names)
    nanos = digits.try_cast("bigint")
    is_well_formed = (
        is_valid_utf8("line")
        & (size(array_distinct(names)) == n_names)
        & ~array_contains(names, DEFAULT_TIME_COLUMN)
        & (digits.isNull() | nanos.isNotNull())
    )
    return evaluate_once(
        {"table_name": when(is_well_formed, words[0]), "names": names, "nanos": nanos}
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Apply `parse_lines` and filter out malformed lines."""
    return parse_lines(lines_df).filter("table_name IS NOT NULL")


def line_event_time(arrival: Column) -> Column:
    """Return the event time of a parsed line, falling back to `arrival`."""
    return coalesce(from_nanos(col("nanos")), arrival)


def to_typed_rows(
    parsed_df: DataFrame,
    model: Model,
    arrival: Column,
    expected: Model | None = None,
    extra_cols: dict[str, Column] | None = None,
) -> DataFrame:
    """Convert lines conforming to `model` into table rows. Explicit zeros are kept; unknown columns are dropped.

    Args:
        expected: The model that was passed to `parse_with_fast_path` for this table.
        extra_cols: Additional columns to append after the model's columns.
    """
    extra_exprs = [value.alias(name) for name, value in (extra_cols or {}).items()]
    fields = [field for field in model.fields if not field.designated]
    slots = (
        {field.name: index for index, field in enumerate(_fast_path_fields(expected))}
        if expected
        else {}
    )
    tokens = (_extract_token(field.name, slots.get(field.name)) for field in fields)
    return (
        parsed_df.select(
            *tokens, line_event_time(arrival).alias(model.time_column), *extra_exprs
        )
        .withColumns(
            {field.name: _decode_token(field.name, field.type) for field in fields}
        )
        .select(*model.with_time_column().columns, *(extra_cols or {}))
    )


def extract_line_value(field: Field) -> Column:
    """Extract the typed value of `field` from a parsed line that conforms to the field's model."""
    return from_token(_extract_token(field.name), field.type).alias(field.name)


@cached_expression
def _extract_token(name: str, slot: int | None = None) -> Column:
    token = f"get(tokens, int(array_position(names, '{name}')) - 1)"
    return expr(
        token
        if slot is None
        else f"if(names IS NULL, nullif(tokens[{slot}], ''), {token})"
    ).alias(name)


@cached_expression
def _decode_token(name: str, column_type: str) -> Column:
    return from_token(col(name), column_type)


def extract_symbol_values(parsed_df: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per symbol: `table_name`, `column_name` and the unescaped `value`."""
    symbols_df = parsed_df.select(
        "table_name", "names", posexplode("symbols").alias("place", "token")
    )
    name = get("names", "place")
    value = unescape(col("token"))
    return symbols_df.select(
        "table_name", name.alias("column_name"), value.alias("value")
    )


def fill_missing_timestamps(parsed_df: DataFrame, arrival: Column) -> DataFrame:
    """Append the arrival time to well-formed lines that have no timestamp, and flag them as `stamped`."""
    needs_timestamp = col("table_name").isNotNull() & col("nanos").isNull()
    line = concat_ws(" ", "line", when(needs_timestamp, format_epoch_nanos(arrival)))
    return parsed_df.withColumns({"stamped": needs_timestamp, "line": line})
