"""Validate and encode batches of mixed-type records. Each batch is written in full or not at all.

A record has `record_id`, `batch_id`, `received_at`, `type_name`, `overrides` (table names; the last non-empty one
takes precedence) and `cells`, a list of (`path`, `value`) in text form. Each record is joined to its type's column
definitions and processed by expressions that branch on the column type, so one plan handles any number of types.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tickloom.functions.expressions import (
    typed_literal,
    evaluate_once,
    let,
    lower_name,
    matches,
    null_if_empty,
)
from tickloom.functions.text_form import CHECKED_TYPES, from_text, get_parsed_type
from tickloom.functions.times import null_if_zero_time, format_epoch_nanos
from tickloom.functions.tokens import to_token
from tickloom.functions.values import is_zero, to_storage_value
from tickloom.model import NAME_PATTERN, STORAGE_TYPES, Model
from tickloom.operators.encoding import assemble_line
from tickloom.operators.record_types import RecordType, describe_record_types
from tickloom.operators.records import (
    ARRIVAL,
    cached_expression,
    conform_to_model,
    designate_timestamp,
)
from tickloom.operators.validation import typed_text

TARGET = "#target"


def bind_records(df: DataFrame, record_types: list[RecordType]) -> DataFrame:
    """Add each record's `target` table, its model's `columns` and the matching cell values as `texts`."""
    # Safe to broadcast: bounded by `MAX_RECORD_TYPES` and already in driver memory.
    types_df = broadcast(
        describe_record_types(df.sparkSession, record_types).drop("depth", "problem")
    )
    override = try_element_at(F.filter("overrides", lambda name: name != ""), lit(-1))

    def get_texts(cell_paths: Column) -> Column:
        cell_indices = transform(
            "columns.path",
            lambda path: array_position(cell_paths, path).cast("int") - 1,
        )
        return transform(
            cell_indices, lambda index: null_if_empty(get("cells", index)["value"])
        )

    return df.join(types_df, "type_name", "left").withColumns(
        {
            "target": let(coalesce(override, "table_name"), lower_name),
            "texts": let(col("cells.path"), get_texts),
        }
    )


def check_records(bound_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` (null for valid records) and, for a `misfit`, the `path` of the first type mismatch."""
    reason = (
        when(col("table_name").isNull(), "unknown_type")
        .when(col("columns").isNull(), "invalid_model")
        .when(~matches(col("target"), NAME_PATTERN), "bad_table")
        .when(col("#path").isNotNull(), "misfit")
    )
    validated_df = bound_df.select(
        "*", evaluate_once({"#path": _first_mismatch_path()})
    ).withColumn("reason", reason)
    return validated_df.withColumn(
        "path", when(col("reason") == "misfit", col("#path"))
    ).drop("#path")


def summarise_batch_validation(validated_df: DataFrame) -> DataFrame:
    """Return one row per batch with its record counts, an `accepted` flag and its first invalid record, if any."""
    is_invalid = col("reason").isNotNull()
    batches_df = validated_df.groupBy("batch_id").agg(
        count("*").alias("n_records"),
        count_if(is_invalid).alias("n_bad"),
        F.min(
            when(
                is_invalid,
                struct(col("record_id").alias("first_bad_id"), "reason", "path"),
            )
        ).alias("first"),
    )
    return batches_df.select(
        "batch_id",
        "n_records",
        "n_bad",
        (col("n_bad") == 0).alias("accepted"),
        "first.*",
    )


def nullify_zeros(bound_df: DataFrame) -> DataFrame:
    """Replace zero values in `texts` with null, except in columns with `keep_zero` set."""
    return bound_df.withColumn("texts", _nullify_zero_texts())


def encode_batch_records(bound_df: DataFrame) -> DataFrame:
    """Add each record's encoded `line`. All records must be valid."""
    return nullify_zeros(bound_df).withColumn("line", _build_line())


def to_stored_batch_rows(
    df: DataFrame, model: Model, column_mapping: dict[str, list[str]]
) -> DataFrame:
    """Convert valid records, after `nullify_zeros`, to stored rows of the table `model`, each with its `TARGET`.

    `column_mapping` lists, for each record type, the destination table column of each of its columns.
    """
    indices = {
        type_name: [
            names.index(name) if name in names else None for name in model.columns
        ]
        for type_name, names in column_mapping.items()
    }
    text_df = df.withColumn(
        "slots", typed_literal(indices, "map<string,array<int>>")[col("type_name")]
    ).selectExpr(
        *(
            f"get(texts, slots[{index}]) AS `{name}`"
            for index, name in enumerate(model.columns)
        ),
        f"received_at AS `{ARRIVAL}`",
        f"target AS `{TARGET}`",
    )
    typed_df = text_df.withColumns(
        {field.name: typed_text(field.name, field.type) for field in model.fields}
    )
    return designate_timestamp(
        conform_to_model(typed_df, model), model, col(ARRIVAL)
    ).drop(ARRIVAL)


def _case_by_type(
    field: Column, column_types: Iterable[str], build_branch: Callable[[str], Column]
) -> Column:
    column_type = field["type"]
    first_type, *other_types = column_types
    case_expr = when(column_type == first_type, build_branch(first_type))
    for other_type in other_types:
        case_expr = case_expr.when(column_type == other_type, build_branch(other_type))
    return case_expr


@cached_expression
def _first_mismatch_path() -> Column:
    def is_mismatch(field: Column, text: Column) -> Column:
        return text.isNotNull() & _case_by_type(
            field, CHECKED_TYPES, lambda kind: from_text(text, kind).isNull()
        )

    return get(
        "columns",
        array_position(zip_with("columns", "texts", is_mismatch), True).cast("int") - 1,
    )["path"]


@cached_expression
def _nullify_zero_texts() -> Column:
    def null_if_zero(field: Column, text: Column) -> Column:
        zero = _case_by_type(
            field,
            CHECKED_TYPES,
            lambda kind: is_zero(from_text(text, kind), get_parsed_type(kind)),
        )
        return when(field["keep_zero"] | ~zero.eqNullSafe(True), text)

    return zip_with("columns", "texts", null_if_zero)


@cached_expression
def _build_line() -> Column:
    def encode_token(text: Column, kind: str) -> Column:
        value = to_storage_value(from_text(text, kind), get_parsed_type(kind), kind)
        return let(value, lambda stored: to_token(stored, kind))

    def build_section(kinds: list[str]) -> Column:
        def encode_pair(field: Column, text: Column) -> Column:
            token = _case_by_type(field, kinds, lambda kind: encode_token(text, kind))
            return when(
                text.isNotNull() & ~field["designated"],
                concat(field["name"], lit("="), token),
            )

        return zip_with("columns", "texts", encode_pair)

    time_text = get("texts", array_position("columns.designated", True).cast("int") - 1)
    nanos = let(
        from_text(time_text, "timestamp"),
        lambda parsed: format_epoch_nanos(null_if_zero_time(parsed)),
    )
    field_kinds = [kind for kind in STORAGE_TYPES if kind != "symbol"]
    return assemble_line(
        col("target"), build_section(["symbol"]), build_section(field_kinds), nanos
    )
