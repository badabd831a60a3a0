"""Infer a feed's column types and identify the lines that conflict with them.

A declared column takes its type from its model. Any other takes its first recognised token kind, in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    row_number,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickloom.functions.expressions import typed_literal
from tickloom.functions.tokens import FIELD_KINDS, token_matches_type, token_kind
from tickloom.model import DEFAULT_TIME_COLUMN, STORAGE_TYPES, Field
from tickloom.operators.records import cached_expression

KINDS = ("symbol", *FIELD_KINDS)
# Maximum number of columns, across all tables of a feed, collected to the driver for the catalog.
MAX_COLUMNS = 200_000

# Maps each table name to its columns.
TableFields = dict[str, list[Field]]


def classify_lines(
    parsed_df: DataFrame, declared_fields: TableFields, is_open: Column
) -> DataFrame:
    """Validate each parsed line against the declared columns of its table, and add:

    - `misfit`: the leftmost declared column whose value is in the wrong section or has the wrong type or range.
    - `signature`: `name:kind,...` for the undeclared columns, with an empty kind for an unrecognised token.
      It is null unless `is_open` is true, meaning that the line's table accepts new columns.

    The declared types are passed as a single map literal, so the plan does not grow with the number of columns.
    """
    types_by_table = {
        table: {
            field.name: "designated" if field.designated else field.type
            for field in fields
        }
        for table, fields in declared_fields.items()
    }
    column_types = typed_literal(types_by_table, "map<string,map<string,string>>")[
        col("table_name")
    ]
    mismatch = (
        _first_mismatched_column() if declared_fields else lit(None).cast("string")
    )
    return (
        parsed_df.withColumn(
            "#types", transform("names", lambda name: column_types[name])
        )
        .withColumns(
            {
                "misfit": mismatch,
                "signature": when(
                    is_open & col("table_name").isNotNull(), _schema_signature()
                ),
            }
        )
        .drop("#types")
    )


@cached_expression
def _first_mismatched_column() -> Column:
    def is_mismatch(declared_type: Column, index: Column) -> Column:
        token = col("tokens")[index]
        is_valid = when(declared_type.isNull(), True).when(
            index < size("symbols"), declared_type == "symbol"
        )
        for column_type in STORAGE_TYPES:
            is_valid = is_valid.when(
                declared_type == column_type, token_matches_type(token, column_type)
            )
        return ~is_valid.otherwise(False)

    return get(
        "names", array_position(transform("#types", is_mismatch), True).cast("int") - 1
    )


@cached_expression
def _schema_signature() -> Column:
    def format_entry(name: Column, index: Column) -> Column:
        kind = when(index < size("symbols"), "symbol").otherwise(
            token_kind(col("tokens")[index])
        )
        return when(col("#types")[index].isNull(), concat_ws("", name, lit(":"), kind))

    return concat_ws(",", transform("names", format_entry))


def _split_signature(signature: Column) -> Column:
    return array_remove(split(signature, ","), "")


def summarise_columns(
    classified_df: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Return one row per table and undeclared column with a recognised kind, plus each table's time column.

    Lines with a `misfit` only count towards the time column. The output has `table_name`, `column_name`,
    `column_type`, `n_values`, `n_conflicts`, and `first`, a struct of the `arrival_order` columns of the line that
    set the type. Lines are pre-aggregated by signature before any explode or shuffle, as a feed has few signatures.
    """
    entry, kind = col("entry"), col("kind")
    entries_with_time = array_append(
        _split_signature(col("signature")), f"{DEFAULT_TIME_COLUMN}:timestamp"
    )
    kind_counts_df = (
        classified_df.groupBy(
            "table_name",
            when(col("misfit").isNull(), col("signature")).alias("signature"),
        )
        .agg(count("*").alias("n"), F.min(struct(*arrival_order)).alias("first"))
        .select("table_name", "n", "first", explode(entries_with_time).alias("entry"))
        .withColumns(
            {
                "column_name": substring_index(entry, ":", 1),
                "kind": substring_index(entry, ":", -1),
            }
        )
    )
    columns_df = kind_counts_df.groupBy("table_name", "column_name").agg(
        F.min(when(kind != "", struct("first", kind))).alias("earliest"),
        F.sum("n").alias("n"),
        *(F.sum(when(kind == name, col("n"))).alias(name) for name in KINDS),
    )
    n_values = coalesce(
        *(when(col("earliest.kind") == name, col(name)) for name in KINDS)
    )
    return columns_df.filter("earliest IS NOT NULL").select(
        "table_name",
        "column_name",
        col("earliest.kind").alias("column_type"),
        n_values.alias("n_values"),
        (col("n") - n_values).alias("n_conflicts"),
        "earliest.first",
    )


def column_position() -> Column:
    """Return a column's 1-based position in its table: symbols by name, then fields by name, then the time column."""
    sort_keys = [
        col("column_name") == DEFAULT_TIME_COLUMN,
        col("column_type") != "symbol",
        "column_name",
    ]
    return row_number().over(Window.partitionBy("table_name").orderBy(*sort_keys))


def infer_schema(parsed_df: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Infer the schema of a feed without models. Returns the `summarise_columns` output plus `position`."""
    columns_df = summarise_columns(
        classify_lines(parsed_df, {}, lit(True)), arrival_order
    )
    return columns_df.withColumn("position", column_position())


def first_conflict(inferred_fields: TableFields) -> Column:
    """Return the leftmost `name:kind` of a classified line that is not in its table's inferred schema."""
    allowed = {
        table: [f"{field.name}:{field.type}" for field in fields]
        for table, fields in inferred_fields.items()
    }
    table_entries = coalesce(
        typed_literal(allowed, "map<string,array<string>>")[col("table_name")], array()
    )
    return get(array_except(_split_signature(col("signature")), table_entries), 0)


def explain_rejections(
    classified_df: DataFrame, inferred_fields: TableFields
) -> DataFrame:
    """Return the lines that cannot be loaded, with the offending `column_name` and a `reason`.

    The reasons are `malformed`, `misfit` for a declared column, and `no_kind` or `conflict` for an undeclared one.
    """
    conflict = first_conflict(inferred_fields)
    is_well_formed = col("table_name").isNotNull()
    reason = (
        when(~is_well_formed, "malformed")
        .when(col("misfit").isNotNull(), "misfit")
        .when(conflict.endswith(":"), "no_kind")
        .otherwise("conflict")
    )
    column_name = when(
        is_well_formed, coalesce("misfit", substring_index(conflict, ":", 1))
    )
    rejected_df = classified_df.filter(
        ~is_well_formed | coalesce("misfit", conflict).isNotNull()
    )
    return rejected_df.withColumns({"reason": reason, "column_name": column_name})
