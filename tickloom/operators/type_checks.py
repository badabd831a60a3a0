"""Validate a table of record type declarations (see `record_types`) without collecting it to the driver.

Each field is one row. Every iteration replaces the rows that still embed a type with that type's current rows, so
the resolved nesting depth doubles per iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tickloom.functions.expressions import matches, null_if_empty
from tickloom.model import (
    DEFAULT_TIME_COLUMN,
    NAME_PATTERN,
    PARTITION_UNITS,
    STORAGE_TYPES,
    CAMEL_CASE_BOUNDARY,
    Field,
    Model,
)
from tickloom.operators.record_types import IGNORED, MAX_RECORD_TYPES
from tickloom.session import collect_bounded
from tickloom.sources.folders import materialised, scratch_tables

_FLAGS = ("keep_zero", "designated", "indexed")


def check_record_types(declarations: DataFrame) -> DataFrame:
    """Return one row per type with its `type_name`, `table_name`, table options, and a `problem` if it is invalid.

    Valid types instead have their nesting `depth` and their flattened `columns` in declaration order.
    """
    with scratch_tables(declarations.sparkSession) as persist:
        field_rows = persist(_explode_declared_fields(declarations))
        while not field_rows.filter("embeds IS NOT NULL").isEmpty():
            field_rows = persist(_expand_embedded_types(field_rows))
        return materialised(_validate_declarations(declarations, field_rows))


def valid_models(checked_types: DataFrame) -> list[Model]:
    """Build models for the valid types in the output of `check_record_types`, sorted by type name."""

    def build_model(row: Row) -> Model:
        fields = tuple(
            Field(**{**column.asDict(), "path": tuple(column.path)})
            for column in row.columns
        )
        return Model(
            row.type_name,
            fields,
            row.table_name,
            row.partition_by,
            row.max_uncommitted_rows,
            row.commit_lag,
        )

    rows = collect_bounded(
        checked_types.filter("problem IS NULL"), MAX_RECORD_TYPES, "record types"
    )
    return [build_model(row) for row in sorted(rows, key=lambda row: row.type_name)]


def _explode_declared_fields(declarations: DataFrame) -> DataFrame:
    """Return one row per stored field, describing a column, an embedded type (`embeds`) or an error (`problem`).

    `places`, `path` and `types` have one entry per nesting level. Each type also gets one placeholder row, so that
    depth is still counted for a chain that ends in a type with no columns.
    """
    stored_fields = F.filter("fields", lambda field: ~field["name"].eqNullSafe(IGNORED))
    fields = declarations.select(
        "type_name", posexplode(stored_fields).alias("place", "it")
    ).select("*", "it.*")
    declared_types = declarations.select(
        col("type_name").alias("embeds"), lit(True).alias("is_known")
    )
    field_type = coalesce("type", lit(""))
    is_embedded = col("type").eqNullSafe("embedded")
    error = (
        when(~field_type.isin("embedded", *STORAGE_TYPES), "has no valid type")
        .when(
            col("designated") & (field_type != "timestamp"),
            "is designated but no timestamp",
        )
        .when(col("indexed") & (field_type != "symbol"), "is indexed but no symbol")
        .when(
            is_embedded & col("is_known").isNull(), "embeds a type that is not declared"
        )
        .when(
            is_embedded & null_if_empty(col("prefix")).isNull(),
            "is embedded without a prefix",
        )
        .when(~is_embedded & col("name").isNull(), "declares no column")
    )
    source_field = coalesce("field", lit(""))
    field_rows = fields.join(declared_types, "embeds", "left").select(
        "type_name",
        array("place").alias("places"),
        array(source_field).alias("path"),
        array("type_name").alias("types"),
        concat("type_name", lit("."), source_field, lit(" "), error).alias("problem"),
        *(
            when(error.isNull() & is_embedded, col(name)).alias(name)
            for name in ("embeds", "prefix")
        ),
        when(error.isNull() & ~is_embedded, col("name")).alias("name"),
        "type",
        *(col(flag).eqNullSafe(True).alias(flag) for flag in _FLAGS),
    )
    placeholders = declarations.select("type_name", array("type_name").alias("types"))
    return field_rows.unionByName(placeholders, allowMissingColumns=True)


def _expand_embedded_types(field_rows: DataFrame) -> DataFrame:
    path_cols = {
        name: concat(f"outer.{name}", f"inner.{name}")
        for name in ("places", "path", "types")
    }
    is_cyclic = arrays_overlap("outer.types", "inner.types")
    updated_cols = {
        **path_cols,
        "type_name": col("outer.type_name"),
        "problem": when(is_cyclic, "its embedded types lead into a cycle").otherwise(
            col("inner.problem")
        ),
        "embeds": when(~is_cyclic, col("inner.embeds")),
        # Only the innermost prefix applies to a column.
        "name": concat(
            when(size("inner.types") == 1, col("outer.prefix")).otherwise(""),
            "inner.name",
        ),
    }
    joined = field_rows.alias("outer").join(
        field_rows.alias("inner"), col("outer.embeds") == col("inner.type_name")
    )
    expanded = joined.select(
        *(
            updated_cols.get(name, col(f"inner.{name}")).alias(name)
            for name in field_rows.columns
        )
    )

    # Two rows per key are enough to detect a duplicate. Without this limit, duplicates could double at every level.
    dedup_keys = [
        col("problem").isNull(),
        size("types") > 1,
        "embeds",
        "prefix",
        "name",
    ]
    rank = row_number().over(
        Window.partitionBy("type_name", *dedup_keys).orderBy(
            size("types").desc(), "places"
        )
    )
    return (
        field_rows.filter("embeds IS NULL")
        .union(expanded)
        .withColumn("rank", rank)
        .filter("rank <= 2")
        .drop("rank")
    )


def _validate_declarations(declarations: DataFrame, field_rows: DataFrame) -> DataFrame:
    is_column = col("name").isNotNull()
    column = struct(
        "places",
        struct("path", lower("name").alias("name"), "type", *_FLAGS).alias("column"),
    )
    summaries = field_rows.groupBy("type_name").agg(
        sort_array(collect_list(when(is_column, column)))["column"].alias("columns"),
        (F.max(size("types")) - 1).alias("depth"),
        F.min("problem").alias("problem"),
        F.min(when(~matches(col("name"), NAME_PATTERN), col("name"))).alias("bad_name"),
    )
    default_table = concat(
        lower(regexp_replace("type_name", CAMEL_CASE_BOUNDARY.pattern, "_")), lit("s")
    )
    table = coalesce(null_if_empty(col("declared_table")), default_table)
    partition_unit = when(
        col("partition_by").isin(*PARTITION_UNITS), col("partition_by")
    ).otherwise("NONE")
    summarised = declarations.join(summaries, "type_name")
    return summarised.withColumn(
        "problem", coalesce("problem", _model_error_message(table))
    ).select(
        "type_name",
        lower(table).alias("table_name"),
        partition_unit.alias("partition_by"),
        when(col("max_uncommitted_rows") > 0, col("max_uncommitted_rows")).alias(
            "max_uncommitted_rows"
        ),
        null_if_empty(col("commit_lag")).alias("commit_lag"),
        "problem",
        *(
            when(col("problem").isNull(), col(name)).alias(name)
            for name in ("depth", "columns")
        ),
    )


def _model_error_message(table: Column) -> Column:
    n_designated = size(array_remove("columns.designated", False))
    column_names = concat(
        "columns.name",
        array_repeat(lit(DEFAULT_TIME_COLUMN), (n_designated == 0).cast("int")),
    )
    return (
        when(
            ~matches(table, NAME_PATTERN),
            format_string("'%s' cannot name a table", table),
        )
        .when(
            col("bad_name").isNotNull(),
            format_string("'%s' cannot name a column", "bad_name"),
        )
        .when(size("columns") == 0, "a model needs at least one column")
        .when(n_designated > 1, "a model has at most one designated timestamp")
        .when(
            size(array_distinct(column_names)) < size(column_names),
            "a column comes twice",
        )
    )
