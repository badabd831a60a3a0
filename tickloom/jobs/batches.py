"""Jobs for declared record types and mixed-type batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count

from tickloom.jobs.delivery import InputDataset, union_all
from tickloom.operators.batches import (
    summarise_batch_validation,
    bind_records,
    check_records,
)
from tickloom.operators.record_types import resolve_record_types
from tickloom.operators.type_checks import check_record_types, valid_models
from tickloom.plans.routing import create_declared_tables, export_batches, route_batches
from tickloom.sources.store import Store
from tickloom.sources.table import Table


def model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each declared record type, including embedded types at any depth, and resolve its table."""
    types_df = check_record_types(InputDataset(spark, data_dir).read("record_types"))
    is_valid = col("problem").isNull().alias("valid")
    n_columns = array_size("columns").alias("n_columns")
    return types_df.select(
        "type_name", "table_name", is_valid, n_columns, "depth", "problem"
    )


def declared_tables_create(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Create tables for valid record types, quarantine invalid types, and return the tables' columns."""
    dataset = InputDataset(spark, data_dir, store)
    types_df = check_record_types(dataset.read("record_types"))
    tables = create_declared_tables(dataset.store, valid_models(types_df))
    invalid_df = types_df.filter("problem IS NOT NULL").select("type_name", "problem")
    dataset.store.quarantine("record_types").append(invalid_df, dataset.load())
    return dataset.store.describe(table.name for table in tables)


def mixed_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch can be written and, if not, which record and field failed validation."""
    dataset = InputDataset(spark, data_dir)
    record_types = resolve_record_types(dataset.read("record_types"))
    return summarise_batch_validation(
        check_records(bind_records(dataset.read_spread("batch_records"), record_types))
    )


def mixed_batch_route(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Route records from valid batches to their tables, and count rows and non-null values per table and day."""
    dataset = InputDataset(spark, data_dir, store)
    record_types = resolve_record_types(dataset.read("record_types"))
    tables = route_batches(
        dataset.store,
        dataset.read_spread("batch_records"),
        record_types,
        dataset.load(),
    )
    counts_df = union_all(
        spark,
        map(_count_non_null_values, tables),
        "table_name string, day date, n_values int",
    )
    return counts_df.groupBy("table_name", "day").agg(
        count("*").alias("n_rows"), F.sum("n_values").alias("n_values")
    )


def _count_non_null_values(table: Table) -> DataFrame:
    non_null_exprs = (
        f"int(`{field.name}` IS NOT NULL)"
        for field in table.model.fields
        if not field.designated
    )
    return table.read().selectExpr(
        f"'{table.name}' AS table_name",
        f"to_date(`{table.model.time_column}`) AS day",
        f"{' + '.join(['0', *non_null_exprs])} AS n_values",
    )


def mixed_batch_export(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Export valid batches as line protocol files, writing each batch as one contiguous message."""
    dataset = InputDataset(spark, data_dir, store)
    record_types = resolve_record_types(dataset.read("record_types"))
    return export_batches(
        dataset.store,
        dataset.read_spread("batch_records"),
        record_types,
        dataset.load(),
    ).accepted
