"""Physical file layout for a model's rows: partitioning, sort order and file sizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tickloom.functions.periods import period_label
from tickloom.model import Model, ModelError
from tickloom.operators.series import get_latest_by_key
from tickloom.session import parallelism

# Partition columns. The leading digit prevents collisions, as model and line column names cannot start with one.
PERIOD = "0_period"
LOAD = "0_load"

# Minimum number of write buckets per period. Longer periods get more, as they may hold more of a load.
_SPLITS_PER_PERIOD = {"YEAR": 8, "MONTH": 8, "DAY": 4, "HOUR": 1}
# The bucket count is scaled by the session's parallelism divided by this value.
_TASKS_PER_MULTIPLE = 8


def partition_period(model: Model) -> Column:
    return period_label(col(model.time_column), model.partition_by)


def add_missing_columns(rows: DataFrame, model: Model, *folder_by: str) -> DataFrame:
    """Validate storage types and select all model columns, filling missing ones with nulls, followed by `folder_by`."""
    input_types = {
        name: data_type for name, data_type in rows.dtypes if name not in folder_by
    }
    if model.time_column not in input_types:
        raise ModelError(
            f"rows for {model.table} need its time column {model.time_column}"
        )
    for name, data_type in input_types.items():
        if data_type != model.field(name).storage_type:
            raise ModelError(
                f"{name}: {model.table} stores {model.field(name).storage_type}, not {data_type}"
            )
    select_exprs = [
        (
            f"`{field.name}`"
            if field.name in input_types
            else f"CAST(NULL AS {field.storage_type}) AS `{field.name}`"
        )
        for field in model.fields
    ]
    return rows.selectExpr(*select_exprs, *(f"`{name}`" for name in folder_by))


def deduplicate_by_upsert_key(
    rows: DataFrame, model: Model, *extra_keys: str
) -> DataFrame:
    """Deduplicate by `extra_keys` plus the model's upsert keys. Return `rows` unchanged if the model has no upsert."""
    if model.upsert is None:
        return rows
    totals = {
        name: F.sum(name).cast(model.field(name).storage_type)
        for name in model.upsert.summed
    }
    order_by = [expr(expression) for expression in model.upsert.order]
    return get_latest_by_key(
        rows, [*extra_keys, *model.upsert.keys], order_by, **totals
    ).select(*rows.columns)


def load_writer(
    rows: DataFrame, model: Model, capped: bool, *folder_by: str
) -> DataFrameWriter:
    """Build the writer for a load, partitioned by `folder_by` and then by period."""
    df = deduplicate_by_upsert_key(
        add_missing_columns(rows, model, *folder_by), model, *folder_by
    ).withColumn(PERIOD, partition_period(model))
    writer = sorted_writer(
        _rebalance_for_write(df, model, *folder_by), model, *folder_by
    )
    if capped and model.max_uncommitted_rows:
        writer = writer.option("maxRecordsPerFile", model.max_uncommitted_rows)
    return writer


def sorted_writer(df: DataFrame, model: Model, *folder_by: str) -> DataFrameWriter:
    """Build a sorted, partitioned Parquet writer for `df`, which must have the `PERIOD` column.

    Sorting by the indexed symbols lets lookups skip pages using their statistics; bloom filters let them skip files.
    """
    sorted_df = df.sortWithinPartitions(
        *folder_by, PERIOD, *model.indexed_columns, model.time_column
    )
    # Use the smallest of ten candidate bloom filter sizes that fits. Otherwise even a one-row file gets a 1 MB filter.
    options = {"parquet.bloom.filter.adaptive.enabled": True}
    for name in model.indexed_columns:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.candidates.number#{name}"] = 10
    return (
        sorted_df.write.format("parquet")
        .partitionBy(*folder_by, PERIOD)
        .options(**options)
    )


def _rebalance_for_write(df: DataFrame, model: Model, *folder_by: str) -> DataFrame:
    """Shuffle each output partition's rows to a few tasks, so not every task writes a small file to every partition.

    AQE then coalesces small shuffle partitions and splits large ones. Bucketing by an indexed symbol confines each of
    its values to a subset of the files. On a cluster, salting by event time spreads even one hot key over many buckets.
    """
    if model.partition_by == "NONE":
        return df.hint("rebalance", *folder_by) if folder_by else df
    bucket_column = next(iter(model.indexed_columns), model.time_column)
    salt_factor = max(parallelism(df.sparkSession) // _TASKS_PER_MULTIPLE, 1)
    bucket = pmod(xxhash64(bucket_column), lit(_SPLITS_PER_PERIOD[model.partition_by]))
    salted_bucket = bucket * salt_factor + pmod(
        F.hash(model.time_column), lit(salt_factor)
    )
    return (
        df.withColumn("#share", salted_bucket)
        .hint("rebalance", *folder_by, PERIOD, "`#share`")
        .drop("#share")
    )
