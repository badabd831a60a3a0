"""Column and storage helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.expressions import let
from tickloom.sources.folders import PersistFn, materialised, scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text() -> Column:
    """Return the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when `doc_id` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative `combine` function.

    The stride doubles on each pass, since appending to an accumulator would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    return let(
        values,
        lambda array: aggregate(sequence(lit(0), _log2(size(array))), array, scan_step),
    )


def _log2(count: Column) -> Column:
    return log2(count + 1).cast("int")


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory`, defaulting to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave half the cores idle. Scans with many files or row groups are not shuffled.

    Only non-empty splits count, based on file footers: a large row group spans several splits but is read by only one.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) >= cores
        or 2 * df.select(spark_partition_id()).distinct().count() > cores
    ):
        return df
    return df.repartition(cores)


def materialize(df: DataFrame, persist: PersistFn = materialised) -> DataFrame:
    """Materialize `df` in the cluster's shared directory and clean up the resulting shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return persist(df)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like `materialize` whose files are deleted when the context exits."""
    with scratch_tables(spark) as persist:
        yield lambda df: materialize(df, persist)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context, since the files are never read again."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
