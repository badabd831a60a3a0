"""Repair stored data: delete rows, correct timestamps and backfill missing rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.times import to_micros, micros_between
from tickloom.operators.statistics import exact_percentile
from tickloom.sources.folders import scratch_tables, unique_name
from tickloom.sources.store import Store
from tickloom.sources.table import Table


def erase_rows(table: Table, keys_df: DataFrame) -> list[str]:
    """Delete rows that match `keys_df` on all of its columns, then vacuum the table.

    Only partitions with matching rows are rewritten, and they are replaced atomically. Returns the folders of deleted
    rows that `Table.vacuum` leaves for their owner to remove. The data is not fully erased until those are removed.
    """
    table.catch_up()
    with scratch_tables(table.spark) as materialise:
        keys_df = materialise(keys_df.distinct())
        if affected_partitions := table.partitions_of(
            table.scan().join(keys_df, keys_df.columns, "semi")
        ):
            table.append(
                table.read_partitions(affected_partitions).join(
                    keys_df, keys_df.columns, "anti"
                ),
                replacing=affected_partitions,
            )
    return table.vacuum()


def repair_clock_faults(
    table: Table, key: str, clock: str, arrival: str, max_lag: timedelta
) -> None:
    """Set the event time to `arrival` minus the median lag where `clock` and `arrival` differ by more than `max_lag`.

    The median lag is the lower median over rows with the same `key` and a valid clock, or 0 if there are none or the
    key is null. The `clock` column retains the sender's timestamp, which distinguishes repaired rows from faulty ones
    and makes the repair idempotent. Only partitions containing faulty rows are rewritten.
    """
    table.catch_up()
    time_column = table.model.time_column
    lag = micros_between(col(clock), col(arrival))
    is_valid = F.abs(lag) <= to_micros(max_lag)
    needs_repair = ~is_valid & (col(time_column) == col(clock))
    if not (
        affected_partitions := table.partitions_of(table.scan().filter(needs_repair))
    ):
        return
    df = table.read_partitions(affected_partitions)
    with scratch_tables(table.spark) as materialise:
        valid_df = (
            table.read()
            .filter(is_valid)
            .join(
                materialise(df.filter(needs_repair).select(key).distinct()), key, "semi"
            )
        )
        median_lag_df = materialise(
            exact_percentile(
                materialise(valid_df.select(key, lag.alias("#lag"))), [key], "#lag", 50
            )
        )
        corrected_time = timestamp_micros(
            unix_micros(arrival) - coalesce("#lag", lit(0))
        )
        repaired_df = df.join(median_lag_df, key, "left").withColumn(
            time_column, when(needs_repair, corrected_time).otherwise(col(time_column))
        )
        table.append(repaired_df.drop("#lag"), replacing=affected_partitions)


def reconcile(
    store: Store,
    table: Table,
    log_df: DataFrame,
    keys: Sequence[str],
    load: str | None = None,
) -> DataFrame:
    """Compare the table with a sender's log, given in the storage schema, and append each missing row once.

    Returns the logged `keys` that were missing or duplicated in the table, with their row count as `n_before`. These
    findings are saved first, so retrying a named `load`, even after an interruption, returns the same result and
    appends no duplicates.
    """
    table.catch_up()
    load = load or unique_name()
    occurrences_df = log_df.select(*keys, lit(0).alias("#held")).union(
        table.read().select(*keys, lit(1))
    )
    counts_df = occurrences_df.groupBy(*keys).agg(
        F.sum("#held").alias("n_before"), F.min("#held").alias("#least")
    )
    mismatches_df = counts_df.filter(
        (col("#least") == 0) & (col("n_before") != 1)
    ).drop("#least")
    findings_df = store.row_log(f"{table.name}_findings").append(mismatches_df, load)
    # Another run may have written some of the missing rows since the findings were saved.
    missing_df = findings_df.filter("n_before = 0").join(
        table.read(), list(keys), "anti"
    )
    table.append(
        log_df.join(missing_df, list(keys), "semi").dropDuplicates(list(keys)), load
    )
    return findings_df
