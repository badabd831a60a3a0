"""Query stored tables as flat rows or nested records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tickloom.model import Model, ModelError
from tickloom.operators.records import nest_records, screen_rows, select_model_columns
from tickloom.operators.validation import is_quarantining
from tickloom.sources.layout import LOAD, PERIOD, deduplicate_by_upsert_key
from tickloom.sources.store import Store
from tickloom.sources.table import Table


def read_records(
    store: Store,
    model: Model,
    start: datetime | None = None,
    end: datetime | None = None,
    fill_zeros: bool = False,
    *,
    on_error: Literal["fail", "quarantine"] = "fail",
    load: str | None = None,
) -> DataFrame:
    """Read rows with an event time in [start, end) from the model's table as nested records.

    Args:
        on_error: How to handle a row whose read hook fails or whose JSON does not match its schema. `fail` fails the
            job that reads it. `quarantine` writes the entire row, with `failed_columns`, to `<table>_unreadable`.
    """
    table = store.table(model.table)
    df = table.read(start, end)
    if not is_quarantining(on_error):
        return nest_records(select_model_columns(df, model), model, fill_zeros)
    records_df, unreadable_df = screen_rows(df, model, fill_zeros)
    store.quarantine(f"{table.name}_unreadable").append(unreadable_df, load)
    return records_df


def query_records(
    store: Store,
    statement: str,
    model: Model,
    args: dict[str, Any] | list[Any] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Run `Store.sql` and map the result's columns, by position, into records of `model`."""
    return nest_records(store.sql(statement, args, start, end), model)


def symbol_lookup(table: Table, /, **filters: str) -> DataFrame:
    """Return rows whose symbol columns equal the given values. The predicates are pushed down to the Parquet reader."""
    df = table.read()
    for name, value in filters.items():
        if table.model.field(name).type != "symbol":
            raise ModelError(f"{name} is not a symbol of {table.name}")
        df = df.filter(col(name) == value)
    return df


def latest_rows(
    table: Table, count: int = 1, where: Column | None = None, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `count` rows matching `where`, breaking timestamp ties by the `ties` columns, descending.

    Scans the most recent periods first, expanding the range only until enough rows are found.
    """
    condition = lit(True) if where is None else where
    sort_order = map(desc, [table.model.time_column, *ties])
    matching_df = table.read().filter(condition)
    periods = sorted(
        {partition.period for partition in table.partitions()}, reverse=True
    )
    # With mixed partition units, label order does not reflect event time order.
    n_periods = (
        1
        if len(set(map(len, periods))) == 1 and not table.has_moving_keys
        else len(periods)
    )
    while n_periods < len(periods):
        scanned_df = (
            table.scan()
            .filter(col(PERIOD) >= periods[n_periods - 1])
            .drop(PERIOD, LOAD)
        )
        recent_df = deduplicate_by_upsert_key(scanned_df, table.model).filter(condition)
        if recent_df.limit(count).count() == count:
            matching_df = recent_df
            break
        n_periods *= 4
    return matching_df.orderBy(*sort_order).limit(count)
