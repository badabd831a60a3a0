"""Ingest a raw multi-table feed of lines, creating tables and evolving their schemas as needed."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tickloom.model import DEFAULT_TIME_COLUMN, Field, Model, ModelError, column
from tickloom.operators.inference import (
    KINDS,
    MAX_COLUMNS,
    TableFields,
    classify_lines,
    explain_rejections,
    first_conflict,
    summarise_columns,
)
from tickloom.operators.parsing import parse_with_fast_path, to_typed_rows
from tickloom.operators.records import ARRIVAL, arrival_time
from tickloom.plans.append import prepare_table
from tickloom.session import collect_bounded, persisted, run_concurrently
from tickloom.sources.folders import staged_by
from tickloom.sources.store import Store
from tickloom.sources.table import Table, append_to_tables

LINE_QUARANTINE = "lines"
# Columns added to quarantined lines. They are dropped when those lines are replayed.
_REJECTION_COLUMNS = ("reason", "table_name", "column_name")
_TABLE = "#table"


@dataclass(frozen=True)
class FeedRules:
    """Configuration for which tables of a feed to ingest, and how. Well-formed lines for other tables are skipped.

    Attributes:
        models: Models of the declared tables.
        widen: Add columns that are missing from a model instead of dropping their values.
        infer: Also ingest undeclared tables, inferring types from their tokens. Either True for all, or table names.
        skip: Undeclared tables to exclude regardless of `infer`.
        partition_by: The partition unit of new undeclared tables.
        carried: Pass-through feed columns, such as a line ID, to store with each row of a declared table. Cannot be
            combined with `widen`.
    """

    models: Sequence[Model] = ()
    widen: bool = False
    infer: bool | Collection[str] = False
    skip: Collection[str] = ()
    partition_by: str = "DAY"
    carried: Sequence[Field] = ()

    def __post_init__(self) -> None:
        if len({model.table for model in self.models}) < len(self.models):
            raise ModelError("a feed takes one model per table")
        if self.carried and self.widen:
            raise ModelError(
                "a table that widens cannot carry columns of the feed, as a line could name them"
            )

    def model_of(self, table: str) -> Model | None:
        return next((model for model in self.models if model.table == table), None)

    def carried_by(self, table: str) -> Sequence[Field]:
        return self.carried if self.model_of(table) else ()

    def is_open(self, table: str) -> bool:
        """Return whether the table accepts undeclared columns."""
        return self._openness().get(table, self.infer is True)

    def is_open_column(self) -> Column:
        """Return a column expression that evaluates `is_open` for each parsed line's table."""
        open_by_default = self.infer is True
        exceptions = [
            table
            for table, is_open in self._openness().items()
            if is_open != open_by_default
        ]
        return col("table_name").isin(exceptions) != open_by_default

    def _openness(self) -> dict[str, bool]:
        inferred = () if isinstance(self.infer, bool) else self.infer
        return {
            **{table.lower(): True for table in inferred},
            **{table.lower(): False for table in self.skip},
            **{model.table: self.widen for model in self.models},
        }


INFER_ALL = FeedRules(infer=True)


class IngestResult(NamedTuple):
    """The tables that a feed was loaded into, and its quarantined lines."""

    tables: list[Table]
    rejected: DataFrame


class _TargetTable(NamedTuple):
    """A target table, the model used to parse its lines, and the mapping from input to stored column names."""

    table: Table
    model: Model
    places: dict[str, str]


def ingest_lines(
    store: Store,
    lines: DataFrame,
    rules: FeedRules = INFER_ALL,
    *,
    arrival: Column | str | None = None,
    arrival_order: Sequence[str] = ("line",),
    load: str | None = None,
    capped: bool = False,
) -> IngestResult:
    """Parse the `line` column into typed rows and append them to their target tables.

    The feed is parsed once, and staged if it has several tables. Undeclared tables with the same schema share a write,
    and each write reads only its own lines. Rejected lines are written unchanged to the `lines` quarantine, along with
    `reason`, `table_name` and `column_name`. If the input has a `complete` column, lines where it is false are
    rejected as `unfinished`.

    Args:
        arrival: The event time for lines without a timestamp. Defaults to the current time.
        arrival_order: The columns that order lines by arrival. The earliest line determines a new column's type.
        capped: Limit the rows per file to the table's `max_uncommitted_rows`.
    """
    lines = lines.drop(*_REJECTION_COLUMNS)
    declared, inferred = _known_columns(store, rules)
    # Stage the raw text alongside the tokens only for lines that could still be rejected.
    raw_line = expr(
        "CASE WHEN table_name IS NULL OR misfit IS NOT NULL OR signature != '' THEN line END"
    )
    classified = _classify(lines, rules, declared).withColumns(
        {ARRIVAL: arrival_time(arrival), "line": raw_line}
    )
    with _stage_by_table(classified.drop("symbols"), rules) as (
        all_lines,
        feed_tables,
        read_table_lines,
    ):
        if any(map(rules.is_open, feed_tables)):
            inferred = _add_inferred_columns(all_lines, inferred, arrival_order)
        # Save schemas before writing any rows, so a retried load handles its lines the same way.
        table_names = sorted({*feed_tables, *(model.table for model in rules.models)})
        targets = {
            name: _prepare_target(
                store, _build_table_model(name, rules, declared, inferred), rules
            )
            for name in table_names
        }
        write_groups = defaultdict(list)
        for name in sorted(feed_tables):
            write_groups[
                name if name in declared else targets[name].table.model.anonymous()
            ].append(targets[name])

        def append_group(group: list[_TargetTable]) -> None:
            tables, (_, model, column_mapping) = [
                target.table for target in group
            ], group[0]
            group_df = read_table_lines([table.name for table in tables]).filter(
                "misfit IS NULL"
            )
            if rules.is_open(model.table):
                group_df = group_df.filter(
                    first_conflict(
                        {table.name: inferred.get(table.name, []) for table in tables}
                    ).isNull()
                )
            passthrough_columns = {
                field.name: col(field.source) for field in rules.carried_by(model.table)
            }
            passthrough_columns[_TABLE] = col("table_name")
            typed_df = to_typed_rows(
                group_df,
                model,
                col(ARRIVAL),
                rules.model_of(model.table),
                passthrough_columns,
            )
            renamed_df = typed_df.toDF(
                *(column_mapping.get(name, name) for name in typed_df.columns)
            )
            append_to_tables(tables, renamed_df, _TABLE, load, capped)

        write_quarantine = partial(
            _quarantine_rejected_lines, store, all_lines, lines.columns, inferred, load
        )
        rejected_df, *_ = run_concurrently(
            store.spark,
            [
                write_quarantine,
                *(partial(append_group, group) for group in write_groups.values()),
            ],
        )
        return IngestResult([target.table for target in targets.values()], rejected_df)


def replay_quarantine(
    store: Store, rules: FeedRules, *, arrival: Column | str | None = None
) -> None:
    """Reprocess the declared tables' quarantined lines using the corrected models in `rules`.

    Columns whose type has been widened keep their stored values. Lines that are now valid leave the quarantine, and
    all others stay. Each line ends up in exactly one place, even if the replay is interrupted or rerun.
    """
    quarantine = store.quarantine(LINE_QUARANTINE)

    def replay(lines: DataFrame, load: str) -> None:
        for model in rules.models:
            store.create_table(model).widen_columns(model.fields)
        is_declared = (
            col("table_name")
            .isin([model.table for model in rules.models])
            .eqNullSafe(True)
        )
        quarantine.append(lines.filter(~is_declared), f"{load}-others")
        ingest_lines(
            store, lines.filter(is_declared), rules, arrival=arrival, load=load
        )

    quarantine.drain(replay)


def screen_lines(
    store: Store,
    lines: DataFrame,
    rules: FeedRules = INFER_ALL,
    *,
    arrival_order: Sequence[str] = ("line",),
    load: str | None = None,
) -> DataFrame:
    """Quarantine and return the lines that `ingest_lines` would reject, without modifying any table."""
    lines = lines.drop(*_REJECTION_COLUMNS)
    declared, inferred = _known_columns(store, rules)
    with persisted(
        _classify(lines, rules, declared).drop("names", "symbols", "tokens", "nanos")
    ) as classified:
        inferred = _add_inferred_columns(classified, inferred, arrival_order)
        return _quarantine_rejected_lines(
            store, classified, lines.columns, inferred, load
        )


@contextmanager
def _stage_by_table(
    classified: DataFrame, rules: FeedRules
) -> Iterator[tuple[DataFrame, set[str], Callable[[list[str]], DataFrame]]]:
    """Yield all lines, the target table names, and a function that reads the lines for given tables.

    A single table with a fixed schema is cached instead of staged.
    """
    if len(rules.models) == 1 and not rules.infer and not rules.widen:
        with persisted(classified):
            yield classified, {rules.models[0].table}, lambda names: classified.filter(
                col("table_name").isin(names)
            )
    else:
        with staged_by(classified, "table_name") as staged:
            yield staged.rows, set(staged.keys()), staged.only


def _known_columns(store: Store, rules: FeedRules) -> tuple[TableFields, TableFields]:
    """Return the known columns as (declared, inferred).

    Values must be valid for a declared column's type, and must match an inferred column's token kind.
    """
    declared: TableFields = {model.table: list(model.fields) for model in rules.models}
    inferred: TableFields = {}
    for table in filter(rules.is_open, store.table_names()):
        known_names = {
            DEFAULT_TIME_COLUMN,
            *(field.name for field in declared.get(table, [])),
        }
        for field in store.table(table).model.fields:
            if field.name not in known_names:
                is_inferable = field.type in KINDS and not field.designated
                (inferred if is_inferable else declared).setdefault(table, []).append(
                    field
                )
    return declared, inferred


def _classify(lines: DataFrame, rules: FeedRules, declared: TableFields) -> DataFrame:
    table = col("table_name")
    parsed_df = parse_with_fast_path(lines, rules.models)
    is_open = rules.is_open_column()
    if "complete" in lines.columns:
        parsed_df = parsed_df.withColumn("table_name", when(col("complete"), table))
    return classify_lines(
        parsed_df.filter(table.isNull() | is_open | table.isin(list(declared))),
        declared,
        is_open,
    )


def _add_inferred_columns(
    classified: DataFrame, inferred: TableFields, arrival_order: Sequence[str]
) -> TableFields:
    summary_df = summarise_columns(classified, arrival_order).select(
        "table_name", "column_name", "column_type"
    )
    observed_columns = collect_bounded(summary_df, MAX_COLUMNS, "columns")
    known_columns = {
        (table, field.name) for table, fields in inferred.items() for field in fields
    }
    merged_fields = {table: list(fields) for table, fields in inferred.items()}
    for table, name, column_type in sorted(
        observed_columns, key=lambda row: (row.column_type != "symbol", row.column_name)
    ):
        if name != DEFAULT_TIME_COLUMN and (table, name) not in known_columns:
            merged_fields.setdefault(table, []).append(
                column(name, column_type, keep_zero=True)
            )
    return merged_fields


def _build_table_model(
    table: str, rules: FeedRules, declared: TableFields, inferred: TableFields
) -> Model:
    fields = (*declared.get(table, []), *inferred.get(table, []))
    if model := rules.model_of(table):
        return replace(model, fields=fields)
    fields = fields or (column(DEFAULT_TIME_COLUMN, "timestamp", designated=True),)
    return Model(table, fields, table, rules.partition_by)


def _prepare_target(store: Store, model: Model, rules: FeedRules) -> _TargetTable:
    table, [column_mapping] = prepare_table(
        store, model.extended(rules.carried_by(model.table))
    )
    return _TargetTable(table, model, column_mapping)


def _quarantine_rejected_lines(
    store: Store,
    classified: DataFrame,
    given: list[str],
    inferred: TableFields,
    load: str | None,
) -> DataFrame:
    rejected_df = explain_rejections(classified, inferred).select(
        *given, *_REJECTION_COLUMNS
    )
    if "complete" in given:
        rejected_df = rejected_df.withColumn(
            "reason", when(col("complete"), col("reason")).otherwise("unfinished")
        )
    return store.quarantine(LINE_QUARANTINE).append(rejected_df, load)
