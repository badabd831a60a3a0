"""Model-driven loading, export and analysis of time series on Spark."""

from tickloom.model import Codec, Field, Model, ModelError, Upsert, column, embedded
from tickloom.operators.encoding import encode_records, encode_rows
from tickloom.operators.parsing import parse_lines
from tickloom.operators.record_types import resolve_record_types
from tickloom.operators.records import (
    conform_to_model,
    designate_timestamp,
    flatten_records,
    nest_records,
    screen_rows,
    select_model_columns,
    suppress_zeros,
    to_stored_form,
)
from tickloom.operators.type_checks import check_record_types, valid_models
from tickloom.operators.validation import ValidationError
from tickloom.plans.append import (
    append_batch,
    append_records,
    append_rows,
    append_text_rows,
)
from tickloom.plans.export import export_records, export_table, forward_by_table
from tickloom.plans.ingest import (
    FeedRules,
    ingest_lines,
    replay_quarantine,
    screen_lines,
)
from tickloom.plans.lookup import (
    latest_rows,
    query_records,
    read_records,
    symbol_lookup,
)
from tickloom.plans.merge import merge_rows, upsert_rows
from tickloom.plans.repair import erase_rows, reconcile, repair_clock_faults
from tickloom.plans.retention import compact, expire_partitions, read_archive
from tickloom.plans.routing import create_declared_tables, export_batches, route_batches
from tickloom.session import build_session, configure
from tickloom.sources.line_files import read_line_files
from tickloom.sources.store import Store
from tickloom.sources.table import Table
from tickloom.streaming.feeds import (
    stream_batches,
    stream_export,
    stream_line_folder,
    stream_lines,
    stream_records,
)

__all__ = [
    "Codec",
    "FeedRules",
    "Field",
    "Model",
    "ModelError",
    "Store",
    "Table",
    "Upsert",
    "ValidationError",
    "append_batch",
    "append_records",
    "append_rows",
    "append_text_rows",
    "build_session",
    "check_record_types",
    "column",
    "compact",
    "configure",
    "conform_to_model",
    "create_declared_tables",
    "designate_timestamp",
    "embedded",
    "encode_records",
    "encode_rows",
    "erase_rows",
    "expire_partitions",
    "export_batches",
    "export_records",
    "export_table",
    "flatten_records",
    "forward_by_table",
    "ingest_lines",
    "latest_rows",
    "merge_rows",
    "nest_records",
    "parse_lines",
    "query_records",
    "read_archive",
    "read_line_files",
    "read_records",
    "reconcile",
    "repair_clock_faults",
    "replay_quarantine",
    "resolve_record_types",
    "route_batches",
    "screen_lines",
    "screen_rows",
    "select_model_columns",
    "stream_batches",
    "stream_export",
    "stream_line_folder",
    "stream_lines",
    "stream_records",
    "suppress_zeros",
    "symbol_lookup",
    "to_stored_form",
    "upsert_rows",
    "valid_models",
]
