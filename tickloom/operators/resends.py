"""Deduplicate lines that a sender resends because writes are never acknowledged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, struct, unix_micros

from tickloom.functions.times import to_micros, micros_between, time_bucket


def group_occurrences(
    lines_df: DataFrame, dedup_window: timedelta, state_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate lines to one row per `sender`, line text and time bucket of length `dedup_window`.

    Every line in a bucket except its `first` is a resend, so any number of duplicates collapses before the shuffle.
    Whether the first is also a resend depends on `seen_before`, the `last_seen` of the previous bucket.

    Args:
        lines_df: Rows with `line_id`, `received_at`, `sender` and `line`.
        state_df: The output of `get_recent_occurrences` for previously received lines.
    """
    received_at = col("received_at").cast("timestamp")
    occurrences_df = lines_df.groupBy(
        "sender", "line", time_bucket(received_at, dedup_window).alias("interval")
    ).agg(
        F.min(struct(received_at.alias("received_at"), "line_id")).alias("first"),
        F.max(received_at).alias("last_seen"),
    )
    if state_df is not None:
        occurrences_df = occurrences_df.unionByName(state_df, allowMissingColumns=True)
    window_spec = Window.partitionBy("sender", "line").orderBy(
        asc_nulls_first("interval")
    )
    return occurrences_df.withColumns(
        {
            "seen_before": lag("last_seen").over(window_spec),
            "is_last": lead("last_seen").over(window_spec).isNull(),
        }
    )


def deduplicate_resends(
    occurrences_df: DataFrame, dedup_window: timedelta
) -> DataFrame:
    """Return the lines whose sender had not sent the same text within the preceding `dedup_window`."""
    is_resend = micros_between(
        col("seen_before"), col("first.received_at")
    ) <= to_micros(dedup_window)
    deduplicated_df = occurrences_df.filter(
        col("first").isNotNull() & ~is_resend.eqNullSafe(True)
    )
    return deduplicated_df.select(
        "first.line_id", "sender", "first.received_at", "line"
    )


def get_recent_occurrences(
    occurrences_df: DataFrame, dedup_window: timedelta
) -> DataFrame:
    """Return the deduplication state for later batches: lines last seen within `dedup_window` of the latest line."""
    latest_micros = occurrences_df.select(F.max(unix_micros("last_seen"))).scalar()
    is_recent = unix_micros("last_seen") >= latest_micros - to_micros(dedup_window)
    return occurrences_df.filter(col("is_last") & is_recent).select(
        "sender", "line", "last_seen"
    )
