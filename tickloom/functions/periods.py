"""Time partition labels: `all`, `2024`, `2024-01`, `2024-01-03` or `2024-01-03-09`.

A period's label is a prefix of its subperiods' labels, and labels of the same granularity sort chronologically.
This allows partition pruning by label alone, even when a table has partitions of mixed granularity.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_format, greatest, least, lit

from tickloom.functions.times import as_utc, time_literal

ALL_TIME = "all"
_FORMATS = {
    "YEAR": "yyyy",
    "MONTH": "yyyy-MM",
    "DAY": "yyyy-MM-dd",
    "HOUR": "yyyy-MM-dd-HH",
}


def period_label(timestamp: Column, unit: str) -> Column:
    """Return the partition label for `timestamp`, clamped to the years 1 to 9999."""
    if unit == "NONE":
        return lit(ALL_TIME)
    clamped = least(
        greatest(timestamp, time_literal(datetime.min)), time_literal(datetime.max)
    )
    return date_format(clamped, _FORMATS[unit])


def has_unit(label: str, unit: str) -> bool:
    return len(label) == len(_FORMATS.get(unit, ALL_TIME))


def hour_label(dt: datetime) -> str:
    return as_utc(dt).isoformat(sep="-", timespec="hours")


def enclosing_labels(label: str) -> set[str]:
    """Return `label` and the labels of all coarser periods that contain it."""
    return {ALL_TIME, *(label[: len(pattern)] for pattern in _FORMATS.values())}


def find_overlapping_labels(labels: set[str], other_labels: set[str]) -> set[str]:
    """Return the subset of `labels` whose periods overlap any period in `other_labels`."""
    other_ancestors = set().union(*map(enclosing_labels, other_labels))
    return {
        label
        for label in labels
        if label in other_ancestors or enclosing_labels(label) & other_labels
    }


def ends_by(label: str, cutoff: datetime) -> bool:
    """Return whether the entire period is before `cutoff`."""
    return label != ALL_TIME and label < hour_label(cutoff)[: len(label)]


def starts_before(label: str, cutoff: datetime) -> bool:
    """Return whether the period starts before `cutoff`."""
    return label == ALL_TIME or label <= hour_label(cutoff - timedelta(microseconds=1))


def overlaps_range(
    label: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Build a predicate for periods overlapping [start, end) that is simple enough to push down to a metastore."""
    condition = lit(True)
    if start is not None:
        start_label = hour_label(start)
        condition &= (label >= start_label) | label.isin(
            sorted(enclosing_labels(start_label))
        )
    if end is not None:
        condition &= (label <= hour_label(end - timedelta(microseconds=1))) | (
            label == ALL_TIME
        )
    return condition
