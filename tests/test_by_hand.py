"""Tests for the time series jobs, using small inputs and manually calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.comparing import collect_rows
from tests.odd_tables import append_parquet_file
from tickloom.jobs import JOBS

DAY_ONE = date(2023, 12, 25)
DAY_TWO = date(2023, 12, 26)
MINUTE_US = 60_000_000


def make_timestamp(hours, minutes=0):
    return datetime(2023, 12, 25) + timedelta(hours=hours, minutes=minutes)


def make_readings(value_column, *rows):
    return [
        dict(
            zip(("reading_id", "device", "ts", value_column), row),
            received_at=make_timestamp(100),
        )
        for row in rows
    ]


def make_reports(*rows):
    return [
        dict(zip(("report_id", "device", "received_at", "mode", "temp_offset"), row))
        for row in rows
    ]


def make_feed_lines(*rows):
    return [
        dict(zip(("line_id", "sender", "received_at", "line"), row)) for row in rows
    ]


@pytest.fixture
def run(spark, tmp_path, tiny_dir):
    def run_job(job_name, **tables):
        for table_name, rows in tables.items():
            append_parquet_file(tmp_path, tiny_dir, table_name, rows)
        return collect_rows(JOBS[job_name](spark, str(tmp_path)))

    return run_job


def test_gap_fill_uses_readings_outside_time_range(run):
    rows = [
        (1, "a", make_timestamp(-2), 0.0),
        (2, "a", make_timestamp(1), 4.0),
        (2, "a", make_timestamp(1), 4.0),
        (3, "a", make_timestamp(1, 59), 8.0),
    ]
    rows += [
        (4, "a", make_timestamp(2), math.nan),
        (5, "a", make_timestamp(3), 10.0),
        (6, "", make_timestamp(3), 1.0),
    ]
    hourly_rows = run(
        "hourly_gap_fill", sensor_readings=make_readings("temperature", *rows)
    )
    assert [row[1] for row in hourly_rows] == [
        make_timestamp(hour) for hour in range(336)
    ]
    assert [row[2:] for row in hourly_rows[:5]] == [
        (None, 0, 4),
        (6, 6, 6),
        (None, 6, 8),
        (10, 10, 10),
        (None, 10, None),
    ]


def test_time_weights_are_capped_and_split_at_midnight(run):
    rows = [
        (1, "a", make_timestamp(20), 10.0),
        (2, "a", make_timestamp(23, 30), 99.0),
        (3, "a", make_timestamp(23, 30), 40.0),
        (4, "a", make_timestamp(24, 15), 20.0),
    ]
    assert run(
        "time_weighted_temperature", sensor_readings=make_readings("temperature", *rows)
    ) == [
        ("a", DAY_ONE, 90 * MINUTE_US, (60 * 10 + 30 * 40) / 90),
        ("a", DAY_TWO, 75 * MINUTE_US, (15 * 40 + 60 * 20) / 75),
    ]


def test_counter_increase_handles_day_boundaries_and_resets(run):
    rows = [
        (1, "a", make_timestamp(1), 100),
        (2, "a", make_timestamp(2), 130),
        (2, "a", make_timestamp(2), 130),
        (3, "a", make_timestamp(25), 150),
    ]
    rows += [
        (4, "a", make_timestamp(26), 7),
        (5, "a", make_timestamp(26), 9),
        (6, "a", None, 999),
        (7, "a", make_timestamp(27), -1),
    ]
    assert run("counter_increase", sensor_readings=make_readings("pulses", *rows)) == [
        ("a", DAY_ONE, 2, 0, 30),
        ("a", DAY_TWO, 3, 1, 20 + 7 + 2),
    ]


def test_episodes_skip_empty_modes_and_allow_zero_duration(run):
    rows = [
        (1, "a", make_timestamp(1), "idle"),
        (2, "a", make_timestamp(2), ""),
        (3, "a", make_timestamp(3), "idle"),
    ]
    rows += [(5, "a", make_timestamp(4), "idle"), (4, "a", make_timestamp(4), "Idle")]
    assert run("mode_episodes", status_reports=make_reports(*rows)) == [
        ("a", 1, "idle", make_timestamp(1), make_timestamp(4), 2),
        ("a", 2, "Idle", make_timestamp(4), make_timestamp(4), 1),
        ("a", 3, "idle", make_timestamp(4), None, 1),
    ]


def test_asof_join_uses_latest_status_at_or_before_reading(run):
    statuses = make_reports(
        (8, "a", make_timestamp(2), "idle", 1.0), (9, "a", make_timestamp(2), "", 0.5)
    )
    statuses += make_reports(
        (7, "a", make_timestamp(50), "fault"), (6, "", make_timestamp(0))
    )
    rows = [
        (1, "a", make_timestamp(1), 20.0),
        (2, "a", make_timestamp(2), 20.0),
        (3, "a", None, 20.0),
        (4, "", make_timestamp(9), None),
    ]
    assert run(
        "readings_asof_status",
        sensor_readings=make_readings("temperature", *rows),
        status_reports=statuses,
    ) == [
        (1, make_timestamp(1), None, None, 20.0),
        (2, make_timestamp(2), 9, None, 20.5),
        (3, make_timestamp(100), 7, "fault", 20.0),
        (4, make_timestamp(9), None, None, None),
    ]


def test_feed_health_counts_resends_across_days(run):
    midnight_line = "t v=1i 1703462400000000000"
    rows = [
        (1, "s", make_timestamp(0, 4), midnight_line),
        (2, "s", make_timestamp(0, 5), midnight_line),
        (3, "s", make_timestamp(1), "T v=é"),
        (4, "s", make_timestamp(2), "!"),
    ]
    rows += [(5, "s", make_timestamp(24), "!"), (6, "other", make_timestamp(3), "!")]
    assert run("feed_health", feed_lines=make_feed_lines(*rows)) == [
        ("other", DAY_ONE, 1, 2, 1, 0, 0, 0, 0),
        ("s", DAY_ONE, 4, 27 + 27 + 7 + 2, 1, 1, 1, 1, 1),
        ("s", DAY_TWO, 1, 2, 1, 0, 0, 0, 1),
    ]


def test_dropped_resend_extends_deduplication_window(run):
    rows = [
        (1, "s", make_timestamp(0), "x"),
        (2, "s", make_timestamp(1), "x"),
        (3, "s", make_timestamp(2), "x"),
        (4, "s", make_timestamp(3, 1), "x"),
    ]
    rows += [
        (5, "other", make_timestamp(0), "x"),
        (7, "s", make_timestamp(0), "X"),
        (6, "s", make_timestamp(0), "X"),
    ]
    assert [
        row[0] for row in run("stream_drop_resends", feed_lines=make_feed_lines(*rows))
    ] == [1, 4, 5, 6]
