"""Test approximate, modeling and recommendation jobs against their error bounds and held-out data."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr, lit

from tests.comparing import connect_duckdb, collect_dicts, collect_rows
from tests.helpers import create_lines_df
from tests.odd_tables import UUID
from tickloom import FeedRules, ingest_lines
from tickloom.functions.times import DAY
from tickloom.jobs import JOBS
from tickloom.jobs.sql import with_shared_ctes
from tickloom.operators.advice import recommend_layout, build_recommended_models
from tickloom.operators.parsing import parse_valid_lines
from tickloom.operators.risk import train_risk_model
from tickloom.operators.statistics import estimate_distinct, estimate_frequent_values

HOLDOUT_START = datetime(2024, 1, 5)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return str(request.getfixturevalue(request.param))


def run_reference_query(data_dir, cte_names, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            with_shared_ctes(f"-- uses: {cte_names}\n{query}\n")
        ).fetchall()


def is_within_tolerance(estimate, count):
    return abs(estimate - count) <= max(0.05 * count, 2)


def test_symbol_cardinality_estimates_are_within_tolerance(spark, data_dir):
    query = "SELECT table_name, column_name, count(*), count(DISTINCT text) FROM feed_values WHERE kind = 'symbol'"
    expected = sorted(
        run_reference_query(data_dir, "feed_values", f"{query} GROUP BY ALL")
    )
    actual = collect_rows(JOBS["symbol_cardinality_estimate"](spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        approx[3] >= 1 and is_within_tolerance(approx[3], exact[3])
        for approx, exact in zip(actual, expected)
    )


def test_frequent_symbol_counts_are_within_tolerance(spark, data_dir):
    query = """
        SELECT table_name, column_name, text, sum(count(*)) OVER (PARTITION BY table_name, column_name), count(*)
        FROM feed_values WHERE kind = 'symbol' GROUP BY 1, 2, 3
    """
    exact = {
        row[:4]: row[4] for row in run_reference_query(data_dir, "feed_values", query)
    }
    approx = {
        row[:4]: row[4]
        for row in collect_rows(JOBS["hot_symbol_values"](spark, data_dir))
    }
    assert {
        key for key, count in exact.items() if count >= 0.05 * key[3]
    } <= approx.keys()
    assert all(
        exact[key] >= 0.04 * key[3] and abs(count - exact[key]) <= 0.01 * key[3]
        for key, count in approx.items()
    )


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    value = expr(
        "CASE WHEN id % 20 = 0 THEN '' WHEN id % 26 = 1 THEN 'almost' ELSE string(id) END"
    )
    df = spark.range(1_000_000).select(lit("key").alias("key"), value.alias("value"))
    [(_, _, frequent_value, count)] = collect_rows(
        estimate_frequent_values(df, ["key"], "value", 0.045)
    )
    assert frequent_value == "" and abs(count - 50_000) <= 1000
    assert is_within_tolerance(
        *df.agg(estimate_distinct("value"), count_distinct("value")).first()
    )


def test_arrival_lag_percentiles_are_within_tolerance(spark, data_dir):
    query = """
        SELECT table_name, received_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(event_time)))
        FROM parsed_feed WHERE nanos IS NOT NULL GROUP BY ALL
    """
    actual = collect_rows(JOBS["arrival_lag_percentiles"](spark, data_dir))
    for row, (table, day, lags) in zip(
        actual, sorted(run_reference_query(data_dir, "parsed_feed", query)), strict=True
    ):
        assert row[:4] == (table, day, len(lags), lags[-1])
        for per_mille, estimate in zip((500, 950, 990), row[4:]):
            low, high = (
                lags[-(-len(lags) * (per_mille + rank_error) // 1000) - 1]
                for rank_error in (-5, 5)
            )
            assert low <= estimate <= high


def test_active_user_estimates_are_within_tolerance(spark, data_dir):
    query = "SELECT email, ts::DATE FROM (FROM stored_user_records UNION ALL BY NAME SELECT email, ts FROM stored_users)"
    visits = run_reference_query(
        data_dir, "stored_user_records", f"{query} WHERE email <> ''"
    )
    actual = collect_rows(JOBS["active_users_estimate"](spark, data_dir))
    assert [row[0] for row in actual] == sorted({day for _, day in visits})
    for day, n_rows, daily_users, weekly_users in actual:
        daily_emails = [email for email, visit_date in visits if visit_date == day]
        weekly_emails = {
            email for email, visit_date in visits if 0 <= (day - visit_date).days < 7
        }
        assert (
            n_rows == len(daily_emails)
            and is_within_tolerance(daily_users, len(set(daily_emails)))
            and is_within_tolerance(weekly_users, len(weekly_emails))
        )


def get_valid_temperatures(data_dir):
    clock_skew_filter = "abs(epoch_us(own_ts) - epoch_us(received_at)) <= 604800000000"
    query = f"SELECT device, ts, received_at, temperature FROM temperatures WHERE {clock_skew_filter}"
    return run_reference_query(data_dir, "temperatures", query)


def test_drift_fit_matches_numpy(spark, sample_dir):
    rows = get_valid_temperatures(sample_dir)
    fits = collect_rows(JOBS["device_drift_fit"](spark, str(sample_dir)))
    assert fits
    for device, _, *actual in fits:
        points = [
            ((ts - datetime(2023, 12, 25)) / DAY, value)
            for row_device, ts, _, value in rows
            if row_device == device
        ]
        x, y = np.array(points).T
        design_matrix = np.column_stack(
            [np.ones_like(x), x, np.sin(2 * np.pi * x), np.cos(2 * np.pi * x)]
        )
        (intercept, drift, sin_coef, cos_coef), (rss,), *_ = np.linalg.lstsq(
            design_matrix, y
        )
        assert actual == pytest.approx(
            [intercept, drift, np.hypot(sin_coef, cos_coef), np.sqrt(rss / len(y))]
        )


def test_forecast_covers_every_trained_device(spark, data_dir):
    train_devices = [
        device
        for device, ts, received_at, _ in get_valid_temperatures(data_dir)
        if max(ts, received_at) < HOLDOUT_START
    ]
    expected = {
        (device, train_devices.count(device))
        for device in set(train_devices)
        if train_devices.count(device) >= 30
    }
    actual = collect_rows(JOBS["temperature_forecast"](spark, data_dir))
    assert {(row[0], row[2]) for row in actual} == expected and len(
        {row[:2] for row in actual}
    ) == 72 * len(expected)
    assert np.isfinite([row[3] for row in actual]).all()


def test_forecast_outperforms_mean_baseline_on_holdout(spark, sample_dir):
    rows = get_valid_temperatures(sample_dir)
    forecasts = {
        row[:2]: row[3]
        for row in collect_rows(JOBS["temperature_forecast"](spark, str(sample_dir)))
    }
    train_rows = [
        (device, value)
        for device, ts, received_at, value in rows
        if max(ts, received_at) < HOLDOUT_START
    ]
    means = {
        device: np.mean(
            [value for row_device, value in train_rows if row_device == device]
        )
        for device in dict(train_rows)
    }
    by_hour = (
        ((device, ts.replace(minute=0, second=0, microsecond=0)), value)
        for device, ts, _, value in rows
    )
    errors = np.abs(
        [
            (forecasts[key] - value, means[key[0]] - value)
            for key, value in by_hour
            if key in forecasts
        ]
    )
    assert len(errors) >= 500
    assert errors[:, 0].mean() <= 0.6 * errors[:, 1].mean()


def test_risk_model_scores_every_holdout_reading(spark, data_dir):
    holdout_query = "SELECT DISTINCT reading_id FROM stored_readings WHERE received_at >= '2024-01-05' ORDER BY 1"
    actual = collect_rows(JOBS["alarm_risk_model"](spark, data_dir))
    assert [row[:1] for row in actual] == run_reference_query(
        data_dir, "stored_readings", holdout_query
    )
    assert all(0 <= risk <= 1 for *_, risk in actual)


def test_risk_model_ranks_holdout_alarms_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scored = collect_rows(JOBS["alarm_risk_model"](spark, str(sample_dir)))
    positive_scores, negative_scores = (
        np.array([risk for _, alarm, risk in scored if alarm is label])
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.7

    readings_df = spark.read.parquet(str(sample_dir / "sensor_readings.parquet"))
    flipped_df = readings_df.withColumn(
        "alarm", expr("if(received_at >= '2024-01-05', NOT alarm, alarm)")
    )
    flipped_df.repartition(3).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    rescored = collect_rows(JOBS["alarm_risk_model"](spark, str(tmp_path)))
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scored], abs=1e-9
    )


def test_recommend_layout_selects_narrowest_types(spark):
    # Synthetic lines with one column per type.
    lines = [
        f"t,room=r{n % 20},job=j{n},zone=z a_byte={n % 100},a_short={n}i,an_int={n}000i,a_long={n}0000000000i,"
        f'a_float={n}.5,a_double={n}.123456789,a_char={"AB1t"[n % 4]},a_boolean={"tf"[n % 2]},a_date=1704164645{n:03d},'
        f'a_timestamp={n + 1}t,a_uuid="{UUID}",a_json="e30=",a_binary="/w==",a_string="word" {1704067170 * 10**9}'
        for n in range(200)
    ]
    parsed_df = parse_valid_lines(
        create_lines_df(spark, *lines).withColumn(
            "received", expr("timestamp'2024-01-01'")
        )
    )
    recommendations = {
        row["column_name"]: row
        for row in collect_dicts(recommend_layout(parsed_df, "received"))
    }
    assert all(
        row["column_type"] == name.partition("_")[2]
        for name, row in recommendations.items()
        if "_" in name
    )
    assert [name for name, row in recommendations.items() if row["indexed"]] == ["room"]
    assert "string" in recommendations["job"]["remark"]
    assert (
        recommendations["a_short"]["keep_zero"],
        recommendations["a_float"]["keep_zero"],
    ) == (True, False)
    for row in recommendations.values():
        assert (row["n_misfits"], row["commit_lag"], row["partition_by"]) == (
            0,
            "30s",
            "YEAR",
        )


def test_recommend_layout_derives_commit_options_and_partition_unit_from_feed(spark):
    hour_ago_nanos = (1704067200 - 3600) * 10**9
    lines_df = create_lines_df(
        spark, *[f"late v=1i {hour_ago_nanos}"] * 1800, *["untimed v=1i"] * 10
    )
    parsed_df = parse_valid_lines(
        lines_df.withColumn("received", expr("timestamp'2024-01-01'"))
    )
    recommendations_df = recommend_layout(parsed_df, "received", partition_bytes=2000)
    options_df = recommendations_df.select(
        "table_name", "commit_lag", "max_uncommitted_rows", "partition_by"
    ).distinct()
    assert collect_rows(options_df) == [
        ("late", "3600s", 3600, "HOUR"),
        ("untimed", "1s", 1, "DAY"),
    ]


def test_risk_model_training_converges(spark, sample_dir):
    readings_df = spark.read.parquet(str(sample_dir / "sensor_readings.parquet"))
    *_, previous_loss, final_loss = train_risk_model(
        readings_df, ["temperature", "humidity", "rpm", "battery"], "alarm"
    ).losses
    assert final_loss == pytest.approx(previous_loss, rel=1e-7)


def test_recommended_models_do_not_exceed_predicted_type_mismatches(
    spark, store, odd_dir
):
    recommendations_df = JOBS["layout_advice"](spark, str(odd_dir))
    lines_df = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    _, rejected_df = ingest_lines(
        store,
        lines_df,
        FeedRules(build_recommended_models(recommendations_df)),
        arrival="received_at",
    )
    predicted_counts = {
        (row["table_name"], row["column_name"]): row["n_misfits"]
        for row in collect_dicts(recommendations_df)
    }
    mismatch_counts = collect_rows(
        rejected_df.filter("reason = 'misfit'")
        .groupBy("table_name", "column_name")
        .count()
    )
    assert mismatch_counts and all(
        count <= predicted_counts[table, name] for table, name, count in mismatch_counts
    )


def test_ingest_with_recommended_models_reconciles_counts_with_low_reject_rate(
    spark, sample_dir
):
    ingest_counts = collect_rows(JOBS["lines_ingest_advised"](spark, str(sample_dir)))
    source_counts = run_reference_query(
        sample_dir,
        "parsed_feed",
        "SELECT table_name, count(*) FROM parsed_feed GROUP BY 1",
    )
    assert [
        (table, n_rows + n_rejected) for table, n_rows, n_rejected in ingest_counts
    ] == sorted(source_counts)
    assert all(n_rejected <= 0.05 * n_rows for _, n_rows, n_rejected in ingest_counts)
