"""Test the query plan properties that keep jobs fast on large inputs."""

import re

import pytest

from tests.helpers import get_query_plan
from tickloom import encode_records, parse_lines, to_stored_form
from tickloom.functions.times import EPOCH
from tickloom.jobs import JOBS
from tickloom.jobs.delivery import InputDataset, split_by_arrival
from tickloom.jobs.models import READING
from tickloom.session import spread

ORDERED_JOBS = [
    "commit_lag_audit",
    "counter_increase",
    "time_weighted_temperature",
    "mode_episodes",
    "readings_asof_status",
    "rolling_outliers",
    "spool_split_records",
    "request_rollup",
]


@pytest.fixture
def delivery(spark, tiny_dir):
    return InputDataset(spark, str(tiny_dir))


def test_conversions_avoid_shuffles_and_python_udfs(delivery):
    readings_df = delivery.read("sensor_readings")
    parsed_df = parse_lines(delivery.read("feed_lines"))
    converted_dfs = [
        to_stored_form(readings_df, READING),
        *encode_records(readings_df, READING),
        parsed_df,
    ]
    for df in converted_dfs:
        assert not re.search("Exchange|Python|Arrow", get_query_plan(df))


def test_filter_on_parsed_lines_does_not_reparse(delivery):
    parsed_df = parse_lines(delivery.read("feed_lines")).filter(
        "table_name = 'readings' AND nanos > 0"
    )
    plan = get_query_plan(parsed_df.select("table_name", "nanos"))
    assert plan.count("regexp_extract(") == 1 and "regexp_extract_all" not in plan


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    assert "Exchange" not in get_query_plan(
        spread(spark.range(0, 100, numPartitions=1000))
    )


def test_split_by_arrival_pushes_down_filters(delivery):
    for split_df in split_by_arrival(delivery.read("sensor_readings"), EPOCH).values():
        assert re.search(
            r"PushedFilters: .*Than(OrEqual)?\(received_at", get_query_plan(split_df)
        )


def test_time_range_prunes_partitions_and_row_groups(spark, tiny_dir):
    plan = get_query_plan(JOBS["time_range_read"](spark, str(tiny_dir)))
    assert re.search("PartitionFilters: .*2023-12-30.*2024-01-02", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts", plan)


def test_newest_readings_uses_top_k_without_shuffle(spark, tiny_dir):
    plan = get_query_plan(JOBS["newest_readings"](spark, str(tiny_dir)))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_hot_keys_are_sliced_without_cross_joins(spark, odd_dir, small_slices, name):
    plan = get_query_plan(JOBS[name](spark, str(odd_dir)))
    assert re.search(r"hashpartitioning\(.*#slice", plan)
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition|Python", plan)


def test_sql_prunes_partitions_of_both_tables(spark, tiny_dir):
    filters = re.findall(
        "PartitionFilters: (.*)",
        get_query_plan(JOBS["sql_with_parameters"](spark, str(tiny_dir))),
    )
    assert len(filters) == 2 and all(
        ">= 2024-01-01" in partition_filter for partition_filter in filters
    )


@pytest.mark.parametrize(
    "name", ["readings_export_lines", "mixed_batch_export", "lines_split_by_table"]
)
def test_reading_export_does_not_reencode(spark, tiny_dir, name):
    assert "regexp" not in get_query_plan(JOBS[name](spark, str(tiny_dir)))


@pytest.mark.parametrize(
    "name, most",
    [("spool_split_records", 2), ("rolling_outliers", 3), ("mode_episodes", 3)],
)
def test_sliced_jobs_limit_source_scans(
    spark, odd_dir, small_slices, monkeypatch, name, most
):
    scan_count = spark.sparkContext.accumulator(0)
    original_read = InputDataset.read

    def count_scan(batches):
        scan_count.add(1)
        yield from batches

    def read_with_scan_count(dataset, table):
        df = original_read(dataset, table)
        return df.coalesce(1).mapInArrow(count_scan, df.schema)

    monkeypatch.setattr(InputDataset, "read", read_with_scan_count)
    result_df = JOBS[name](spark, str(odd_dir))
    result_df.write.format("noop").mode("append").save()
    assert "#slice" in get_query_plan(result_df) and 1 <= scan_count.value <= most
