"""Validate job output against reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, collect_dicts
from tests.helpers import local_path, reopen_store
from tickloom.jobs import JOBS
from tickloom.jobs.sql import list_jobs_with_sql, statement
from tickloom.operators.ordered import HOT_KEY_ROWS_SETTING

# Columns whose exact values are not part of a job's output contract. They are tested separately below.
COLUMNS_WITHOUT_REFERENCE = ("problem", "n_files")
CASES = [
    (name, dataset)
    for dataset in ("sample_dir", "odd_dir")
    for name in list_jobs_with_sql()
]
CASES += [(name, "empty_dir") for name in JOBS]


def check(spark, name, data_dir):
    result_df = JOBS[name](spark, str(data_dir))
    if name in list_jobs_with_sql():
        assert_matches_sql(
            result_df.drop(*COLUMNS_WITHOUT_REFERENCE), statement(name), data_dir
        )
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool, since a single small job leaves most cores idle."""
    hot_key_session = spark.newSession()
    hot_key_session.conf.set(HOT_KEY_ROWS_SETTING, "10")
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_result
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, dataset): pool.submit(
                check,
                hot_key_session if dataset == "odd_dir" else spark,
                name,
                request.getfixturevalue(dataset),
            )
            for name, dataset in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_result(checks, case):
    checks[case].result()


def test_comparison_detects_wrong_value_or_missing_row(spark, tiny_dir):
    df = JOBS["latest_per_device"](spark, str(tiny_dir))
    reference_sql = statement("latest_per_device")
    for incorrect_df in (
        df.withColumn("temperature", df.temperature + 1e-6),
        df.orderBy("device").limit(3),
    ):
        with pytest.raises(AssertionError):
            assert_matches_sql(incorrect_df, reference_sql, tiny_dir)


def test_model_check_reports_problems_only_for_invalid_types(spark, sample_dir):
    rows = collect_dicts(JOBS["model_check"](spark, str(sample_dir)))
    assert {row["valid"] for row in rows} == {True, False}
    assert all(row["valid"] != bool(row["problem"]) for row in rows)


def test_compacted_file_count_does_not_exceed_day_count(spark, sample_dir):
    for month_stats in collect_dicts(
        JOBS["compact_daily_appends"](spark, str(sample_dir))
    ):
        assert 1 <= month_stats["n_files"] <= month_stats["n_days"]


@pytest.mark.parametrize(
    "name",
    [
        "readings_upsert",
        "users_current_merge",
        "late_rows_backfill",
        "expire_old_partitions",
        "compact_daily_appends",
        "declared_tables_create",
        "lines_widen_table",
        "mixed_batch_route",
        "clock_fault_repair",
        "dormant_users_erase",
    ],
)
def test_job_is_idempotent(spark, store, tiny_dir, name):
    def list_store_paths():
        return set(local_path(store.folder.path).rglob("*"))

    JOBS[name](spark, str(tiny_dir), store)
    paths_before_rerun = list_store_paths()
    rerun_df = JOBS[name](spark, str(tiny_dir), reopen_store(store))
    assert_matches_sql(
        rerun_df.drop(*COLUMNS_WITHOUT_REFERENCE), statement(name), tiny_dir
    )
    assert list_store_paths() == paths_before_rerun
