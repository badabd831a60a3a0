"""Built-in jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write data also take a `store`; see `InputDataset`.
"""

from tickloom.jobs import (
    batches,
    lines,
    lookups,
    repairs,
    reports,
    series,
    streams,
    upkeep,
)

JOBS = {
    job.__name__: job
    for job in (
        lines.readings_export_lines,
        lines.users_export_lines,
        lines.documents_line_round_trip,
        lines.lines_split_by_table,
        lines.spool_split_records,
        lines.lines_ingest_declared,
        lines.lines_ingest_inferred,
        lines.lines_ingest_advised,
        lines.raw_write_symbol_lookup,
        lines.lines_widen_table,
        lines.lines_infer_schema,
        lines.lines_quarantine,
        batches.model_check,
        batches.declared_tables_create,
        batches.mixed_batch_verdicts,
        batches.mixed_batch_route,
        batches.mixed_batch_export,
        lookups.partition_by_time,
        lookups.time_range_read,
        lookups.indexed_symbol_lookup,
        lookups.json_flag_report,
        lookups.sql_with_parameters,
        lookups.caller_sql,
        upkeep.readings_upsert,
        upkeep.users_current_merge,
        upkeep.late_rows_backfill,
        upkeep.expire_old_partitions,
        upkeep.archive_restore,
        upkeep.compact_daily_appends,
        repairs.clock_fault_repair,
        repairs.dormant_users_erase,
        repairs.quarantine_replay,
        series.newest_readings,
        series.latest_per_device,
        series.hourly_downsample,
        series.hourly_gap_fill,
        series.time_weighted_temperature,
        series.device_silences,
        series.counter_increase,
        series.commit_lag_audit,
        series.mode_episodes,
        series.readings_asof_status,
        series.readings_before_faults,
        series.rolling_outliers,
        series.device_drift_fit,
        series.temperature_forecast,
        series.alarm_risk_model,
        reports.zero_suppression_audit,
        reports.line_precision_audit,
        reports.stored_payload_audit,
        reports.feed_health,
        reports.request_rollup,
        reports.symbol_cardinality_estimate,
        reports.hot_symbol_values,
        reports.arrival_lag_percentiles,
        reports.active_users_estimate,
        reports.layout_advice,
        streams.stream_lines_ingest,
        streams.stream_inferred_tables,
        streams.stream_users_commit_policy,
        streams.stream_mixed_batches,
        streams.stream_status_export,
        streams.stream_spool_split,
        streams.stream_latest_status,
        streams.stream_window_rollup,
        streams.stream_drop_resends,
    )
}
