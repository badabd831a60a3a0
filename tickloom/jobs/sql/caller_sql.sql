-- uses: stored_readings, stored_statuses, stored_user_records, request_misfits
-- The result of the job's default statement.
SELECT table_name, ts::DATE::TIMESTAMP AS day, count(*) AS n_rows, count(DISTINCT series) AS n_series,
       count(*) FILTER (is_trouble) AS n_troubled
FROM (
    SELECT 'readings' AS table_name, ts, device AS series, alarm AS is_trouble FROM stored_readings
    UNION ALL SELECT 'device_statuss', "timestamp", device, mode = 'fault' FROM stored_statuses
    UNION ALL SELECT 'users', ts, email, email IS NULL FROM stored_user_records
    UNION ALL
    SELECT 'http_requests', coalesce(nullif(try_cast(ts AS TIMESTAMP), TIMESTAMP '0001-01-01'), received_at),
           nullif(host, ''), try_cast(status AS SMALLINT) >= 500
    FROM request_rows ANTI JOIN request_misfits USING (row_id)
)
GROUP BY 1, 2
