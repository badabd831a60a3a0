-- uses: stored_readings, stored_statuses
SELECT coalesce(device, '') AS device, count(*) AS n_rows, count(reading_id) AS n_readings,
       count(report_id) AS n_reports,
       count(humidity) AS n_humidity, count(mode) AS n_modes, min(ts) AS first_ts, max(ts) AS last_ts
FROM (FROM stored_readings UNION ALL BY NAME SELECT *, "timestamp" AS ts FROM stored_statuses)
GROUP BY 1
