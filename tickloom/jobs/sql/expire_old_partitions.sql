SELECT received_at::DATE AS day, if(received_at < TIMESTAMP '2024-01-01', 'archive', 'table') AS location,
       count(*) AS n_rows, count(DISTINCT nullif(device, '')) AS n_devices,
       min(received_at) AS first_ts, max(received_at) AS last_ts
FROM status_reports
GROUP BY 1, 2
