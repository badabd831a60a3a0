-- uses: checked_records
SELECT table_name, count(*) AS n_rows, min(event_time) AS first_ts, max(event_time) AS last_ts
FROM checked_records
WHERE accepted
GROUP BY table_name
