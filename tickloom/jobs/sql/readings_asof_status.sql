-- uses: stored_readings, stored_statuses
WITH statuses AS (
    SELECT * FROM stored_statuses QUALIFY report_id = max(report_id) OVER (PARTITION BY device, "timestamp")
)
SELECT reading_id, ts, report_id, mode, temperature + coalesce(temp_offset, 0) AS corrected
FROM (SELECT DISTINCT reading_id, device, ts, temperature FROM stored_readings) r
ASOF LEFT JOIN statuses s ON s.device = r.device AND s."timestamp" <= r.ts
