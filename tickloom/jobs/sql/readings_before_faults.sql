-- uses: stored_readings, stored_statuses
SELECT report_id, s.device, count(reading_id) AS n_readings, count(alarm) AS n_alarms,
       max(temperature) FILTER (isfinite(temperature)) AS max_temp,
       avg(temperature) FILTER (isfinite(temperature)) AS mean_temp
FROM stored_statuses s
LEFT JOIN (SELECT DISTINCT reading_id, device, ts, alarm, temperature FROM stored_readings) r
    ON r.device = s.device AND ts > s."timestamp" - INTERVAL 2 HOUR AND ts <= s."timestamp"
WHERE mode = 'fault' AND s.device IS NOT NULL
GROUP BY 1, 2
