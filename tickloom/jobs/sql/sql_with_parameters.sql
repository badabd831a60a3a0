-- uses: stored_readings, stored_statuses
WITH faults AS (
    SELECT device, count(*) AS n_reports FROM stored_statuses
    WHERE device IS NOT NULL AND mode = 'fault' AND "timestamp" >= TIMESTAMP '2024-01-01'
    GROUP BY device
)
SELECT f.device, n_reports, count(reading_id) AS n_readings, count(alarm) AS n_alarms,
       max(ts) FILTER (alarm) AS last_alarm
FROM faults f LEFT JOIN stored_readings r ON r.device = f.device AND ts >= TIMESTAMP '2024-01-01'
GROUP BY 1, 2
