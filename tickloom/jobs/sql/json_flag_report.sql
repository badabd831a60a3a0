WITH flagged AS (
    SELECT DISTINCT reading_id, nullif(device, '') AS device, alarm, coalesce(extra.fw, '') AS fw,
                    extra.retries AS retries, unnest(extra.flags) AS flag
    FROM sensor_readings
)
SELECT fw, flag, count(*) AS n_readings, count(DISTINCT device) AS n_devices, count(*) FILTER (alarm) AS n_alarms,
       max(retries) AS max_retries
FROM flagged
WHERE flag IS NOT NULL
GROUP BY fw, flag
