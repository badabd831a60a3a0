-- uses: stored_readings
WITH steps AS (
    SELECT *, coalesce(pulses - lag(pulses) OVER (PARTITION BY device ORDER BY ts, reading_id), 0) AS step
    FROM (SELECT DISTINCT reading_id, device, own_ts AS ts, pulses FROM stored_readings)
    WHERE device IS NOT NULL AND ts IS NOT NULL AND pulses >= 0
)
SELECT device, ts::DATE AS day, count(*) AS n_rows, count(*) FILTER (step < 0) AS n_resets,
       sum(if(step < 0, pulses, step))::DECIMAL(38, 0) AS increase
FROM steps
GROUP BY 1, 2
