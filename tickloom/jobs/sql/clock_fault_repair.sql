-- uses: stored_readings
WITH lagged AS (
    SELECT *, epoch_us(received_at) - epoch_us(own_ts) AS lag, abs(lag) > 7 * 86400000000 AS is_faulty
    FROM stored_readings
), usual AS (
    SELECT device, list_sort(list(lag))[(count(*) + 1) // 2] AS usual_lag
    FROM lagged WHERE NOT is_faulty GROUP BY device
)
SELECT reading_id, device, if(is_faulty, received_at - to_microseconds(coalesce(usual_lag, 0)), ts) AS ts,
       if(is_faulty, own_ts, NULL) AS old_ts, temperature
FROM lagged LEFT JOIN usual USING (device)
