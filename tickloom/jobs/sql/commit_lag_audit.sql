-- uses: stored_readings
WITH lagged AS (
    SELECT *, epoch_us(received_at) - epoch_us(ts) AS lag_us,
           lag(ts) OVER (PARTITION BY device ORDER BY received_at, reading_id) AS previous
    FROM (SELECT DISTINCT reading_id, device, own_ts AS ts, received_at FROM stored_readings)
    WHERE device IS NOT NULL AND ts IS NOT NULL
)
SELECT device, count(*) AS n_rows, count(*) FILTER (ts < previous) AS n_out_of_order,
       count(*) FILTER (lag_us > 240000000) AS n_late, count(*) FILTER (lag_us < 0) AS n_early,
       max(lag_us) AS max_lag_us
FROM lagged
GROUP BY device
