-- uses: stored_readings
SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS silent_from, ts AS silent_until,
       epoch_us(ts) - epoch_us(silent_from) AS gap_us
FROM stored_readings
WHERE device IS NOT NULL
QUALIFY gap_us > 7200000000
