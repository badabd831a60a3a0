-- uses: stored_readings
SELECT device, reading_id, ts, site, temperature, pulses
FROM stored_readings
WHERE device IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device ORDER BY ts DESC, reading_id DESC) = 1
