-- uses: stored_readings
SELECT reading_id, device, ts, received_at, temperature, pulses
FROM stored_readings
QUALIFY row_number() OVER (PARTITION BY device, ts ORDER BY received_at DESC, reading_id DESC) = 1
