-- uses: stored_readings
SELECT reading_id, device, ts, temperature, pulses
FROM stored_readings
WHERE ts >= TIMESTAMP '2023-12-30 18:30:00' AND ts < TIMESTAMP '2024-01-02 06:00:00'
