-- uses: stored_readings
-- The finite temperatures of named devices, exact copies once.
SELECT DISTINCT reading_id, device, ts, own_ts, received_at, temperature
FROM stored_readings
WHERE device IS NOT NULL AND isfinite(temperature)
