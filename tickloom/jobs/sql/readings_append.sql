-- uses: stored_readings
SELECT * EXCLUDE (received_at, own_ts) FROM stored_readings
