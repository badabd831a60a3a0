-- uses: stored_readings
SELECT row_number() OVER (ORDER BY ts DESC, reading_id DESC)::INTEGER AS position, reading_id, device, site, ts,
       temperature
FROM stored_readings
QUALIFY position <= 100
