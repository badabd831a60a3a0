-- The readings in stored form, with their time of receipt and the time of their own clock.
SELECT
    reading_id,
    nullif(device, '') AS device,
    nullif(site, '') AS site,
    coalesce(nullif(ts, TIMESTAMP '0001-01-01'), received_at) AS ts,
    temperature,
    nullif(humidity, 0) AS humidity,
    pulses,
    nullif(rpm, 0)::INTEGER AS rpm,
    nullif(battery, 0)::SMALLINT AS battery,
    nullif(rssi, 0) AS rssi,
    CASE WHEN grade BETWEEN 1 AND 55295 OR grade BETWEEN 57344 AND 1114111 THEN chr(grade)
         WHEN grade <> 0 THEN chr(65533) END AS grade,
    nullif(alarm, false) AS alarm,
    nullif(note, '') AS note,
    nullif(calibrated, TIMESTAMP '0001-01-01') - to_microseconds(microsecond(calibrated) % 1000) AS calibrated,
    nullif(booted, TIMESTAMP '0001-01-01') AS booted,
    lower(hex(frame)) AS frame_hex,
    CASE WHEN extra.fw <> '' OR extra.retries <> 0 OR extra.flags IS NOT NULL THEN array_to_string([
        CASE WHEN c IN ('<', '>', '&', chr(8232), chr(8233)) THEN printf('\u%04x', unicode(c))
             WHEN c = '\b' THEN '\u0008' WHEN c = '\f' THEN '\u000c' WHEN length(c) = 6 THEN lower(c) ELSE c END
        FOR c IN regexp_extract_all(to_json(extra)::VARCHAR, '\\u....|\\.|.')
    ], '') END AS extra,
    nullif(trace, '') AS trace,
    received_at,
    nullif(r.ts, TIMESTAMP '0001-01-01') AS own_ts
FROM sensor_readings r
