-- uses: stored_readings
SELECT reading_id, concat_ws(' ',
    concat_ws(',', 'readings',
        'device=' || regexp_replace(device, '([\n\r\\ ,=])', '\\\1', 'g'),
        'site=' || regexp_replace(site, '([\n\r\\ ,=])', '\\\1', 'g')),
    concat_ws(',',
        'reading_id=' || reading_id || 'i',
        'temperature=' || CASE WHEN isfinite(temperature) THEN printf('%.6f', temperature)
            WHEN isnan(temperature) THEN 'NaN' WHEN temperature > 0 THEN '+Inf' WHEN temperature < 0 THEN '-Inf' END,
        'humidity=' || CASE WHEN isfinite(humidity) THEN printf('%.6f', humidity::DOUBLE)
            WHEN isnan(humidity) THEN 'NaN' WHEN humidity > 0 THEN '+Inf' WHEN humidity < 0 THEN '-Inf' END,
        'pulses=' || pulses || 'i',
        'rpm=' || rpm || 'i',
        'battery=' || battery || 'i',
        'rssi=' || rssi,
        'grade=' || grade,
        'alarm=' || alarm,
        'note="' || regexp_replace(note, '([\n\r\\"])', '\\\1', 'g') || '"',
        'calibrated=' || epoch_us(calibrated) // 1000,
        'booted=' || epoch_us(booted) || 't',
        'frame="' || to_base64(unhex(frame_hex)) || '"',
        'extra="' || to_base64(encode(extra)) || '"',
        'trace="' || trace || '"'),
    epoch_us(own_ts)::HUGEINT * 1000) AS line
FROM stored_readings
WHERE regexp_matches(grade, '[ ,="\\\r\n]') IS NOT true
  AND regexp_full_match(trace, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') IS NOT false
  AND (year(own_ts) BETWEEN 1678 AND 2261) IS NOT false
