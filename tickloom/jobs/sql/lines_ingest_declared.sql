-- uses: declared_lines
SELECT v['reading_id'].whole AS reading_id, v['device'].text AS device, v['site'].text AS site, event_time AS ts,
       v['temperature'].number AS temperature, v['humidity'].token::FLOAT AS humidity, v['pulses'].whole AS pulses,
       v['rpm'].whole::INTEGER AS rpm, v['battery'].whole::SMALLINT AS battery, v['rssi'].whole::TINYINT AS rssi,
       v['grade'].token AS grade, v['alarm'].token::BOOLEAN AS alarm, v['note'].text AS note,
       make_timestamp(v['calibrated'].whole * 1000) AS calibrated, make_timestamp(v['booted'].whole) AS booted,
       lower(hex(from_base64(regexp_replace(v['frame'].text, '[\r\n]', '', 'g')))) AS frame_hex,
       decode(from_base64(regexp_replace(v['extra'].text, '[\r\n]', '', 'g'))) AS extra, v['trace'].text AS trace
FROM declared_lines
WHERE table_name = 'readings'
