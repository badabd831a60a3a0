-- uses: stored_statuses
SELECT report_id, concat_ws(' ',
    concat_ws(',', 'device_statuss',
        'device=' || regexp_replace(device, '([\n\r\\ ,=])', '\\\1', 'g'),
        'mode=' || regexp_replace(mode, '([\n\r\\ ,=])', '\\\1', 'g'),
        'net_carrier=' || regexp_replace(net_carrier, '([\n\r\\ ,=])', '\\\1', 'g')),
    concat_ws(',',
        'report_id=' || report_id || 'i',
        'temp_offset=' || CASE WHEN isfinite(temp_offset) THEN printf('%.6f', temp_offset)
            WHEN isnan(temp_offset) THEN 'NaN' WHEN temp_offset > 0 THEN '+Inf' WHEN temp_offset < 0 THEN '-Inf' END,
        'uptime_s=' || uptime_s || 'i',
        'built=' || built_ms,
        'net_drops=' || net_drops || 'i',
        'peer_address="' || regexp_replace(peer_address, '([\n\r\\"])', '\\\1', 'g') || '"',
        'peer_port=' || peer_port || 'i',
        'tags="' || to_base64(encode(tags)) || '"')) AS line
FROM stored_statuses
