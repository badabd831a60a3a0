-- The status reports in stored form, with the count of milliseconds that `built` came from.
SELECT
    report_id,
    nullif(device, '') AS device,
    nullif(mode, '') AS mode,
    nullif(temp_offset, 0) AS temp_offset,
    nullif(uptime, 0)::BIGINT AS uptime_s,
    CASE WHEN built_ms <> 0 AND built_ms BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamp(built_ms * 1000) END AS built,
    nullif(net.carrier, '') AS net_carrier,
    net.drops::INTEGER AS net_drops,
    nullif(net.peer.address, '') AS peer_address,
    nullif(net.peer.port, 0) AS peer_port,
    CASE WHEN tags IS NOT NULL THEN array_to_string([
        CASE WHEN c IN ('<', '>', '&', chr(8232), chr(8233)) THEN printf('\u%04x', unicode(c))
             WHEN c = '\b' THEN '\u0008' WHEN c = '\f' THEN '\u000c' WHEN length(c) = 6 THEN lower(c) ELSE c END
        FOR c IN regexp_extract_all(to_json(tags)::VARCHAR, '\\u....|\\.|.')
    ], '') END AS tags,
    received_at AS "timestamp",
    nullif(built_ms, 0) AS built_ms
FROM status_reports
