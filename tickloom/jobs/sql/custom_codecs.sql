WITH parted AS (
    SELECT report_id, mode AS word, net.peer.address AS text,
           [try_cast(part AS UTINYINT)::BIGINT FOR part IN string_split(net.peer.address, '.')] AS o
    FROM status_reports
)
SELECT report_id,
       CASE WHEN len(o) = 4 AND array_to_string(o, '.') = text
            THEN nullif(((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], 0) END AS address_code,
       CASE WHEN word <> '' THEN coalesce(list_position(['running', 'idle', 'service', 'fault'], word), -1)
            END::TINYINT AS mode_code,
       CASE WHEN address_code IS NOT NULL THEN text END AS address,
       CASE WHEN mode_code > 0 THEN word WHEN mode_code < 0 THEN 'other' END AS mode
FROM parted
