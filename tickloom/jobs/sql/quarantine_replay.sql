-- uses: parsed_feed, feed_values, feed_misfits
WITH misfitting AS (
    SELECT line_id, bool_and(coalesce(CASE table_name || '.' || column_name
        WHEN 'readings.battery' THEN kind = 'long' AND whole BETWEEN -2147483648 AND 2147483647
        WHEN 'readings.rssi' THEN kind = 'double'
        WHEN 'readings.trace' THEN kind = 'string'
        WHEN 'http_requests.retries' THEN kind = 'double' END, false)) AS fits_now
    FROM feed_misfits JOIN feed_values USING (line_id, table_name, column_name)
    GROUP BY line_id
), by_name AS (
    SELECT line_id, map(list(column_name), list(struct_pack(text, whole, number))) AS v
    FROM feed_values GROUP BY line_id
), outcomes AS (
    SELECT line_id, table_name, event_time, v,
           CASE WHEN table_name IS NULL OR NOT fits_now THEN 'quarantined'
                WHEN fits_now THEN 'replayed' ELSE 'loaded' END AS outcome
    FROM feed_lines LEFT JOIN parsed_feed USING (line_id) LEFT JOIN misfitting USING (line_id)
    LEFT JOIN by_name USING (line_id)
    WHERE table_name IS NULL OR table_name IN ('readings', 'http_requests')
)
SELECT line_id, table_name, outcome, v[if(table_name = 'readings', 'reading_id', 'row_id')].whole AS id,
       event_time AS ts, if(table_name = 'readings', v['battery'].whole, NULL)::INTEGER AS battery,
       if(table_name = 'readings', v['rssi'].number, NULL) AS rssi,
       if(table_name = 'http_requests', v['retries'].number, NULL) AS retries, v['trace'].text AS trace
FROM outcomes WHERE outcome <> 'quarantined'
UNION ALL BY NAME
SELECT line_id, table_name, outcome FROM outcomes WHERE outcome = 'quarantined'
