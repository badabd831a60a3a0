-- uses: parsed_feed, feed_values, feed_misfits
-- The lines that fit their declared table, with a map `v` from each name to its value.
WITH by_name AS (
    SELECT line_id, map(list(column_name), list(struct_pack(token, text, whole, number, kind))) AS v
    FROM feed_values GROUP BY line_id
)
SELECT line_id, table_name, event_time, v
FROM parsed_feed ANTI JOIN feed_misfits USING (line_id) LEFT JOIN by_name USING (line_id)
WHERE table_name IN ('readings', 'http_requests')
