-- uses: parsed_feed, feed_misfits, typed_values
SELECT line_id, 'malformed' AS reason, NULL::VARCHAR AS table_name, NULL::VARCHAR AS column_name
FROM feed_lines ANTI JOIN parsed_feed USING (line_id)
UNION ALL
SELECT line_id, 'misfit', table_name, arg_min(column_name, place) FROM feed_misfits GROUP BY line_id, table_name
UNION ALL
SELECT line_id, arg_min(if(kind IS NULL, 'no_kind', 'conflict'), place), table_name, arg_min(column_name, place)
FROM typed_values
WHERE table_name NOT IN ('readings', 'http_requests') AND (kind IS NULL OR kind <> column_type)
GROUP BY line_id, table_name
