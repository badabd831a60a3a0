-- uses: batch_values, checked_records
WITH tokens AS (
    SELECT *, lower(column_name) || '=' || CASE
        WHEN column_type = 'byte' THEN whole::VARCHAR
        WHEN column_type IN ('short', 'int', 'long') THEN whole || 'i'
        WHEN column_type IN ('float', 'double') THEN
            CASE WHEN isfinite(number) THEN printf('%.6f', number) WHEN number > 0 THEN '+Inf' ELSE '-Inf' END
        WHEN column_type = 'date' THEN ((epoch_us(moment) - microsecond(moment) % 1000) // 1000)::VARCHAR
        WHEN column_type = 'timestamp' THEN epoch_us(moment) || 't'
        WHEN column_type = 'symbol' THEN regexp_replace(text, '([\n\r\\ ,=])', '\\\1', 'g')
        WHEN column_type IN ('string', 'uuid') THEN '"' || regexp_replace(text, '([\n\r\\"])', '\\\1', 'g') || '"'
        WHEN column_type = 'binary' THEN '"' || to_base64(encode(text)) || '"'
        WHEN column_type = 'json' THEN '"' || to_base64(encode(array_to_string([
            CASE WHEN c IN ('<', '>', '&', chr(8232), chr(8233)) THEN printf('\u%04x', unicode(c))
                 WHEN c = '\b' THEN '\u0008' WHEN c = '\f' THEN '\u000c' WHEN length(c) = 6 THEN lower(c) ELSE c END
            FOR c IN regexp_extract_all(to_json(text)::VARCHAR, '\\u....|\\.|.')
        ], ''))) || '"'
        ELSE text END AS pair
    FROM batch_values
    WHERE fits AND is_present AND NOT designated
), sections AS (
    SELECT record_id, string_agg(pair, ',' ORDER BY place) FILTER (column_type = 'symbol') AS symbols,
           string_agg(pair, ',' ORDER BY place) FILTER (column_type <> 'symbol') AS fields
    FROM tokens GROUP BY record_id
)
SELECT record_id, batch_id,
       concat_ws(' ', concat_ws(',', table_name, symbols), fields, epoch_us(own_time)::HUGEINT * 1000) AS line
FROM checked_records LEFT JOIN sections USING (record_id)
WHERE accepted
