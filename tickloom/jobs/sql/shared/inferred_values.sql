-- uses: parsed_feed, typed_values
-- The stored values of the undeclared tables, including each row's event time.
WITH stored AS (
    SELECT * FROM parsed_feed
    WHERE table_name NOT IN ('readings', 'http_requests')
      AND line_id NOT IN (SELECT line_id FROM typed_values WHERE kind IS NULL OR kind <> column_type)
)
SELECT line_id, table_name, event_time, column_name, column_type, text AS text_value,
       CASE WHEN kind = 'boolean' THEN (token[1] = 't')::BIGINT WHEN kind <> 'double' THEN whole END AS long_value,
       number AS double_value
FROM typed_values SEMI JOIN stored USING (line_id)
UNION ALL
SELECT line_id, table_name, event_time, 'timestamp', 'timestamp', NULL, epoch_us(event_time), NULL FROM stored
