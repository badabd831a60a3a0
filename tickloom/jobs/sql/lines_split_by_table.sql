-- uses: parsed_feed
SELECT line_id, table_name, nanos IS NULL AS stamped,
       CASE WHEN nanos IS NULL THEN line || ' ' || epoch_us(received_at)::HUGEINT * 1000 ELSE line END AS line
FROM parsed_feed
