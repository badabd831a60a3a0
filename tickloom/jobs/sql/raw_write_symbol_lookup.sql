-- uses: inferred_values
SELECT event_time, max(long_value) FILTER (column_name = 'depth' AND column_type = 'long') AS depth
FROM inferred_values
WHERE table_name = 'queue_stats'
GROUP BY line_id, event_time
HAVING bool_or(column_name = 'queue' AND column_type = 'symbol' AND text_value = 'mail out')
