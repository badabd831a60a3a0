-- uses: parsed_feed, typed_values
WITH counted AS (
    SELECT table_name, column_name, column_type, count(*) FILTER (kind = column_type) AS n_values,
           count(*) FILTER (kind IS DISTINCT FROM column_type) AS n_conflicts,
           min(received_at) FILTER (kind = column_type) AS first_seen
    FROM typed_values WHERE column_type IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT table_name, 'timestamp', 'timestamp', count(*), 0, min(received_at) FROM parsed_feed GROUP BY table_name
)
SELECT table_name, column_name,
       row_number() OVER (
           PARTITION BY table_name ORDER BY column_name = 'timestamp', column_type <> 'symbol', column_name
       )::INTEGER AS position,
       column_type, n_values, n_conflicts, first_seen
FROM counted
