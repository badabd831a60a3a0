-- uses: parsed_feed
WITH marked AS (
    SELECT f.*, table_name, nanos, event_time,
           row_number() OVER (PARTITION BY f.sender, f.line ORDER BY f.received_at, line_id) > 1 AS is_resent
    FROM feed_lines f LEFT JOIN parsed_feed USING (line_id)
)
SELECT sender, received_at::DATE AS day, count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes,
       count(*) - count(table_name) AS n_malformed, count(table_name) - count(nanos) AS n_untimed,
       count(*) FILTER (event_time < received_at - INTERVAL 240 SECOND) AS n_late,
       count(DISTINCT table_name) AS n_tables, count(*) FILTER (is_resent) AS n_resent
FROM marked
GROUP BY 1, 2
