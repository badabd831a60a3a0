-- uses: feed_values, declared_lines
WITH requests AS (
    SELECT * FROM declared_lines WHERE table_name = 'http_requests'
), conflicts AS (
    SELECT line_id FROM feed_values SEMI JOIN requests USING (line_id)
    WHERE column_name NOT IN (
        'row_id', 'host', 'route', 'status', 'bytes_out', 'latency_ms', 'cached', 'retries', 'tier', 'trace')
    QUALIFY kind IS NULL OR kind <> arg_min(kind, (received_at, line_id)) OVER (PARTITION BY column_name)
)
SELECT v['row_id'].whole AS row_id, event_time AS ts, v['host'].text AS host, v['route'].text AS route,
       v['status'].whole::SMALLINT AS status, v['latency_ms'].number AS latency_ms,
       CASE WHEN v['zone'].kind = 'symbol' THEN v['zone'].text END AS zone, v['upstream_ms'].number AS upstream_ms
FROM requests ANTI JOIN conflicts USING (line_id)
