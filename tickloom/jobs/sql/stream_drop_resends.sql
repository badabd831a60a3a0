SELECT line_id, sender, received_at, line
FROM feed_lines
WINDOW copies AS (PARTITION BY sender, line ORDER BY received_at, line_id)
QUALIFY (lag(received_at) OVER copies >= received_at - INTERVAL 1 HOUR) IS NOT true
