-- uses: declared_lines
WITH requests AS (
    SELECT event_time::DATE AS day, v['route'].text AS route, v['host'].text AS host, v['status'].whole AS status,
           CASE WHEN isfinite(v['latency_ms'].number) THEN v['latency_ms'].number END AS latency
    FROM declared_lines
    WHERE table_name = 'http_requests'
)
SELECT CASE grouping(day, route) WHEN 0 THEN 'route' WHEN 1 THEN 'day' ELSE 'total' END AS level, day, route,
       count(*) AS n_requests, count(*) FILTER (status >= 500) AS n_errors, count(DISTINCT host) AS n_hosts,
       list(latency ORDER BY latency NULLS LAST)[(count(latency) * 95 + 99) // 100] AS p95_ms
FROM requests
GROUP BY ROLLUP (day, route)
HAVING count(*) > 0
