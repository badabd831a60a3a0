-- uses: temperatures
WITH means AS (
    SELECT device, date_trunc('hour', ts) AS hour, avg(temperature) AS mean FROM temperatures GROUP BY 1, 2
), grid AS (
    SELECT device, unnest(range(TIMESTAMP '2023-12-25', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR)) AS hour
    FROM (SELECT DISTINCT device FROM means)
)
SELECT g.device, g.hour, CASE WHEN p.hour = g.hour THEN p.mean END AS mean_temp, p.mean AS prev_fill,
       coalesce(mean_temp, p.mean + (n.mean - p.mean) * (epoch(g.hour - p.hour) / epoch(n.hour - p.hour)))
           AS linear_fill
FROM grid g
ASOF LEFT JOIN means p ON p.device = g.device AND p.hour <= g.hour
ASOF LEFT JOIN means n ON n.device = g.device AND n.hour > g.hour
