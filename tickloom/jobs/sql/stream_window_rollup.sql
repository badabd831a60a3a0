-- uses: stored_readings
SELECT coalesce(site, '') AS site, date_trunc('hour', ts) AS hour, count(*) AS n_rows, count(alarm) AS n_alarms,
       min(finite) AS min_temp, max(finite) AS max_temp, avg(finite) AS mean_temp
FROM (SELECT *, CASE WHEN isfinite(temperature) THEN temperature END AS finite FROM stored_readings)
GROUP BY 1, 2
