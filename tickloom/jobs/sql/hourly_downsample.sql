-- uses: temperatures
SELECT device, date_trunc('hour', ts) AS hour, count(*) AS n_values,
       first(temperature ORDER BY ts, reading_id) AS first_temp, last(temperature ORDER BY ts, reading_id) AS last_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS mean_temp
FROM temperatures
GROUP BY 1, 2
