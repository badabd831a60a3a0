WITH errors AS (
    SELECT 'temperature' AS column_name, abs(temperature) AS size,
           if(isfinite(temperature), abs(temperature - printf('%.6f', temperature)::DOUBLE), 0) AS error
    FROM sensor_readings WHERE temperature IS NOT NULL
    UNION ALL
    SELECT 'humidity', abs(humidity::DOUBLE),
           if(isfinite(humidity), abs(humidity::DOUBLE - printf('%.6f', humidity::DOUBLE)::FLOAT::DOUBLE), 0)
    FROM sensor_readings WHERE humidity <> 0
    UNION ALL
    SELECT 'calibrated', NULL, microsecond(calibrated) % 1000 FROM sensor_readings WHERE calibrated <> '0001-01-01'
    UNION ALL
    SELECT 'booted', NULL, 0 FROM sensor_readings WHERE booted <> '0001-01-01'
)
SELECT column_name, count(error) AS n_values, count(*) FILTER (error > 0) AS n_changed,
       count(*) FILTER (error > 0 AND error = size) AS n_zeroed, coalesce(max(error), 0) AS max_error
FROM (SELECT unnest(['temperature', 'humidity', 'calibrated', 'booted'])
    AS column_name) LEFT JOIN errors USING (column_name)
GROUP BY column_name
