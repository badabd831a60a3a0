-- uses: temperatures
SELECT reading_id, device, ts, temperature, count(*) OVER history AS n_history,
       avg(temperature) OVER history AS mean_temp,
       (temperature - mean_temp) / stddev_samp(temperature) OVER history AS z
FROM temperatures
WINDOW history AS (PARTITION BY device ORDER BY epoch_us(ts) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
QUALIFY n_history >= 5 AND min(temperature) OVER history < max(temperature) OVER history AND abs(z) > 3
