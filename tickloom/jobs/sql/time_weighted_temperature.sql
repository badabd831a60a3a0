-- uses: temperatures
WITH holds AS (
    SELECT device, ts, arg_max(temperature, reading_id) AS temperature, ts::DATE + INTERVAL 1 DAY AS midnight,
           least(lead(ts) OVER (PARTITION BY device ORDER BY ts), ts + INTERVAL 1 HOUR) AS until
    FROM temperatures GROUP BY device, ts
), parts AS (
    SELECT device, ts::DATE AS day, temperature, epoch_us(least(until, midnight)) - epoch_us(ts) AS held FROM holds
    UNION ALL
    SELECT device, midnight::DATE, temperature, epoch_us(until) - epoch_us(midnight) FROM holds WHERE until > midnight
)
SELECT device, day, sum(held)::BIGINT AS covered_us, sum(held * temperature) / sum(held) AS mean_temp
FROM parts
GROUP BY device, day
