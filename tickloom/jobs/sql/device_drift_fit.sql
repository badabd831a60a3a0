-- uses: temperatures
-- Least squares by taking the line out of every variable, then the sine, and solving backwards.
WITH points AS (
    SELECT device, ts, temperature AS y, (epoch_us(ts) - epoch_us(TIMESTAMP '2023-12-25')) / 86400e6 AS x,
           sin(2 * pi() * x) AS s, cos(2 * pi() * x) AS c
    FROM temperatures
    WHERE abs(epoch_us(own_ts) - epoch_us(received_at)) <= 604800000000
    WINDOW w AS (PARTITION BY device)
    QUALIFY count(DISTINCT ts::DATE) OVER w >= 3 AND count(DISTINCT hour(ts)) OVER w >= 12
), without_line AS (
    SELECT *, s - x * regr_slope(s, x) OVER w AS s1, c - x * regr_slope(c, x) OVER w AS c1
    FROM points WINDOW w AS (PARTITION BY device)
), without_sine AS (
    SELECT *, c1 - s1 * regr_slope(c1, s1) OVER (PARTITION BY device) AS c2 FROM without_line
), with_b AS (
    SELECT *, regr_slope(y, c2) OVER (PARTITION BY device) AS b FROM without_sine
), with_a AS (
    SELECT *, regr_slope(y - b * c, s1) OVER (PARTITION BY device) AS a, y - b * c - a * s AS trend FROM with_b
), with_drift AS (
    SELECT *, regr_slope(trend, x) OVER (PARTITION BY device) AS slope FROM with_a
)
SELECT device, count(*) AS n_values, avg(trend - slope * x) AS level, avg(slope) AS drift,
       avg(sqrt(a * a + b * b)) AS amplitude, stddev_pop(trend - slope * x) AS rmse
FROM with_drift
GROUP BY device
