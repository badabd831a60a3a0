WITH names AS (
    SELECT unnest(range(18)) AS place, unnest([
        'reading_id', 'device', 'site', 'ts', 'temperature', 'humidity', 'pulses', 'rpm', 'battery', 'rssi', 'grade',
        'alarm', 'note', 'calibrated', 'booted', 'frame', 'extra', 'trace'
    ]) AS column_name
), zeros AS (
    SELECT reading_id, unnest(range(18)) AS place, unnest([
        reading_id = 0, device = '', site = '', ts = '0001-01-01', temperature = 0, humidity = 0, pulses = 0, rpm = 0,
        battery = 0, rssi = 0, grade = 0, NOT alarm, note = '', calibrated = '0001-01-01', booted = '0001-01-01',
        CASE WHEN frame IS NOT NULL THEN false END,
        CASE WHEN extra IS NOT NULL THEN (extra.fw <> '' OR extra.retries <> 0 OR extra.flags IS NOT NULL)
            IS NOT true END,
        trace = ''
    ]) AS is_zero
    FROM sensor_readings
)
SELECT column_name, column_name IN ('reading_id', 'temperature', 'pulses') AS keeps_zeros,
       count(reading_id) - count(is_zero) AS n_null, count(*) FILTER (is_zero) AS n_zero,
       count(is_zero) - if(keeps_zeros, 0, n_zero) AS n_written
FROM names LEFT JOIN zeros USING (place)
GROUP BY column_name
