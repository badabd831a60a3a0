-- uses: stored_readings
SELECT 'device' AS symbol, device AS wanted, reading_id, ts, temperature
FROM stored_readings
WHERE device IN ('dev-000000', 'dev-000007', 'dev-none')
UNION ALL
SELECT 'site', site, reading_id, ts, temperature FROM stored_readings WHERE site = 'hall a,bay 3'
