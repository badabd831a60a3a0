-- uses: stored_statuses
-- A line keeps six decimals of a double.
SELECT * EXCLUDE (built_ms) REPLACE (printf('%.6f', temp_offset)::DOUBLE AS temp_offset)
FROM stored_statuses
WHERE "timestamp" >= TIMESTAMP '2023-12-27 12:00:00' AND "timestamp" < TIMESTAMP '2023-12-30'
