-- uses: checked_records
SELECT table_name, event_time::DATE AS day, count(*) AS n_rows, sum(n_values)::BIGINT AS n_values
FROM checked_records
WHERE accepted
GROUP BY 1, 2
