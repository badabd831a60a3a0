-- uses: inferred_values
SELECT table_name, column_name, column_type, count(*) AS n_values, min(event_time) AS first_ts,
       max(event_time) AS last_ts
FROM inferred_values
GROUP BY 1, 2, 3
