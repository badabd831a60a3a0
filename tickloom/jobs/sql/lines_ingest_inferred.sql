-- uses: inferred_values
SELECT * EXCLUDE (line_id) FROM inferred_values
