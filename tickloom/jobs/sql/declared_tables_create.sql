-- uses: type_fields, checked_types
WITH owners AS (
    SELECT * FROM checked_types WHERE valid QUALIFY type_name = min(type_name) OVER (PARTITION BY table_name)
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY place)::INTEGER AS position,
       lower(column_name) AS column_name, column_type, designated, indexed, partition_by
FROM owners JOIN type_fields USING (type_name)
WHERE column_type <> 'embedded'
UNION ALL
SELECT table_name, (n_columns + 1)::INTEGER, 'timestamp', 'timestamp', true, false, partition_by
FROM owners
WHERE n_designated = 0
