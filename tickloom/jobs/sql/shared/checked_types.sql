-- uses: type_fields
-- Every record type with its table, and whether its model is valid.
WITH counted AS (
    SELECT type_name, bool_and(is_sound) AS is_sound, count(*) FILTER (designated) AS n_designated,
           list(lower(column_name)) FILTER (column_type <> 'embedded') AS names,
           max(len(place) - (column_type <> 'embedded')::INTEGER) AS depth
    FROM type_fields GROUP BY type_name
), named AS (
    SELECT *, coalesce(nullif(declared_table, ''), array_to_string([
        CASE WHEN i > 1 AND regexp_matches(type_name[i - 1:i + 1], '(?s)^([a-z0-9][A-Z]|.[A-Z][a-z])') THEN '_'
            ELSE '' END
            || type_name[i]
        FOR i IN range(1, length(type_name) + 1)
    ], '') || 's') AS spelled
    FROM record_types LEFT JOIN counted USING (type_name)
)
SELECT type_name, lower(spelled) AS table_name, len(names) AS n_columns, depth, n_designated,
       CASE WHEN partition_by IN ('YEAR', 'MONTH', 'DAY', 'HOUR') THEN partition_by ELSE 'NONE' END AS partition_by,
       (is_sound AND n_designated <= 1 AND len(names) > 0 AND list_unique(names) = len(names)
           AND (n_designated = 1 OR NOT list_contains(names, 'timestamp'))
           AND regexp_full_match(spelled, '[A-Za-z_]\w*')) IS true AS valid
FROM named
