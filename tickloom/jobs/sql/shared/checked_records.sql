-- uses: checked_types, batch_values
-- Every batch record with its target, its event time, why it is bad, and whether its batch is accepted.
WITH summed AS (
    SELECT record_id, arg_min(path, place) FILTER (NOT fits) AS misfit,
           max(moment) FILTER (designated AND is_present) AS own_time,
           count(*) FILTER (is_present AND NOT designated) AS n_values
    FROM batch_values GROUP BY record_id
), explained AS (
    SELECT record_id, batch_id, own_time, coalesce(own_time, received_at) AS event_time, misfit,
           coalesce(n_values, 0) AS n_values,
           coalesce([name FOR name IN overrides IF name <> ''][-1], table_name) AS target,
           CASE WHEN valid IS NULL THEN 'unknown_type' WHEN NOT valid THEN 'invalid_model'
                WHEN NOT regexp_full_match(target, '[A-Za-z_]\w*') THEN 'bad_table'
                WHEN misfit IS NOT NULL THEN 'misfit' END AS reason
    FROM batch_records LEFT JOIN checked_types USING (type_name) LEFT JOIN summed USING (record_id)
)
SELECT *, lower(target) AS table_name, count(reason) OVER (PARTITION BY batch_id) = 0 AS accepted FROM explained
