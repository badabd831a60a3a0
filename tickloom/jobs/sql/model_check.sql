-- uses: checked_types
-- The job also words the problem of an invalid type, which this statement leaves out.
SELECT type_name, table_name, valid, if(valid, n_columns, NULL)::INTEGER AS n_columns,
       if(valid, depth, NULL)::INTEGER AS depth
FROM checked_types
