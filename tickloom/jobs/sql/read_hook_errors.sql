-- uses: stored_readings
WITH judged AS (
    SELECT *, (extra::JSON -> 'flags')::VARCHAR[] AS flags,
           CASE WHEN grade NOT IN ('A', 'B', 'C') THEN 'grade'
                WHEN list_count(flags) < len(flags) THEN 'extra'
                WHEN NOT regexp_full_match(trace, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}') THEN 'trace'
           END AS failed_column
    FROM stored_readings
)
SELECT reading_id, ts, failed_column,
       if(failed_column IS NULL, coalesce(ascii(grade) - 64, 0), NULL)::INTEGER AS grade_rank,
       if(failed_column IS NULL, coalesce(len(flags), 0), NULL)::INTEGER AS n_flags,
       if(failed_column IS NULL, lower(replace(trace, '-', '')), NULL) AS trace_hex
FROM judged
