-- uses: unpacked_users
SELECT day, column_name, outcome, count(*) AS n_rows, coalesce(sum(octet_length(bytes)), 0)::BIGINT AS n_bytes
FROM (
    SELECT ts::DATE AS day, unnest(['body', 'json_field']) AS column_name,
           unnest([body_outcome, json_outcome]) AS outcome, unnest([body_bytes, json_bytes]) AS bytes
    FROM unpacked_users
)
GROUP BY 1, 2, 3
