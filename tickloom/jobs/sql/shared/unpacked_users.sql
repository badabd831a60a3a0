-- The older store's rows with their payloads decoded, and the outcome of decoding each.
WITH unbroken AS (
    SELECT *, row_number() OVER () AS row_no,
           regexp_replace(body, '[\r\n]', '', 'g') AS body64, regexp_replace(json_field, '[\r\n]', '', 'g') AS json64,
           '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?' AS base64_form
    FROM stored_users
), decoded AS MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_full_match(body64, base64_form) THEN from_base64(body64) END AS body_bytes,
           CASE WHEN regexp_full_match(json64, base64_form) THEN from_base64(json64) END AS json_bytes,
           try(decode(json_bytes)) AS json_text,
           CASE WHEN json_valid(json_text)
                 AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
                THEN json_text END AS strict_json
    FROM unbroken
), members AS (
    SELECT row_no,
           bool_and(CASE lower(m.key)
               WHEN 'abc' THEN m.type IN ('BIGINT', 'UBIGINT') AND try_cast(m.value::VARCHAR AS BIGINT) IS NOT NULL
               WHEN 'xyz' THEN m.type = 'VARCHAR' ELSE true END) AS well_typed,
           arg_max(try_cast(m.value::VARCHAR AS BIGINT), m.id) FILTER (lower(m.key) = 'abc') AS abc,
           arg_max(m.value ->> '$', m.id) FILTER (lower(m.key) = 'xyz') AS xyz
    FROM decoded, json_each(strict_json) m
    WHERE m.type <> 'NULL'
    GROUP BY row_no
)
SELECT *,
       CASE WHEN body IS NULL THEN 'missing' WHEN body_bytes IS NULL THEN 'bad_base64' ELSE 'ok' END AS body_outcome,
       CASE WHEN json_field IS NULL THEN 'missing' WHEN json_bytes IS NULL THEN 'bad_base64'
            WHEN json_type(strict_json) IN ('NULL', 'OBJECT') AND well_typed IS NOT false THEN 'ok'
            ELSE 'bad_json' END AS json_outcome
FROM decoded LEFT JOIN members USING (row_no)
