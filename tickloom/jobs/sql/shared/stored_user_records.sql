-- The user records in stored form, with their own time and the members of their JSON.
SELECT
    record_id,
    nullif(name, '') AS name,
    nullif(email, '') AS email,
    nullif(email_me_2, '') AS email_me_2,
    nullif(age, 0) AS age,
    nullif(long_number, 0) AS long_num,
    nullif(birthday, TIMESTAMP '0001-01-01') AS birthday,
    coalesce(nullif(ts, TIMESTAMP '0001-01-01'), received_at) AS ts,
    body,
    nullif(options.max_age, 0) AS opts_max_age,
    nullif(options.length_max, '') AS opts_length_max,
    CASE WHEN u.json_field.abc <> 0 OR u.json_field.xyz <> '' THEN u.json_field END AS members,
    CASE WHEN members IS NOT NULL THEN array_to_string([
        CASE WHEN c IN ('<', '>', '&', chr(8232), chr(8233)) THEN printf('\u%04x', unicode(c))
             WHEN c = '\b' THEN '\u0008' WHEN c = '\f' THEN '\u000c' WHEN length(c) = 6 THEN lower(c) ELSE c END
        FOR c IN regexp_extract_all(to_json(u.json_field)::VARCHAR, '\\u....|\\.|.')
    ], '') END AS json_field,
    nullif(u.ts, TIMESTAMP '0001-01-01') AS own_ts
FROM user_records u
