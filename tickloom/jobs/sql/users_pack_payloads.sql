-- uses: stored_user_records
SELECT * EXCLUDE (members, own_ts) REPLACE (to_base64(body) AS body, to_base64(encode(json_field)) AS json_field)
FROM stored_user_records
