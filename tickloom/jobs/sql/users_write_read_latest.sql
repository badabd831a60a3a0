-- uses: stored_user_records
SELECT record_id, name, email, email_me_2, age, long_num AS long_number, birthday, ts, lower(hex(body)) AS body_hex,
       opts_max_age AS max_age, opts_length_max AS length_max, members.abc AS abc, members.xyz AS xyz
FROM stored_user_records
ORDER BY ts DESC, record_id DESC
LIMIT 1
