SELECT ts, record_id, coalesce(email, '') AS email, coalesce(opts_length_max, '') AS length_max,
       coalesce(opts_max_age, 0) AS max_age, coalesce(age, 0) AS age
FROM stored_users
