-- uses: stored_user_records
SELECT record_id, email, age, long_num, opts_max_age, json_field, ts FROM stored_user_records
