-- uses: stored_user_records
SELECT record_id, concat_ws(' ',
    concat_ws(',', 'users_copy', 'email=' || regexp_replace(email, '([\n\r\\ ,=])', '\\\1', 'g')),
    concat_ws(',',
        'record_id=' || record_id || 'i',
        'name="' || regexp_replace(name, '([\n\r\\"])', '\\\1', 'g') || '"',
        'email_me_2="' || regexp_replace(email_me_2, '([\n\r\\"])', '\\\1', 'g') || '"',
        'age=' || age || 'i',
        'long_num=' || long_num || 'i',
        'birthday=' || epoch_us(birthday) || 't',
        'body="' || to_base64(body) || '"',
        'opts_max_age=' || opts_max_age || 'i',
        'opts_length_max="' || regexp_replace(opts_length_max, '([\n\r\\"])', '\\\1', 'g') || '"',
        'json_field="' || to_base64(encode(json_field)) || '"'),
    epoch_us(own_ts)::HUGEINT * 1000) AS line
FROM stored_user_records
WHERE (year(own_ts) BETWEEN 1678 AND 2261) IS NOT false
