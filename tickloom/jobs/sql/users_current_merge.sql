-- uses: stored_user_records
WITH versions AS (
    SELECT email, 'user_records' AS origin, record_id, ts, name, age, opts_max_age AS max_age FROM stored_user_records
    UNION ALL
    SELECT email, 'stored_users', record_id, ts, nullif(name, ''), nullif(age, 0), nullif(opts_max_age, 0)
    FROM stored_users
)
SELECT *, count(*) OVER (PARTITION BY email) AS n_versions
FROM versions
WHERE email <> ''
QUALIFY row_number() OVER (
    PARTITION BY email
    ORDER BY ts DESC, origin DESC, record_id DESC, name DESC NULLS LAST, age DESC NULLS LAST, max_age DESC NULLS LAST
) = 1
