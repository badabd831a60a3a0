-- uses: stored_user_records
SELECT record_id, email, name, age, json_field, ts
FROM stored_user_records
QUALIFY email IS NULL OR max(ts) OVER (PARTITION BY email) >= TIMESTAMP '2024-01-01'
