SELECT * FROM (
    SELECT event_id, coalesce(nullif(ts, TIMESTAMP '0001-01-01'), TIMESTAMP '2024-02-01') AS ts, user_id, event_type,
           nullif(value, 0) AS value, nullif(props, '') AS props
    FROM events
    WHERE event_type = 'purchase'
)
ORDER BY ts DESC, event_id DESC, user_id DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
LIMIT 1
