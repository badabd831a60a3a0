WITH starts AS (
    SELECT device, mode, received_at, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY device) AS n
    FROM status_reports
    WHERE device <> '' AND mode <> ''
    WINDOW in_order AS (PARTITION BY device ORDER BY received_at, report_id)
    QUALIFY mode IS DISTINCT FROM lag(mode) OVER in_order
)
SELECT device, row_number() OVER in_order AS episode_no, mode, received_at AS started,
       lead(received_at) OVER in_order AS ended, lead(place, 1, n + 1) OVER in_order - place AS n_reports
FROM starts
WINDOW in_order AS (PARTITION BY device ORDER BY place)
