-- uses: stored_statuses
SELECT device, report_id, "timestamp" AS reported_at, mode, uptime_s, peer_address,
       count(*) OVER (PARTITION BY device) AS n_reports
FROM stored_statuses
WHERE device IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device ORDER BY "timestamp" DESC, report_id DESC) = 1
