-- uses: stored_user_records
-- The job also counts each month's files, which depends on the cluster and is left out here.
SELECT strftime(ts, '%Y-%m') AS label, count(*) AS n_rows, count(DISTINCT ts::DATE) AS n_days,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM stored_user_records
GROUP BY 1
