-- uses: stored_readings
SELECT day, count(*) FILTER (days_late <= 0) AS n_before, count(*) FILTER (days_late > 0) AS n_late,
       count(*) AS n_after,
       max(days_late)::INTEGER AS max_days_late
FROM (SELECT ts::DATE AS day, received_at::DATE - ts::DATE AS days_late FROM stored_readings)
GROUP BY day
HAVING n_late > 0
