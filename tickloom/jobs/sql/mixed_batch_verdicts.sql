-- uses: checked_records
SELECT batch_id, count(*) AS n_records, count(r.reason) AS n_bad, accepted,
       min(record_id) FILTER (r.reason IS NOT NULL) AS first_bad_id, arg_min(r.reason, record_id) AS reason,
       CASE WHEN arg_min(r.reason, record_id) = 'misfit' THEN arg_min(misfit, record_id) END AS path
FROM checked_records r
GROUP BY batch_id, accepted
