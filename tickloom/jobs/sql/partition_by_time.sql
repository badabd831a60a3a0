-- uses: stored_readings
WITH labelled AS (
    SELECT ts, unnest(['NONE', 'YEAR', 'MONTH', 'DAY', 'HOUR']) AS unit,
           unnest(['all', strftime(ts, '%Y'), strftime(ts, '%Y-%m'), strftime(ts, '%Y-%m-%d'),
                   strftime(ts, '%Y-%m-%d-%H')]) AS label
    FROM stored_readings
)
SELECT unit, label, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM labelled GROUP BY 1, 2
