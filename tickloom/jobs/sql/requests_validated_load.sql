-- uses: request_misfits
SELECT row_id, nullif(host, '') AS host, nullif(route, '') AS route, nullif(try_cast(status AS SMALLINT), 0) AS status,
       try_cast(bytes_out AS BIGINT) AS bytes_out, nullif(try_cast(latency_ms AS DOUBLE), 0) AS latency_ms,
       try_cast(cached AS BOOLEAN) AS cached, nullif(try_cast(retries AS TINYINT), 0) AS retries,
       nullif(tier, '') AS tier, nullif(trace, '') AS trace,
       coalesce(nullif(try_cast(ts AS TIMESTAMP), TIMESTAMP '0001-01-01'), received_at) AS ts
FROM request_rows ANTI JOIN request_misfits USING (row_id)
