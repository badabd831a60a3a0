-- uses: spool_pieces
SELECT conn_id, count(*) FILTER (complete) AS n_lines,
       count(*) FILTER (complete AND contains(line, chr(10))) AS n_multiline,
       coalesce(sum(strlen(line)) FILTER (complete), 0)::BIGINT AS n_bytes,
       coalesce(sum(strlen(line)) FILTER (NOT complete), 0)::BIGINT AS tail_bytes
FROM (SELECT DISTINCT conn_id FROM spool_chunks) LEFT JOIN spool_pieces USING (conn_id)
GROUP BY conn_id
