-- The pieces of each connection's text that are not empty.
WITH cut AS (
    SELECT conn_id, string_agg(content, '' ORDER BY chunk_id) AS text,
           regexp_extract_all(text, '(?s)(?:\\.|[^\n])+') AS pieces,
           regexp_full_match(text, '(?s)((\\.|[^\\\n])*\n)*') AS is_ended
    FROM spool_chunks GROUP BY conn_id
), numbered AS (
    SELECT conn_id, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line, len(pieces) AS n, is_ended
    FROM cut
)
SELECT conn_id, line_no, line, is_ended OR line_no < n AS complete FROM numbered
